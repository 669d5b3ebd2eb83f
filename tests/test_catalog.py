from sensorlake import catalog


def test_every_name_resolves_to_a_job():
    assert len(set(catalog.NAMES)) == len(catalog.NAMES)
    for name in catalog.NAMES:
        assert callable(catalog.job(name)), name
