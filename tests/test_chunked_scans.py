"""The chunked running scans give the same rows whatever the chunk size."""

from sensorlake.plans import ingest

from .conftest import assert_same_rows


def test_clock_regressions_chunking(spark, root):
    d = f"{root}/sf0.01"
    whole = ingest.motion_clock_regressions(spark, d).collect()
    assert whole
    assert_same_rows(ingest.motion_clock_regressions(spark, d, chunk_lines=5).collect(), whole)
