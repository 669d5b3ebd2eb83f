"""Recording runs, monthly climate, split keys and raw folders, on small rows made up for the tests."""

import tempfile
from decimal import Decimal
from pathlib import Path

from sensorlake import schemas
from sensorlake.operators import weather_csv as wc
from sensorlake.plans import delivery, ingest, profiles, replay


def test_runs_join_across_chunks_and_hold_every_gap(spark):
    rows = [("A", 0), ("A", 0), ("A", 9), ("A", 11), ("B", 11), ("A", 35), ("A", 36), ("a", 36), ("A", -8)]
    records = spark.createDataFrame([("s", 1, a, t, 0.0, 0.0, 0.0) for a, t in rows], schemas.MOTION)
    expected = [(1, "s", "A", -8, 11, 5, Decimal(9)), (1, "s", "B", 11, 11, 1, Decimal(0)),
                (1, "s", "A", 35, 36, 2, Decimal(24)), (1, "s", "a", 36, 36, 1, Decimal(0))]
    for ticks in (1, 10, 1000):
        assert sorted(map(tuple, profiles.sessions(records, ticks).collect()), key=repr) == sorted(expected, key=repr)


def test_single_record_has_no_step_and_wide_steps_fit(spark):
    ends = [("s", 1, "A", -2**63, 0.0, 0.0, 0.0), ("s", 1, "A", 2**63 - 1, 0.0, 0.0, 0.0), ("s", 2, "A", 5, 0.0, 0.0, 0.0)]
    got = {r["usid"]: r["max_step"] for r in profiles.sessions(spark.createDataFrame(ends, schemas.MOTION)).collect()}
    assert got == {1: Decimal(2**64 - 1), 2: None}


def test_months_count_repeated_records_once(spark):
    def file(path, *values):
        return [(path, i + 1, v) for i, v in enumerate(values)]

    day = "2025-01-31,LUGO,\"1,5\",Ip,3"
    lines = spark.createDataFrame(
        file("a.csv", " Fecha ,provincia,tmed,prec,racha", day, day, "2025-01-02,LUGO,2.5,\"0,5\",9", "2025-02-30,LUGO,4,1,",
             "31-01-2025,lugo,,,") + file("b.csv", "provincia,tmed,fecha,prec,racha", "LUGO,\"1,5\",2025-01-31,Ip,3")
        + file("c.csv", "fecha,tmin", "2025-01-01,3"), schemas.LINES)
    got = sorted(map(tuple, profiles.province_months(wc.weather_records(lines, also=("fecha",))).collect()), key=repr)
    assert got == sorted([("LUGO", "2025-01", 2, 2.0, 0.5, 9.0), ("LUGO", None, 1, 4.0, 1.0, None),
                          ("lugo", None, 1, None, 0.0, None)], key=repr)


def test_provinces_of_a_station_are_counted_without_case_and_accents(spark):
    rows = [("S", None, p, a) + (None,) * 7 for p, a in (("LEÓN", 3), ("León", 1), ("LEÓN", 3), ("LUGO", None), (None, 1))]
    [got] = profiles.station_profiles(spark.createDataFrame(rows, schemas.WEATHER)).collect()
    assert tuple(got) == ("S", 5, sorted(["LEÓN", "León", "LEÓN", "LUGO"]), 2, [1, 3])


def test_split_keys_name_the_producers_of_stray_messages(spark):
    def sent(key, part_no, offset, headers):
        return "smart", part_no, offset, None, key, headers, None

    rows = [sent(b"k", 2, 0, [("producer", "home")]), sent(b"k", 1, 0, [("producer", "b"), ("producer", "a")]),
            sent(b"k", 3, 0, [("Producer", "no"), ("producer", None)]), sent(b"k", 3, 1, None), sent(b"", 1, 1, []),
            sent(None, 1, 2, None), sent(None, 2, 2, None)]
    [got] = delivery.split_keys(spark.createDataFrame(rows, schemas.KEYED_MESSAGES)).collect()
    assert (bytes(got[1]), *got[2:]) == (b"k", 4, [1, 2, 3], 3, 2, ["a", "b", "home"])


def raw_folder() -> str:
    root = Path(tempfile.mkdtemp(dir="/tmp"))
    for name, data in (("raw/phone/accel/data_1.txt", b"1,A,1,1,2,3;\r\n1,A,2,1,2,3;\r1,B,3,nan,2,3\nbad\n"),
                       ("raw/watch/gyro/data_2.txt", b"2,A,1,1,2,3;"), ("raw/watch/gyro/.swap", b"2,A,9,1,2,3;"),
                       ("raw/docs/data_3.txt", b"3,A,1,1,2,3;"),
                       ("aemet/one.csv", "provincia,tmed\nLUGO,\"1,5\"\n,2\nLUGO,3\n".encode())):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    return str(root)


def test_jobs_read_raw_folders(spark):
    root = raw_folder()
    assert ingest.ingest_motion(spark, root).count() == 4
    assert ingest.capped_ingest_motion(spark, root, max_rows=3).count() == 3
    assert ingest.motion_to_jsonl(spark, root).count() == 4
    assert [tuple(r) for r in ingest.motion_line_rejects(spark, root).collect()] == [("raw/phone/accel/data_1.txt", 4, "bad")]
    assert ingest.ingest_weather(spark, root).count() == 3
    assert ingest.ingest_weather(spark, root, max_rows=2).count() == 2


def test_replay_fills_every_table_from_the_same_records(spark):
    got = {tuple(r) for r in replay.replay(spark, raw_folder(), tempfile.mkdtemp(dir="/tmp")).collect()}
    motion = {(t, s, n) for t in ("data", "activity_count", "signal_stats", "archive")
              for s, n in (("phone_accel", 3), ("watch_gyro", 1))}
    weather = {(t, p, n) for t in ("aemet", "aemet_stats_por_provincia") for p, n in (("LUGO", 2), (None, 1))}
    assert got == motion | weather


def test_line_numbers_hold_in_files_of_several_blocks(spark):
    root = Path(tempfile.mkdtemp(dir="/tmp"))
    (root / "long.csv").write_text("".join(f"{i}\n" for i in range(1, 3001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        from sensorlake.sources.files import read_text_lines
        rows = read_text_lines(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3000 and all(r["line_no"] == int(r["value"]) for r in rows)
