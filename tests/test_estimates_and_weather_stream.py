"""Distinct-user estimates against exact counts, and weather files whose header lands late."""

import tempfile

from sensorlake import schemas
from sensorlake.plans import motion
from sensorlake.streaming import jobs


def test_approx_users_within_tolerance(spark, root):
    tables_dir = f"{root}/sf0.01"
    approx = motion.approx_unique_users(spark, tables_dir)
    exact = motion.signal_stats(spark, tables_dir).select("sensor", "action", "window_start", "unique_users")
    both = approx.join(exact, [approx[c].eqNullSafe(exact[c]) for c in schemas.SIGNAL_KEY]) \
        .select("approx_users", "unique_users").collect()
    assert both
    close = [abs(r["approx_users"] - r["unique_users"]) <= (1 if r["unique_users"] < 20 else 0.05 * r["unique_users"])
             for r in both]
    assert sum(close) >= 0.95 * len(both)
    assert all(abs(r["approx_users"] - r["unique_users"]) <= (2 if r["unique_users"] < 20 else 0.2 * r["unique_users"])
               for r in both)


def land(spark, landing, rows):
    spark.createDataFrame(rows, schemas.LINES).coalesce(1).write.mode("append").parquet(f"{landing}/weather_lines.parquet")


def test_weather_records_wait_for_their_header(spark):
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Invented station rows: the records of b.csv land before its header, and c.csv keeps no column.
    batches = [
        [("a.csv", 1, "indicativo,tmed"), ("a.csv", 2, 'S1,"1,5"'), ("b.csv", 2, "S9,7"), ("b.csv", 5000, "S8,6")],
        [("b.csv", 3, "4,S7"), ("c.csv", 2, "x,y"), ("a.csv", 3, "")],
        [("b.csv", 1, "tmed,indicativo"), ("b.csv", 4, "8,S8"), ("c.csv", 1, "this,that"), ("a.csv", 4, "S2")],
    ]
    # b.csv's header puts tmed first, so its early record "S9,7" reads as indicativo 7, tmed NULL.
    expected = [{("S1", 1.5)}, {("S1", 1.5)}, {("S1", 1.5), ("S2", None), ("7", None), ("6", None), ("S7", 4.0), ("S8", 8.0)}]
    for rows, records in zip(batches, expected):  # a new start for each
        land(spark, landing, rows)
        got = [(r["indicativo"], r["tmed"]) for r in jobs.stream_ingest_weather(spark, landing, root).collect()]
        assert len(got) == len(records) and set(got) == records


def test_files_without_records_publish_nothing(spark):
    landing, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    land(spark, landing, [("a.csv", 1, "indicativo,tmed")])
    assert jobs.stream_ingest_weather(spark, landing, root).count() == 0
