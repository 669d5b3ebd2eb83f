"""Key types of archived documents, hourly figures and corrected windows. The messages are made up for the tests."""

import json
import tempfile
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import messages as msg, window_parts, windows
from sensorlake.plans import motion
from sensorlake.streaming import jobs

from .conftest import assert_same_rows

BASE = datetime(2026, 3, 2, 10, 0, 0)


def message(part_no, offset, seconds, **fields):
    body = {"sensor": "phone_accel", "usid": 1600, "action": "A", "ts": offset, "x": 1.0, "y": 0.0, "z": 0.0} | fields
    return "smart", part_no, offset, BASE + timedelta(seconds=seconds), json.dumps(body).encode()


def test_overview_adds_up_over_runs(spark):
    folder, target = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame([], schemas.CONSUMER_OFFSETS).write.parquet(f"{folder}/consumer_offsets.parquet")
    every = [message(0, n, 700 * n, usid=[1600, 1601, None, 70000][n % 4], action=["A", "B", None][n % 3], x=n * 0.1) for n in range(24)]
    for part in (every[:9], every[9:10], every[10:]):
        spark.createDataFrame(part, schemas.TOPIC_MESSAGES).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        found = motion.motion_overview(spark, folder, target)
    rows = msg.motion_messages(spark.createDataFrame(every, schemas.TOPIC_MESSAGES)).withColumn("hour_start", F.date_trunc("hour", "arrival_time"))
    names = {"hour": "hour_start", "sensor": "sensor", "action": "action"}
    expected = []
    for chosen in product((True, False), repeat=3):
        level = [n for n, own in zip(names, chosen) if own]
        direct = rows.groupBy(*[names[n] for n in level]).agg(*windows.signal_measures())
        for r in direct.collect():
            expected.append((",".join(level) or "all", *(r[c] if n in level else None for n, c in names.items()), *(r[m] for m in schemas.SIGNAL_MEASURES)))
    assert_same_rows(found.collect(), expected)


def test_late_messages_correct_published_windows(spark):
    folder, target = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Of partition 0, offset 3 is late in its own batch and offset 5 in a later one; partition 1 has only just begun.
    batches = [[message(0, 0, 5), message(0, 1, 59), message(0, 2, 61), message(0, 3, 10, x=3.0), message(1, 0, 30)],
               [message(0, 4, 130), message(0, 5, 62, action="late"), message(1, 1, 70)], [("smart", 1, 2, BASE + timedelta(seconds=125), b"{")]]
    published = []
    for batch in batches:
        spark.createDataFrame(batch, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        found = jobs.stream_corrected_stats(spark, folder, target)
        published.append(jobs.corrected_stats(spark, f"{target}/corrected_stats").count())
    got = sorted((r["action"], r["window_start"].minute, r["revision"], r["sample_cnt"], r["range_x"]) for r in found.collect())
    assert got == [("A", 0, 0, 3, 0.0), ("A", 0, 1, 4, 2.0), ("A", 1, 0, 2, 0.0), ("A", 2, 0, 1, 0.0), ("late", 1, 1, 1, 0.0)]
    assert published == [0, 2, 4]  # the minute that no partition has passed yet waits


def test_users_far_apart_are_counted_exactly(spark):
    ids = [0, -1, 1, 32768, 32769, -32768, 2147483647, -2147483648, None, 1]
    rows = spark.createDataFrame([("s", "A", BASE, i, 1.0, 1.0, None) for i in ids],
                                 "sensor string, action string, arrival_time timestamp, usid int, x double, y double, z double")
    row = window_parts.signal_rows(window_parts.signal_parts(rows)).first()
    assert (row["unique_users"], row["sample_cnt"], row["avg_magnitude"], row["std_x"], row["std_z"]) == (8, 10, None, 0.0, None)
