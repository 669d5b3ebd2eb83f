"""Jobs that go on where an earlier run stopped. The messages and offsets are made up for the tests."""

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from sensorlake import schemas
from sensorlake.operators import offsets
from sensorlake.plans import motion, window_index
from sensorlake.sinks import runs, tables as sink

from .conftest import assert_same_rows

BASE = datetime(2026, 3, 2, 10, 0, 0)


def message(part_no, offset, seconds, x, action="A"):
    body = {"sensor": "phone_accel", "usid": 1600 + offset % 2, "action": action, "ts": offset, "x": x, "y": 0.0, "z": 0.0}
    return "smart", part_no, offset, BASE + timedelta(seconds=seconds), json.dumps(body).encode()


def tables(spark, messages, commits, writes=()):
    folder = tempfile.mkdtemp(dir="/tmp")
    for name, rows, schema in (("topic_messages", messages, schemas.TOPIC_MESSAGES),
                               ("consumer_offsets", commits, schemas.CONSUMER_OFFSETS),
                               ("stat_writes", writes, schemas.STAT_WRITES)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def deliver(spark, folder, *messages):
    spark.createDataFrame(list(messages), schemas.TOPIC_MESSAGES).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def test_restarts_read_each_message_once(spark):
    commits = [("motion_raw", "smart", 0, 1, BASE), ("motion_raw", "smart", 0, 2, BASE + timedelta(hours=1)),
               ("motion_raw", "aemet", 1, 9, BASE)]
    folder = tables(spark, [message(0, i, i, 1.0) for i in range(4)] + [message(1, 0, 0, 1.0)], commits)
    target = tempfile.mkdtemp(dir="/tmp")
    places = lambda df: sorted((r["part_no"], r["msg_offset"]) for r in df.collect())
    assert places(motion.resume_motion_raw(spark, folder, target)) == [(0, 2), (0, 3), (1, 0)]
    assert places(motion.resume_motion_raw(spark, folder, target)) == [(0, 2), (0, 3), (1, 0)]
    deliver(spark, folder, message(0, 4, 9, 1.0), message(2, 0, 9, 1.0))
    assert places(motion.resume_motion_raw(spark, folder, target)) == [(0, 2), (0, 3), (0, 4), (1, 0), (2, 0)]


def test_offsets_reach_the_scan(spark):
    folder = tables(spark, [message(0, i, i, 1.0) for i in range(4)], [("c", "smart", 0, 2, BASE)])
    pending, commits = offsets.pending_messages(spark.read.parquet(f"{folder}/topic_messages.parquet"),
                                                spark.read.parquet(f"{folder}/consumer_offsets.parquet"), "c", "smart")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(msg_offset,2)" in plan and "Join" not in plan
    assert [tuple(r)[:4] for r in commits.collect()] == [("c", "smart", 0, 4)]


def test_catching_up_completes_the_window_that_the_stop_cut(spark):
    def write(write_id, action, minute, cnt):
        return (write_id, 1, BASE, "phone_accel", action, BASE + timedelta(minutes=minute)) + (9.0,) * 8 + (1, cnt)

    # Offsets 0 and 1 were read before the stop. The window of 10:00 holds one read and one unread message.
    folder = tables(spark, [message(0, 0, -60, 1.0), message(0, 1, 10, 3.0), message(0, 2, 20, 5.0)],
                    [("signal_stats", "smart", 0, 2, BASE)], [write(1, "A", -1, 7), write(2, "A", 0, 1), write(3, "B", 5, 8)])
    target = tempfile.mkdtemp(dir="/tmp")
    first = motion.catch_up_signal_stats(spark, folder, target)
    got = {(r["action"], r["window_start"].minute): (r["sample_cnt"], r["avg_magnitude"], r["range_x"], r["unique_users"])
           for r in first.collect()}
    assert got == {("A", 59): (7, 9.0, 9.0, 1), ("A", 0): (2, 4.0, 2.0, 2), ("B", 5): (8, 9.0, 9.0, 1)}
    assert_same_rows(motion.catch_up_signal_stats(spark, folder, target).collect(), first.collect())
    deliver(spark, folder, message(1, 0, 30, 9.0))
    third = motion.catch_up_signal_stats(spark, folder, target).where("minute(window_start) = 0").collect()
    assert [(r["sample_cnt"], r["range_x"]) for r in third] == [(3, 6.0)]


def test_batch_jobs_keep_results_in_a_lasting_target(spark):
    folder, target = tables(spark, [message(0, 0, 0, 1.0)], []), tempfile.mkdtemp(dir="/tmp")
    motion.activity_counts(spark, folder, target)
    later = tables(spark, [message(0, 0, 0, 1.0), message(0, 1, 1, 1.0), message(0, 2, 0, 1.0, action="B")], [])
    assert sorted((r["action"], r["cnt"]) for r in motion.activity_counts(spark, later, target).collect()) == [("A", 2), ("B", 1)]


def test_long_logs_are_read_from_their_snapshot(spark, monkeypatch):
    monkeypatch.setattr(sink, "SNAPSHOT_EVERY", 3)
    target = tempfile.mkdtemp(dir="/tmp")
    for i in range(8):
        sink.upsert(spark.createDataFrame([("hot", i), (f"k{i}", i)], "k string, v int"), target, ["k"])
    opened = []
    read = sink.fs.read_text
    monkeypatch.setattr(sink.fs, "read_text", lambda spark, path: opened.append(path) or read(spark, path))
    rows = sorted(map(tuple, sink.read_latest(spark, target, ["k"]).collect()))
    assert rows == [("hot", 7)] + [(f"k{i}", i) for i in range(8)]
    assert len(opened) == 3


def test_windows_cut_by_a_restart_are_completed(spark, monkeypatch):
    monkeypatch.setattr(window_index, "MERGE_EVERY", 2)
    folder = tables(spark, [message(0, i, i, float(i)) for i in range(5)], [])
    target = tempfile.mkdtemp(dir="/tmp")
    for n in range(5, 9):
        for job in (motion.resume_activity_counts, motion.resume_signal_stats):
            rows = job(spark, folder, target).collect()
            assert [r["cnt"] if "cnt" in r else r["sample_cnt"] for r in rows] == [n]
        assert rows[0]["unique_users"] == 2 and rows[0]["range_x"] == n - 1
        assert abs(rows[0]["std_x"] - ((n * n - 1) / 12) ** 0.5) < 1e-12  # of the numbers 0 to n - 1
        deliver(spark, folder, message(0, n, n, float(n)))
    caught_up = motion.catch_up_signal_stats(spark, folder, target).collect()
    assert [(r["sample_cnt"], r["unique_users"]) for r in caught_up] == [(9, 2)]
    for job in (motion.catch_up_signal_stats, motion.resume_signal_stats, motion.signal_stats):
        assert_same_rows(job(spark, folder, target).collect(), caught_up)


def test_rows_and_offsets_count_together(spark, monkeypatch):
    """A run that stops before its marker is there leaves nothing, wherever it stops."""
    folder, target = tables(spark, [message(0, i, i, 1.0) for i in range(4)], []), tempfile.mkdtemp(dir="/tmp")
    with monkeypatch.context() as stopped:
        stopped.setattr(runs.fs, "create_once", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            motion.resume_motion_raw(spark, folder, target)
    assert motion.resume_motion_raw(spark, folder, target).count() == 4
    assert motion.resume_motion_raw(spark, folder, target).count() == 4
