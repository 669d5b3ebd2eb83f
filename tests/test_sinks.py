"""Exactly-once appends, keyed upserts and versioned tables on small invented rows."""

import tempfile

from sensorlake.operators.latest import latest_per_key
from sensorlake.sinks import tables as sink


def test_append_once_ignores_replays(spark):
    target = tempfile.mkdtemp(prefix="append-", dir="/tmp")
    a = spark.createDataFrame([(0, 1, "a"), (0, 2, "b")], "part_no int, msg_offset long, v string")
    b = spark.createDataFrame([(0, 2, "b"), (0, 3, "c"), (1, 2, "d")], "part_no int, msg_offset long, v string")
    assert sink.append_once(a, target, 0, ["part_no", "msg_offset"])
    assert sink.append_once(b, target, 1, ["part_no", "msg_offset"])
    assert not sink.append_once(b, target, 1, ["part_no", "msg_offset"])
    got = sorted(tuple(r)[:3] for r in sink.read_append_index(spark, target).select("part_no", "msg_offset", "v").collect())
    assert got == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (1, 2, "d")]


def test_upsert_latest_wins_with_null_keys(spark):
    target = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    first = spark.createDataFrame([("s", None, 1), ("s", "A", 1)], "sensor string, action string, cnt long")
    second = spark.createDataFrame([("s", None, 5)], "sensor string, action string, cnt long")
    sink.upsert(first, target, ["sensor", "action"])
    sink.upsert(second, target, ["sensor", "action"])
    sink.upsert(second, target, ["sensor", "action"], batch_id=1)
    got = sorted(map(tuple, sink.read_latest(spark, target, ["sensor", "action"]).collect()), key=repr)
    assert got == sorted([("s", None, 5), ("s", "A", 1)], key=repr)


def test_committed_batch_is_written_once(spark):
    target = tempfile.mkdtemp(prefix="commit-", dir="/tmp")
    first = spark.createDataFrame([(1,)], "v int")
    assert sink.commit_batch(first, target, 0)
    assert not sink.commit_batch(spark.createDataFrame([(2,)], "v int"), target, 0)
    assert [r["v"] for r in sink.read_committed(spark, target).collect()] == [1]


def test_compacted_log_equals_latest(spark):
    target = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    table = tempfile.mkdtemp(prefix="compact-", dir="/tmp")
    sink.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), target, ["k"])
    sink.upsert(spark.createDataFrame([("a", 2)], "k string, v long"), target, ["k"])
    sink.compact_log(spark, target, ["k"], table)
    assert sorted(map(tuple, sink.read_current(spark, table).collect())) == [("a", 2), ("b", 1)]


def test_latest_per_key_tie_breaks(spark):
    df = spark.createDataFrame([("k", 1, 5, "old"), ("k", 2, 1, "new"), ("k", 2, 0, "older"), (None, 1, 1, "n")],
                               "key string, batch long, wid long, v string")
    got = sorted(map(tuple, latest_per_key(df, ["key"], ["batch", "wid"]).collect()), key=repr)
    assert got == sorted([("k", 2, 1, "new"), (None, 1, 1, "n")], key=repr)


def test_versioned_table_switches_when_complete(spark):
    table = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    sink.write_version(spark.createDataFrame([(1,)], "v int"), table)
    assert sink.read_current(spark, table).collect()[0]["v"] == 1
    sink.write_version(spark.createDataFrame([(2,)], "v int"), table)
    assert sink.read_current(spark, table).collect()[0]["v"] == 2
