"""Very long cells, messages that come hours late, and keys repeated within a delivery."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.config import run_folder
from sensorlake.functions import json
from sensorlake.functions.csv import cells
from sensorlake.operators.window_parts import ACTIVITY
from sensorlake.plans import window_index
from sensorlake.sinks import tables as sink
from sensorlake.streaming import jobs


def test_long_quoted_cell(spark):
    long = "a\"b, " * 25_000
    line = f'1,"{long.replace(chr(34), chr(34) * 2)}",2'
    assert spark.createDataFrame([(line,)], "value string").select(cells(F.col("value"))).first()[0] == ["1", long, "2"]


def test_late_message_counts_after_a_restart(spark):
    start, root = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc), run_folder(spark, "late")
    payload = bytearray(b'{"sensor": "watch_gyro", "usid": 1, "action": "A", "ts": 1, "x": 1, "y": 2, "z": 3}')
    for number, minutes in enumerate((0, 10, -116, 0)):
        row = ("smart", 0, number, start + timedelta(minutes=minutes), payload)
        spark.createDataFrame([row], schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/in")
        messages = spark.readStream.schema(schemas.TOPIC_MESSAGES).parquet(f"{root}/in")
        for query in jobs.start_activity_counts(messages, f"{root}/out"):
            query.awaitTermination()
    found = window_index.read_index(spark, ACTIVITY, f"{root}/out/activity_count")
    assert sorted(r["cnt"] for r in found.collect()) == [1, 1, 2]


def test_key_repeated_within_a_batch_is_added_once(spark):
    target = f"{run_folder(spark, 'repeat')}/data"
    rows = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, 2, "b")], "part_no int, msg_offset long, sensor string")
    assert sink.append_once(rows, target, 0, ["part_no", "msg_offset"])
    assert sink.read_append_index(spark, target).count() == 2


def test_only_three_special_number_tokens_are_json(spark):
    rows = [('{"x": NaN}', 1), ('{"x": -Infinity}', 1), ('{"a": "+INF \\" +Infinity", "x": Infinity}\n', 1), ('{"x": +Infinity}', 0),
            ('{"x": +INF}', 0), ('{"a": "\\"", "x": -INF}', 0), ('{"x": 1},null]', 0), ('{"x": 1}]', 0)]
    df = spark.createDataFrame([(text.encode(), good) for text, good in rows], "payload binary, good int")
    got = json.explode_objects(df, "payload", json.MAP, "o").select("payload", "good").collect()
    assert [r["good"] for r in got] == [1, 1, 1]
