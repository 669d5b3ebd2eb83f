"""Message decoding on hand-made payloads (the payloads are invented for the test)."""

import math

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import json
from sensorlake.operators import messages as msg

PAYLOADS = {
    b'{"sensor": "phone_accel", "usid": 1600, "action": "A", "ts": 100, "x": -0.5, "y": 8.25, "z": 1.0}':
        ("phone_accel", 1600, "A", 100, -0.5, 8.25, 1.0),
    b' {"usid": "1601", "ts": "351451140895773", "x": NaN, "y": Infinity, "z": -Infinity} ':
        (None, 1601, None, 351451140895773, float("nan"), float("inf"), float("-inf")),
    b'{"usid": 12.7, "ts": -3.9, "x": "1.5", "y": null, "z": "abc", "battery": 3, "meta": {"a": 1}}':
        (None, 12, None, -3, 1.5, None, None),
    b'{}': (None,) * 7,
    b'{"sensor": "w\xc3\xa1tch", "action": 5}': ("wátch", None, "5", None, None, None, None),
}
MALFORMED = [b"", b"   ", b"null", b"[1,2]", b"5", b'"s"', b'{"a": 1', b'{"a": 1} x', b'{"a":1}{"b":2}',
             b'{"a":1},{"b":2}', b"\xff\xfe{}", b"{'a': 1}", b'[{"a": 1}]',
             b'{"a":1},null]{}', b'{"a":1},null] {"x":1}', b'{"a":1},{"_end":"1"}]{}']


def frame(spark, payloads, topic="smart"):
    rows = [(topic, 0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_motion(spark):
    df = frame(spark, list(PAYLOADS) + MALFORMED)
    got = msg.decode_motion(df, keep=("msg_offset",)).collect()
    assert len(got) == len(PAYLOADS)
    expected = list(PAYLOADS.values())
    for r in got:
        e = expected[r["msg_offset"]]
        assert all(same(a, b) for a, b in zip(tuple(r)[1:], e)), (tuple(r), e)


def test_malformed(spark):
    df = frame(spark, list(PAYLOADS) + MALFORMED)
    bad = sorted(r["msg_offset"] for r in msg.malformed(df).collect())
    assert bad == list(range(len(PAYLOADS), len(PAYLOADS) + len(MALFORMED)))


def test_keys_sorted_and_distinct(spark):
    df = frame(spark, [b'{"b": 1, "a": NaN, "b": 2, "\xc3\xa9": 0, "Z": 1}'])
    keys = df.select(json.object_keys(F.col("payload")).alias("k")).collect()[0]["k"]
    assert keys == ["Z", "a", "b", "é"]


def test_weather_int_fields_truncate(spark):
    df = frame(spark, [b'{"altitud": 12.7, "hrmedia": "12", "dir": -0.5, "tmed": "3.5", "provincia": "SORIA"}'],
               topic="aemet")
    r = msg.decode_weather(df).collect()[0]
    assert (r["altitud"], r["hrmedia"], r["dir"], r["tmed"], r["provincia"]) == (12, 12, 0, 3.5, "SORIA")


def test_message_round_trip(spark):
    from sensorlake.sinks import topics
    rec = spark.createDataFrame([("phone_accel", 1600, "Á", 9007199254740993, float("nan"), 1e-5, None)],
                                schemas.MOTION)
    out = topics.as_messages(rec, "smart", schemas.MOTION_COLUMNS)
    payload = out.collect()[0]["payload"]
    assert b'"z":null' in payload and "Á".encode() in payload
    back = msg.decode_motion(out.withColumn("part_no", F.lit(0))).collect()[0]
    assert back["ts"] == 9007199254740993 and math.isnan(back["x"]) and back["y"] == 1e-5 and back["z"] is None
