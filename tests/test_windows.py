"""Golden one-minute windows on hand-made rows (the readings are invented for the test)."""

from datetime import datetime

from sensorlake.operators import window_parts, windows



def T(s):
    return datetime.fromisoformat("2024-01-01T" + s)


MOTION = [
    (T("00:00:00.000"), "phone_accel", 1600, "A", 1.0, 2.0, 2.0),
    (T("00:00:59.999"), "phone_accel", 1600, "A", 3.0, -6.0, 2.0),
    (T("00:01:00.000"), "phone_accel", 1601, "A", 0.0, 3.0, 4.0),
    (T("00:00:10.000"), "watch_gyro", 1600, "B", 2.0, 3.0, 6.0),
    (T("00:00:20.000"), "watch_gyro", 1601, "B", None, 1.0, 2.0),
    (T("00:00:30.000"), "watch_gyro", None, "B", None, None, None),
    (T("00:00:40.000"), None, None, None, 1.0, 1.0, 1.0),
]
SCHEMA = "arrival_time timestamp, sensor string, usid int, action string, x double, y double, z double"


def test_signal_stats_golden(spark):
    df = spark.createDataFrame(MOTION, SCHEMA)
    got = {(r["sensor"], r["action"], r["window_start"]): r for r in windows.signal_stats(df).collect()}
    a0 = got[("phone_accel", "A", T("00:00:00"))]
    assert (a0["avg_magnitude"], round(a0["sma"], 6), a0["std_x"], a0["std_y"], a0["std_z"]) == (5.0, 2.666667, 1.0, 4.0, 0.0)
    assert (a0["range_x"], a0["range_y"], a0["range_z"], a0["unique_users"], a0["sample_cnt"]) == (2.0, 8.0, 0.0, 1, 2)
    a1 = got[("phone_accel", "A", T("00:01:00"))]
    assert (a1["avg_magnitude"], a1["std_x"], a1["sample_cnt"]) == (5.0, 0.0, 1)
    b = got[("watch_gyro", "B", T("00:00:00"))]
    assert (b["avg_magnitude"], round(b["sma"], 6), b["std_x"], b["std_y"], b["std_z"]) == (7.0, 3.666667, 0.0, 1.0, 2.0)
    assert (b["range_x"], b["range_y"], b["range_z"], b["unique_users"], b["sample_cnt"]) == (0.0, 2.0, 4.0, 2, 3)
    n = got[(None, None, T("00:00:00"))]
    assert (n["unique_users"], n["sample_cnt"]) == (0, 1)
    assert len(got) == 4


def test_streaming_distinct_equals_batch(spark):
    df = spark.createDataFrame(MOTION, SCHEMA)
    a = sorted(map(tuple, windows.signal_stats(df).collect()), key=repr)
    b = sorted(map(tuple, windows.signal_stats(df, streaming=True).collect()), key=repr)
    assert a == b


def test_spread_of_values_that_are_not_finite(spark):
    inf, nan = float("inf"), float("nan")
    values = {"one": [2.5], "huge": [1e300], "inf": [inf], "nan": [nan], "null": [None], "mixed": [1.0, -inf, 2.0], "two": [1.0, 4.0]}
    df = spark.createDataFrame([(T("00:00:01"), k, 1, "A", x, 1.0, 1.0) for k, xs in values.items() for x in xs], SCHEMA)
    expected = {"one": "0.0", "huge": "0.0", "inf": "nan", "nan": "nan", "null": "None", "mixed": "nan", "two": "1.5"}
    assert {r["sensor"]: str(r["std_x"]) for r in windows.signal_stats(df).collect()} == expected
    assert {r["sensor"]: str(r["std_x"]) for r in window_parts.signal_rows(window_parts.signal_parts(df)).collect()} == expected


def test_province_stats_golden(spark):
    rows = [
        (T("00:00:01"), "MADRID", 10.0, 1.5, 8.0), (T("00:00:20"), "MADRID", 14.0, None, 12.5),
        (T("00:00:59.999"), "MADRID", None, 0.5, None), (T("00:00:05"), "SORIA", None, None, None),
        (T("00:00:06"), None, 5.0, 2.0, 3.0), (T("00:01:00"), "MADRID", 20.0, 0.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "arrival_time timestamp, provincia string, tmed double, prec double, racha double")
    got = sorted(map(tuple, windows.province_stats(df).collect()), key=repr)
    assert got == sorted([
        ("MADRID", "2024-01-01T00:01:00.000Z", 3, 12.0, 2.0, 12.5),
        ("SORIA", "2024-01-01T00:01:00.000Z", 1, None, 0.0, None),
        (None, "2024-01-01T00:01:00.000Z", 1, 5.0, 2.0, 3.0),
        ("MADRID", "2024-01-01T00:02:00.000Z", 1, 20.0, 0.0, 1.0),
    ], key=repr)


def test_approx_users_close_to_exact(spark):
    rows = [(T("00:00:%02d" % (i % 60)), "s", 1000 + i % 250, "A", 1.0, 1.0, 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = windows.approx_users(df).collect()[0]
    assert abs(r["approx_users"] - 250) <= 0.05 * 250 and r["sample_cnt"] == 2000
