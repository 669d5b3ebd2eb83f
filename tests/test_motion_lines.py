"""Motion line rules on hand-made lines (the lines are invented for the test)."""

import math

from sensorlake import schemas
from sensorlake.operators import motion_lines as ml

CASES = [
    ("1600,A,100,-0.5,8.25,1.0;", (1600, "A", 100, -0.5, 8.25, 1.0)),
    ("1600,A,101,1,2,3", (1600, "A", 101, 1.0, 2.0, 3.0)),
    ("1601 , B , 102 , 1.5 , 2.5 , 3.5 ;", (1601, "B", 102, 1.5, 2.5, 3.5)),
    ("1600,,103,1e-3,.5,5.;", (1600, "", 103, 0.001, 0.5, 5.0)),
    ("1600,A,104,nan,inf,0;", (1600, "A", 104, float("nan"), float("inf"), 0.0)),
    ("1600,A,112,-Infinity,+INF,NaN;\r", (1600, "A", 112, float("-inf"), float("inf"), float("nan"))),
    (" 1600,a�,113,1,2,3; ", (1600, "a�", 113, 1.0, 2.0, 3.0)),
    ("1600,A,105,1,2;", None),
    ("1600,A,106,1,2,3,;", None),
    ("1600,A,107,1,2,3;;", None),
    ("1600.0,A,108,1,2,3;", None),
    ("1600,A,109,1.5d,2,3;", None),
    ("1600,A,110,,2,3;", None),
    ("usid,action,ts,x,y,z", None),
    ("3000000000,A,111,1,2,3;", None),
    ("1600,A,99999999999999999999,1,2,3;", None),
    ("1600,A,114,0x1p3,2,3;", None),
]
BLANKS = [";", "", "   ", " ;\r", "\t"]


def lines_df(spark, values, path="raw/phone/accel/data_1600_accel_phone.txt"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], schemas.LINES)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_line_cases(spark):
    df = ml.classify(lines_df(spark, [c for c, _ in CASES] + BLANKS))
    got = {r["value"]: r for r in df.collect()}
    for line, expected in CASES:
        r = got[line]
        if expected is None:
            assert r["line_kind"] == ml.REJECTED, line
            assert r["usid"] is None
        else:
            assert r["line_kind"] == ml.RECORD, line
            actual = (r["usid"], r["action"], r["ts"], r["x"], r["y"], r["z"])
            assert all(same(a, e) for a, e in zip(actual, expected)), (line, actual)
    for line in BLANKS:
        assert got[line]["line_kind"] == ml.BLANK, repr(line)


def test_sensor_folders(spark):
    paths = {
        "raw/phone/accel/a.txt": "phone_accel", "raw/phone/gyro/a.txt": "phone_gyro",
        "raw/watch/accel/a.txt": "watch_accel", "raw/watch/gyro/a.txt": "watch_gyro",
        "raw/watch/gyro/.a.swp": None, "raw/watch/gyro/_notes.txt": None, "raw/docs/readme.txt": None,
        "raw/phone/accel/sub/a.txt": None, "x/raw/phone/accel/a.txt": None,
    }
    df = spark.createDataFrame([(p, 1, "1600,A,1,1,2,3;") for p in paths], schemas.LINES)
    recs = {r["sensor"] for r in ml.motion_records(df).collect()}
    assert recs == {v for v in paths.values() if v}


def test_repeated_lines_stay(spark):
    df = lines_df(spark, ["1600,A,1,1,2,3;"] * 3)
    assert ml.motion_records(df).count() == 3
