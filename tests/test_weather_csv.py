"""Weather CSV cleaning on a hand-made file (stations and values are invented)."""

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import csv, numbers, text
from sensorlake.operators import weather_csv as wc

FILE = [
    "﻿fecha,indicativo, Nombre ,provincia,altitud,tmed,prec,tmin,dir,velmedia,racha,hrMedia,sol",
    '2024-01-01,S1,"CÁDIZ, PUERTO",CADIZ,2,"12,5",Ip,"8,0",27,"3,1","9,4",71,"6,2"',
    '2024-01-01,S2,SORIA,SORIA,1082,"-3,2","0,0","-7,0",Varias,,-,NaN,null',
    "2024-01-02,S3,CORTA",
    "",
    "2024-01-02,,,,,,,,,,,,",
]
EXPECTED = [
    ("S1", "CÁDIZ, PUERTO", "CADIZ", 2, 12.5, None, 27, 3.1, 9.4, 71, 6.2),
    ("S2", "SORIA", "SORIA", 1082, -3.2, 0.0, None, None, None, None, None),
    ("S3", "CORTA", None, None, None, None, None, None, None, None, None),
    (None,) * 11,
]


def lines(spark, rows, path="aemet/a.csv"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(rows)], schemas.LINES)


def test_fixture_file(spark):
    got = [tuple(r) for r in wc.clean_weather(lines(spark, FILE)).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED, key=repr)


def test_number_cells(spark):
    cases = {"12,5": 12.5, "-3,2": -3.2, ",5": 0.5, "5,": 5.0, "667": 667.0, "08": 8.0, "1,5e3": 1500.0,
             "1e3": 1.0, "1.234,5": 1.234, "12abc": 12.0, "12:30": 12.0, "Ip": None, "Acum": None,
             "inf": None, "<0,1": None, "": None, "-": None, "Varias": None, "NaN": None, "null": None,
             "None": None, " 7 ": 7.0}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    out = df.select("c", numbers.weather_number(text.clean_text(F.col("c"))).alias("v"),
                    numbers.weather_int(text.clean_text(F.col("c"))).alias("i")).collect()
    for r in out:
        assert r["v"] == cases[r["c"]], r
        assert r["i"] == (None if cases[r["c"]] is None else int(cases[r["c"]])), r


def test_csv_cells(spark):
    rows = {
        'a,"b,c",d': ["a", "b,c", "d"],
        '"x""y",,z': ['x"y', "", "z"],
        ',': ["", ""],
        '': [""],
        'ab"c,"d"e': ['ab"c', "de"],
        '""""': ['"'],
    }
    df = spark.createDataFrame([(k,) for k in rows], "line string")
    for r in df.select("line", csv.cells(F.col("line")).alias("c")).collect():
        assert r["c"] == rows[r["line"]], r


def test_duplicate_header_later_wins(spark):
    f = ["indicativo,tmed, TMED ", "S1,1,2", "S2,3"]
    got = sorted(tuple(r)[:5] for r in wc.clean_weather(lines(spark, f)).collect())
    assert got == [("S1", None, None, None, 2.0), ("S2", None, None, None, None)]


def test_header_without_kept_columns_publishes_nothing(spark):
    f = ["fecha,tmin", "2024-01-01,3"]
    assert wc.clean_weather(lines(spark, f)).count() == 0


def test_header_positions(spark):
    pos = wc.header_positions(lines(spark, ["a,tmed,b,TMED,sol"])).collect()[0]
    assert pos["pos_tmed"] == 4 and pos["matches_tmed"] == 2 and pos["pos_sol"] == 5
    assert pos["pos_prec"] is None and pos["kept_columns"] == 2 and pos["header_cells"] == 5
