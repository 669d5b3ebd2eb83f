"""Quoted cells that run over several lines, against Python's csv reader. The station files are made up for the tests."""

import csv
import io
import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.csv import cells
from sensorlake.operators.csv_lines import join_quoted_lines
from sensorlake.plans import ingest


def expected(lines):
    """Rows as the csv reader gives them, with their first line; it skips empty lines."""
    reader, found, first = csv.reader(io.StringIO("\n".join(lines) + "\n")), [], 1
    for row in reader:
        found.append((first, row or [""]))
        first = reader.line_num + 1
    return found


@pytest.mark.parametrize("chunk_lines", [1 << 16, 3])
def test_records_equal_those_of_the_csv_reader(spark, chunk_lines):
    random.seed(7)
    files = {f"f{n}": ["".join(random.choices(['"', '""', ",", "a", 'b"', ',"'], [3, 1, 3, 4, 1, 2], k=random.randint(1, 7))) for _ in range(12)] for n in range(60)}
    # The csv reader leaves out the line end behind a cell that is never closed, so every file closes its last one.
    files = {path: [*lines, '"', "x"] if len(expected([*lines, "x"])[-1][1][-1].split("\n")) > 1 else [*lines, "x"] for path, lines in files.items()}
    files |= {"plain": ["a,b", "", "c"], "open": ['a,"b', "", 'c""', "d"]}
    rows = [(path, n, v) for path, lines in files.items() for n, v in enumerate(lines, 1)]
    found = {}
    for r in join_quoted_lines(spark.createDataFrame(rows, schemas.LINES), chunk_lines).select("path", "line_no", "value", cells(F.col("value")).alias("c")).collect():
        found.setdefault(r["path"], []).append((r["line_no"], r["c"]))
    assert sorted(found.pop("open")) == [(1, ["a", 'b\n\nc"\nd'])]
    files.pop("open")
    for path, own in found.items():
        assert sorted(own) == expected(files[path]), files[path]


def test_daily_table(spark):
    folder, target = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    first = ["Fecha,indicativo,nombre,tmin,hrMax,horatmin", '2024-02-29,S1,"Upper', 'Station","1,5",80.9,12:10', "2024-02-30,S1,x,1,1,1", "2024-3-01,S1,x,1,1,1",
             "2024-03-01,,x,1,1,1", "2024-03-01,S2,old,-,1,Varias", "2024-03-01,S2,,2,,"]
    second = ["indicativo,fecha,tmax", 'S2,2024-03-01,"20,1"']
    rows = [(path, n, v) for path, lines in (("aemet/a.csv", first), ("aemet/b.csv", second)) for n, v in enumerate(lines, 1)]
    spark.createDataFrame(rows[:len(first)], schemas.LINES).write.parquet(f"{folder}/weather_lines.parquet")
    days = lambda: {(r["indicativo"], r["fecha"]): (r["nombre"], r["tmin"], r["tmax"], r["hrmax"], r["horatmin"])
                    for r in ingest.weather_daily_table(spark, folder, target).collect()}
    one = {("S1", date(2024, 2, 29)): ("Upper\nStation", 1.5, None, 80, "12:10"), ("S2", date(2024, 3, 1)): (None, 2.0, None, None, None)}
    assert days() == one == days()
    assert spark.read.parquet(f"{target}/set_aside").distinct().count() == 3
    spark.createDataFrame(rows[len(first):], schemas.LINES).write.mode("append").parquet(f"{folder}/weather_lines.parquet")
    assert days() == one | {("S2", date(2024, 3, 1)): (None, None, 20.1, None, None)}
