"""Raw file readers and plan shapes. The sensor files written here are invented for the test."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from sensorlake.operators import motion_lines as ml, weather_csv as wc
from sensorlake.plans import ingest, motion
from sensorlake.sources.files import read_text_lines


def write(root: Path, rel: str, text: str, mode="w"):
    p = root / rel
    p.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(text, bytes):
        p.write_bytes(text)
    else:
        p.write_text(text)


def test_read_text_lines_numbers_lines(spark):
    root = Path(tempfile.mkdtemp(dir="/tmp"))
    write(root, "raw/phone/accel/data_1600.txt", "1600,A,1,1,2,3;\r\n\r\n1600,B,2,1,2,3;\r\n")
    write(root, "raw/watch/gyro/data_1601.txt", b"1601,\xffX,3,1,2,3;\n1601,X,4,1,2;\n")
    write(root, "raw/watch/gyro/.hidden.txt", "1601,X,5,1,2,3;\n")
    lines = read_text_lines(spark, str(root))
    got = sorted((r["path"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [
        ("raw/phone/accel/data_1600.txt", 1, "1600,A,1,1,2,3;"),
        ("raw/phone/accel/data_1600.txt", 2, ""),
        ("raw/phone/accel/data_1600.txt", 3, "1600,B,2,1,2,3;"),
        ("raw/watch/gyro/data_1601.txt", 1, "1601,�X,3,1,2,3;"),
        ("raw/watch/gyro/data_1601.txt", 2, "1601,X,4,1,2;"),
    ]
    recs = sorted((r["sensor"], r["action"], r["ts"]) for r in ml.motion_records(lines).collect())
    assert recs == [("phone_accel", "A", 1), ("phone_accel", "B", 2), ("watch_gyro", "�X", 3)]
    unnumbered = read_text_lines(spark, str(root), numbered=False)
    assert ml.motion_records(unnumbered).count() == 3


def test_weather_csv_files(spark):
    root = Path(tempfile.mkdtemp(dir="/tmp"))
    write(root, "aemet/a.csv", "﻿indicativo,tmed\nS1,\"1,5\"\n\nS2,x\n")
    lines = read_text_lines(spark, str(root))
    got = sorted(tuple(r)[:5] for r in wc.clean_weather(lines).collect())
    assert got == [("S1", None, None, None, 1.5), ("S2", None, None, None, None)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm_and_prunes(spark, root):
    from sensorlake.sources.tables import read_table
    df = motion.signal_stats_rows(read_table(spark, f"{root}/sf0.01", "topic_messages"))
    text = plan_text(df)
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "EqualTo(topic,smart)" in text
    assert "ReadSchema: struct<topic:string,arrival_time:timestamp,payload:binary>" in text
    assert "partial_" in text


def test_line_validation_has_no_shuffle(spark, root):
    from sensorlake.sources.tables import read_table
    lines = read_table(spark, f"{root}/sf0.01", "motion_lines")
    text = plan_text(ml.motion_records(lines))
    assert "Exchange" not in text and "EvalPython" not in text


def test_capped_records_stay_in_their_partitions(spark):
    records = spark.range(0, 1000, 1, 8).withColumnRenamed("id", "value")
    for cap, expected in ((600, 600), (5000, 1000), (0, 0)):
        kept = ingest._capped(records, cap)
        assert kept.columns == ["value"] and kept.distinct().count() == kept.count() == expected
    assert ingest._capped(records, 600).select(F.spark_partition_id()).distinct().count() > 1
