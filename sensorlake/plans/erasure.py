"""Erasing one subject from the motion result tables.

The tables are a folder with ``data`` (decoded messages), ``archive`` (documents), ``activity_count`` and
``signal_stats``. Erasure writes them anew without the subject. Minima, spreads and distinct users can't be
corrected by subtraction, so windows that the subject was part of are computed again from the messages that
stay; all other windows are taken over as they are.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder
from ..operators import messages as msg, windows
from ..sinks import fs
from ..sources.tables import read_table
from .topics import documents, with_body

MESSAGE = ["part_no", "msg_offset"]
WINDOW_TABLES = {"activity_count": windows.activity_counts, "signal_stats": windows.signal_stats}
REPORT = "target string, removed bigint, changed bigint, kept bigint"


def fill_motion_tables(messages: DataFrame, target: str) -> None:
    """Write the four motion result tables of all smart messages below ``target``."""
    msg.decode_motion(msg.of_topic(messages, schemas.MOTION_TOPIC), keep=(*MESSAGE, "arrival_time")).write.parquet(f"{target}/data")
    with_body(documents(messages)).write.parquet(f"{target}/archive")
    data = messages.sparkSession.read.parquet(f"{target}/data")
    for name, rows_of in WINDOW_TABLES.items():
        rows_of(data).write.parquet(f"{target}/{name}")


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) an equal key in ``keys``; NULL equals NULL."""
    return rows.alias("r").join(keys.alias("k"), [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in keys.columns], how)


def erase_subject(spark: SparkSession, source: str, target: str, usid: int) -> DataFrame:
    """Write the tables of ``source`` to ``target`` as if subject ``usid`` had never sent a message.

    Returns per table how many rows are gone, changed and kept. Messages without a subject stay. ``source`` is
    left as it is: whoever owns it removes it once this has returned."""
    data = spark.read.parquet(f"{source}/data")
    theirs = data.where(F.col("usid") == usid)
    minute = F.date_trunc("minute", "arrival_time").alias("window_start")
    touched = theirs.select("sensor", "action", minute).distinct()
    # The subject's first and last minute bound the scan for messages that share a window with them.
    first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()

    data.where(~F.col("usid").eqNullSafe(usid)).write.parquet(f"{target}/data")
    _matching(spark.read.parquet(f"{source}/archive"), theirs.select(*MESSAGE), "left_anti").write.parquet(f"{target}/archive")
    rest = spark.read.parquet(f"{target}/data")
    if first is not None:
        rest = rest.where(F.col("arrival_time").between(F.lit(first), F.lit(last + timedelta(minutes=1))))
    shared = _matching(rest.select("*", minute), touched, "left_semi").drop("window_start")
    for name, rows_of in WINDOW_TABLES.items():
        others = _matching(spark.read.parquet(f"{source}/{name}"), touched, "left_anti")
        others.unionByName(rows_of(shared)).write.parquet(f"{target}/{name}")

    report, windows_touched = [], touched.count()
    for name in ("data", "archive", *WINDOW_TABLES):
        before, after = (spark.read.parquet(f"{folder}/{name}").count() for folder in (source, target))
        kept = before - windows_touched if name in WINDOW_TABLES else after
        report.append((name, before - after, after - kept, kept))
    return spark.createDataFrame(report, REPORT)


def forget_subject(spark: SparkSession, tables_dir: str, usid: int = 1600, target: str | None = None) -> DataFrame:
    """Fill the motion result tables, erase a subject who withdrew consent and report what changed.

    The tables without the subject are left in ``target``. The version that still held the subject, which this run
    wrote to a folder of its own, is deleted."""
    full = run_folder(spark, "forget_subject_full")
    fill_motion_tables(read_table(spark, tables_dir, "topic_messages"), full)
    report = erase_subject(spark, full, target or run_folder(spark, "forget_subject"), usid)
    fs.remove_own(spark, full)
    return report
