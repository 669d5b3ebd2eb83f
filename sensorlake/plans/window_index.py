"""Keyed window tables that lasting jobs fill run by run.

Each run adds parts of windows together with the offsets it read up to (see ``sinks.runs``). Readers merge
the parts, so a window that was cut by a stop, or that gets late messages, holds every message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..operators import messages as msg, offsets
from ..operators.window_parts import SIGNAL, WindowKind
from ..sinks import runs
from ..sources.tables import read_table

# After so many runs their parts are merged, so that readers never open more of them.
MERGE_EVERY = 100


def decoded(kind: WindowKind, messages: DataFrame) -> DataFrame:
    """Messages of the kind's topic decoded, with their arrival time."""
    return msg.motion_messages(messages) if kind.topic == schemas.MOTION_TOPIC else msg.weather_messages(messages)


def parts_in(spark: SparkSession, kind: WindowKind, index: str) -> DataFrame:
    return runs.read(spark, index, "parts", kind.parts(decoded(kind, spark.createDataFrame([], schemas.TOPIC_MESSAGES))).schema)


def offsets_in(spark: SparkSession, index: str) -> DataFrame:
    return runs.read(spark, index, "offsets", schemas.CONSUMER_OFFSETS)


def read_index(spark: SparkSession, kind: WindowKind, index: str) -> DataFrame:
    """The window table as it stands. Rows taken over from elsewhere count where no message has been added."""
    rows = kind.rows(parts_in(spark, kind, index))
    taken = runs.read(spark, index, "rows", rows.schema)
    if not taken.inputFiles():
        return rows
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in kind.key]
    return rows.unionByName(taken.alias("old").join(rows.select(*kind.key).alias("new"), same, "left_anti"))


def unread(spark: SparkSession, tables_dir: str, consumer: str, topic: str, index: str, log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Messages after the offsets in ``log`` and those of the index's own runs, and the offsets to commit with them."""
    own = offsets_in(spark, index)
    return offsets.pending_messages(read_table(spark, tables_dir, "topic_messages"), own if log is None else log.unionByName(own), consumer, topic)


def add_messages(messages: DataFrame, kind: WindowKind, index: str, commits: DataFrame | None = None, run: int | None = None) -> None:
    """Add messages to the index as one run. A ``run`` that is already there is not added again."""
    spark = messages.sparkSession
    tables = {"parts": kind.parts(decoded(kind, messages))}
    if commits is not None:
        tables["offsets"] = commits
    if runs.commit(spark, index, tables, run) and len(runs.folders(spark, index)) > MERGE_EVERY:
        replace_all(spark, kind, index, kind.merge(parts_in(spark, kind, index)), run=runs.last_run(spark, index))


def replace_all(spark: SparkSession, kind: WindowKind, index: str, parts: DataFrame, commits: DataFrame | None = None,
                rows: DataFrame | None = None, run: int | None = None) -> None:
    """Let ``parts`` and ``rows`` stand for everything up to ``run``. Offsets committed so far are kept."""
    log = offsets_in(spark, index) if commits is None else offsets_in(spark, index).unionByName(commits)
    latest = offsets.latest_commits(log).select(*schemas.CONSUMER_OFFSETS.fieldNames())
    taken = runs.read(spark, index, "rows", kind.rows(parts).schema) if rows is None else rows
    runs.commit(spark, index, {"parts": parts, "offsets": latest, "rows": taken}, run, whole=True)


def resume(spark: SparkSession, tables_dir: str, kind: WindowKind, consumer: str, index: str, log: DataFrame | None = None) -> DataFrame:
    """Add what ``consumer`` has not read yet and return the table."""
    pending, commits = unread(spark, tables_dir, consumer, kind.topic, index, log)
    add_messages(pending, kind, index, commits)
    return read_index(spark, kind, index)


def catch_up(spark: SparkSession, tables_dir: str, consumer: str, index: str, log: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute every signal window with an unread message anew, over all its messages, and keep the others.

    An index without a run so far starts from the rows of ``earlier``.
    """
    kind = SIGNAL
    old_rows = earlier if runs.last_run(spark, index) < 0 else runs.read(spark, index, "rows", earlier.schema)
    pending, commits = unread(spark, tables_dir, consumer, kind.topic, index, log)
    # No window before that of the earliest unread message changes; this bound reaches the scan.
    first = pending.agg(F.date_trunc("minute", F.min("arrival_time"))).first()[0]
    if first is not None or runs.last_run(spark, index) < 0:
        touched = decoded(kind, pending).select("sensor", "action", F.date_trunc("minute", "arrival_time").alias("window_start")).distinct()
        recent = read_table(spark, tables_dir, "topic_messages").where(F.col("arrival_time") >= F.lit(first))

        def only(rows: DataFrame, how: str) -> DataFrame:
            return rows.alias("a").join(touched.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in kind.key], how)

        parts = only(parts_in(spark, kind, index), "left_anti").unionByName(only(kind.parts(decoded(kind, recent)), "left_semi"))
        replace_all(spark, kind, index, parts, commits, only(old_rows, "left_anti"))
    return read_index(spark, kind, index)
