"""Keyed signal statistics index jobs over its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder
from ..sinks import tables as sink
from ..sources.tables import read_table
from .motion import STAT_ORDER, current_index, signal_stats_rows

MEASURES = schemas.SIGNAL_MEASURES


def read_latest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving write per (sensor, action, window_start): greatest batch_id, then the
    latest written_at, then the greatest write_id."""
    cur = current_index(read_table(spark, tables_dir, "stat_writes"))
    return cur.select("sensor", "action", "window_start", *MEASURES, "batch_id", "write_id")


def compact(stat_writes: DataFrame, table: str) -> str:
    """Write the surviving write per key as the next version of ``table``; readers switch to
    it only once it is complete. Returns the version's folder."""
    cols = [f.name for f in schemas.STAT_WRITES.fields]
    return sink.write_version(current_index(stat_writes).select(*cols), table)


def compact_stat_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the write log into a new table holding only the surviving write per key."""
    table = f"{run_folder(spark, 'compact_stat_writes')}/signal_stats"
    compact(read_table(spark, tables_dir, "stat_writes"), table)
    return sink.read_current(spark, table)


def stale_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose last delivered write (latest written_at, then write_id) is not the surviving
    write and differs from it in a measure. Both are found in one grouped pass."""
    w = read_table(spark, tables_dir, "stat_writes")
    vals = [F.col(c) for c in MEASURES]
    agg = w.groupBy(*schemas.SIGNAL_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in STAT_ORDER], *vals)).alias("s"),
        F.max(F.struct(F.col("written_at"), F.col("write_id"), F.col("batch_id"), *vals)).alias("l"),
    )
    differs = F.lit(False)
    for c in MEASURES:
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    return (agg.where((F.col("s.write_id") != F.col("l.write_id")) & differs)
            .select(*schemas.SIGNAL_KEY, F.col("s.write_id").alias("survivor_write_id"),
                    F.col("s.batch_id").alias("survivor_batch_id"), F.col("l.write_id").alias("last_write_id"),
                    F.col("l.batch_id").alias("last_batch_id")))


def index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the signal statistics index disagrees with a recount from the topic: a key
    only in the index, only in the topic, or with a different sample or distinct user count.

    Both sides are aggregates keyed by (sensor, action, window_start), joined with NULL equal
    to NULL; counts are compared exactly (a NULL count differs from any number), so rounding of
    the stored measures does not matter.
    """
    index = current_index(read_table(spark, tables_dir, "stat_writes")) \
        .select(*schemas.SIGNAL_KEY, F.col("sample_cnt").alias("index_samples"),
                F.col("unique_users").alias("index_users"))
    recount = signal_stats_rows(read_table(spark, tables_dir, "topic_messages")) \
        .select(*[F.col(k).alias(f"t_{k}") for k in schemas.SIGNAL_KEY],
                F.col("sample_cnt").alias("topic_samples"), F.col("unique_users").alias("topic_users"))
    on = [F.col(k).eqNullSafe(F.col(f"t_{k}")) for k in schemas.SIGNAL_KEY]
    joined = index.join(recount, on, "full_outer")
    status = (F.when(F.col("t_window_start").isNull(), F.lit("only_in_index"))
              .when(F.col("window_start").isNull(), F.lit("only_in_topic"))
              .when(~F.col("index_samples").eqNullSafe(F.col("topic_samples"))
                    | ~F.col("index_users").eqNullSafe(F.col("topic_users")), F.lit("counts_differ")))
    keys = [F.coalesce(F.col(k), F.col(f"t_{k}")).alias(k) for k in schemas.SIGNAL_KEY]
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*keys, "status", "index_samples", "topic_samples", "index_users", "topic_users"))
