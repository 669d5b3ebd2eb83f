"""Accelerometer and gyroscope recordings of one device joined into readings with six axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import shuffle_partitions_for, written
from ..operators import motion_lines as ml
from ..sources.tables import read_table

# Clock ticks (nanoseconds) that a gyroscope record may lie away: one step of a sensor that reads 20 times a second.
REACH = 50_000_000
# Rows that one task sorts, at about 500 bytes each.
ROWS_PER_TASK = 250_000
ACTIVITY = ["path", "usid", "action"]
TICKS = "decimal(20,0)"


def since_start(records: DataFrame) -> DataFrame:
    """Records with ``elapsed``, the ticks since the first line of the same file, subject and activity.

    Clocks of two sensors start at different values, so only these spans can be compared."""
    first = records.groupBy(*ACTIVITY).agg(F.min_by("ts", "line_no").alias("start"))
    return (records.join(first, ACTIVITY)
            .withColumn("elapsed", (F.col("ts").cast(TICKS) - F.col("start").cast(TICKS)).cast(TICKS)).drop("start"))


def nearest(accel: DataFrame, gyro: DataFrame, reach: int = REACH, chunk_ticks: int = 60 * 10**9) -> DataFrame:
    """For each distinct ``path``, ``usid``, ``action`` and ``elapsed`` of ``accel``, the nearest gyroscope reading
    with equal path, subject and activity as ``gyro`` (NULL if none is within ``reach``).

    Equal moments are merged first and recordings are cut into chunks, so neither a stuck clock nor a long
    recording fills one task. Readings near a border also go to the chunk beyond it. Within a chunk only the
    last reading before and the first after a moment are looked at; no pairs are formed.
    """
    if reach >= chunk_ticks:
        raise ValueError("chunks must be longer than the reach")
    reading = F.struct("line_no", "x", "y", "z")
    both = (accel.select(*ACTIVITY, "elapsed", F.lit(True).alias("wanted"), F.when(F.lit(False), reading).alias("gyro"))
            .unionByName(gyro.select(*ACTIVITY, "elapsed", F.lit(False).alias("wanted"), reading.alias("gyro"))))
    moments = both.groupBy(*ACTIVITY, "elapsed").agg(F.bool_or("wanted").alias("wanted"), F.min("gyro").alias("gyro"))

    own, low, high = (F.expr(f"(elapsed + {shift}) div {chunk_ticks}") for shift in (0, -reach, reach))
    chunks = F.when(F.col("gyro").isNull(), F.array(own)).otherwise(F.array_distinct(F.array(own, low, high)))
    placed = (moments.withColumn("own", own).withColumn("chunk", F.explode(chunks))
              .withColumn("at", F.when(F.col("gyro").isNotNull(), F.struct("elapsed", "gyro"))))
    chunk = Window.partitionBy(*ACTIVITY, "chunk")
    sides = placed.select(*ACTIVITY, "elapsed", (F.col("wanted") & (F.col("own") == F.col("chunk"))).alias("wanted"),
                          F.last("at", ignorenulls=True).over(chunk.orderBy("elapsed")).alias("before"),
                          F.last("at", ignorenulls=True).over(chunk.orderBy(F.desc("elapsed"))).alias("after")).where("wanted")
    # Of two equally near readings the earlier one counts.
    earlier = F.col("after").isNull() | (F.col("elapsed") - F.col("before.elapsed") <= F.col("after.elapsed") - F.col("elapsed"))
    found = sides.withColumn("near", F.when(earlier, F.col("before")).otherwise(F.col("after")))
    return found.select(*ACTIVITY, "elapsed", F.when(F.abs(F.col("elapsed") - F.col("near.elapsed")) <= reach, F.col("near.gyro")).alias("gyro"))


def six_axes(records: DataFrame) -> DataFrame:
    """One row per accelerometer record, with the nearest reading of the gyroscope file recorded beside it."""
    with shuffle_partitions_for(records.sparkSession, records.count(), ROWS_PER_TASK):
        # Written, as the table would otherwise stay dealt by activity and a long recording fill one task.
        timed = written(since_start(records), "six_axis_timed")
        accel = (timed.where(F.col("sensor").endswith("_accel")).withColumn("file", F.col("path"))
                 .withColumn("path", F.replace("path", F.lit("accel"), F.lit("gyro"))))
        found = nearest(accel, timed.where(F.col("sensor").endswith("_gyro")))
        return written(accel.join(found, [*ACTIVITY, "elapsed"]).select(
            F.col("file").alias("path"), "line_no", F.split_part("sensor", F.lit("_"), F.lit(1)).alias("device"), "usid", "action", "elapsed",
            "x", "y", "z", *[F.col(f"gyro.{a}").alias(f"gyro_{a}") for a in "xyz"]), "six_axis_readings")


def six_axis_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accelerometer record with the turning rates that the same device measured at that moment.

    The lines are parsed once into a table of records, which the steps of the join then read."""
    lines = ml.classify(ml.sensor_files(read_table(spark, tables_dir, "motion_lines")))
    records = lines.where(F.col("line_kind") == ml.RECORD).select("path", "line_no", "sensor", "usid", "action", "ts", "x", "y", "z")
    return six_axes(written(records, "six_axis_records"))
