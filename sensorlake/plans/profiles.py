"""Summaries of the raw feeds that arrival-time windows cannot show: recordings, stations and climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import motion_lines as ml, weather_csv as wc
from ..sources.tables import read_table
from .weather import folded


def sessions(records: DataFrame, chunk_ticks: int = 3_600 * 10**9) -> DataFrame:
    """Runs of one activity per subject and sensor, in order of the device clock.

    Equal readings of the clock are merged into counts, and each subject's recording is cut into chunks of
    ``chunk_ticks`` clock ticks (an hour of nanoseconds), so a subject with many records is spread over many
    tasks. Runs are found within each chunk; those that touch across a border are then joined from the far
    smaller table of runs.
    """
    who = ["usid", "sensor"]
    ts = F.col("ts").cast("decimal(20,0)")
    moments = (records.groupBy(*who, "ts", "action").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("chunk", F.expr(f"ts div {chunk_ticks}")))
    in_chunk = Window.partitionBy(*who, "chunk").orderBy("ts", "action")
    # A moment with several records has steps of 0 between them.
    step = F.greatest(ts - F.lag(ts).over(in_chunk), F.when(F.col("n") > 1, F.lit(0)))
    starts = (~F.lag("action").over(in_chunk).eqNullSafe(F.col("action"))).cast("int")
    parts = (moments.withColumn("step", step).withColumn("starts", starts)
             .withColumn("run", F.sum("starts").over(in_chunk))
             .groupBy(*who, "chunk", "run", "action")
             .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").alias("samples"),
                  F.max("step").alias("step")))
    in_order = Window.partitionBy(*who).orderBy("chunk", "run")
    border = F.when(F.col("run") == 1, F.col("start_ts").cast("decimal(20,0)")
                    - F.lag("end_ts").over(in_order).cast("decimal(20,0)"))
    starts = (~F.lag("action").over(in_order).eqNullSafe(F.col("action"))).cast("int")
    return (parts.withColumn("step", F.greatest("step", border)).withColumn("starts", starts)
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy(*who, "session", "action")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("samples").alias("samples"), F.max("step").cast("decimal(20,0)").alias("max_step"))
            .select(*who, "action", "start_ts", "end_ts", "samples", "max_step"))


def motion_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's recording per sensor as runs of one activity, with the longest gap in each run."""
    return sessions(ml.motion_records(read_table(spark, tables_dir, "motion_lines")))


def station_profiles(records: DataFrame) -> DataFrame:
    """Readings, provinces and altitudes of every station; ``province_count`` takes spellings that differ in
    case or accents as one. Records are counted per distinct combination first, so names are folded once each."""
    seen = records.groupBy("indicativo", "provincia", "altitud").agg(F.count(F.lit(1)).alias("n"))
    return (seen.withColumn("fold", folded("provincia")).groupBy("indicativo")
            .agg(F.sum("n").alias("readings"), F.array_sort(F.collect_set("provincia")).alias("provinces"),
                 F.size(F.collect_set("fold")).cast("long").alias("province_count"),
                 F.array_sort(F.collect_set("altitud")).alias("altitudes")))


def weather_station_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather station's readings, provinces and altitudes, to find stations with several provinces."""
    return station_profiles(wc.clean_weather(read_table(spark, tables_dir, "weather_lines")))


def province_months(records: DataFrame) -> DataFrame:
    """Monthly readings, mean temperature, total rain (NULL as 0.0) and peak gust per province, by the date in
    column ``fecha``; a record that several files repeat counts once."""
    valid = F.col("fecha").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.expr("try_cast(fecha AS DATE)").isNotNull()
    dated = records.withColumn("fecha", F.when(valid, F.col("fecha")))
    return (dated.select("fecha", *wc.KEPT_COLUMNS).distinct()
            .groupBy("provincia", F.substring("fecha", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("num_lecturas"), F.avg("tmed").alias("tmed_promedio"),
                 F.sum(F.coalesce("prec", F.lit(0.0))).alias("prec_acumulada"), F.max("racha").alias("racha_maxima")))


def monthly_province_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's monthly temperature, rain and gusts, by the dates that the weather files carry."""
    return province_months(wc.weather_records(read_table(spark, tables_dir, "weather_lines"), also=("fecha",)))
