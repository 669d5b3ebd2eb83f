"""Weather topic jobs: stamped raw rows, province summaries and name checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from .. import schemas
from ..config import run_folder
from ..functions.timefmt import iso_utc
from ..operators import messages as msg, window_parts, windows
from ..sources.tables import read_table
from . import window_index


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def stamp(weather: DataFrame, time_col: str | None = None) -> DataFrame:
    """Add ``ts``: the processing time (or ``time_col``) as ISO text with milliseconds, UTC."""
    t = F.col(time_col) if time_col else F.current_timestamp()
    return weather.withColumn("ts", iso_utc(t))


def weather_stamped(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode topic aemet into the eleven typed columns plus the ingest stamp ``ts``, appended to index
    ``aemet``, where malformed messages are set aside under their own ``kind``."""
    path = f"{target or run_folder(spark, 'weather_stamped')}/aemet"
    aemet = msg.of_topic(_topic(spark, tables_dir), schemas.WEATHER_TOPIC)
    rows = stamp(msg.sort_out(aemet, msg.decode_weather))
    rows.write.mode("append").partitionBy("kind").parquet(path)
    return msg.read_sorted(rows, path)


def province_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per province and minute: readings, mean temperature, total rain and peak gust, written to
    ``aemet_stats_por_provincia``. With a lasting ``target``, each run adds the messages that came since the last one."""
    if target:
        return window_index.resume(spark, tables_dir, window_parts.PROVINCE, "province_stats", f"{target}/aemet_stats_por_provincia")
    rows = windows.province_stats(msg.weather_messages(_topic(spark, tables_dir)))
    target = f"{run_folder(spark, 'province_stats')}/aemet_stats_por_provincia"
    rows.write.parquet(target)
    return spark.read.parquet(target)


def resume_province_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Province summary of aemet messages at or after consumer province_stats' committed offsets, one row per
    province and minute however many runs a minute is spread over."""
    return window_index.resume(spark, tables_dir, window_parts.PROVINCE, "province_stats",
                               f"{target or run_folder(spark, 'province_stats')}/aemet_stats_por_provincia",
                               read_table(spark, tables_dir, "consumer_offsets"))


def fold_name(name: str | None) -> str | None:
    """Strip, decompose to NFD, drop combining marks, upper-case."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name.strip())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).upper()


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


def province_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces split into several groups only by case, accents or white space.

    Names are first reduced to one row per exact name with its message count (a partial
    aggregate), so the Python fold runs once per distinct name, not once per message.
    """
    names = (msg.weather_messages(_topic(spark, tables_dir)).where(F.col("provincia").isNotNull())
             .groupBy("provincia").agg(F.count(F.lit(1)).alias("n")))
    return (names.withColumn("fold", folded("provincia")).groupBy("fold")
            .agg(F.array_sort(F.collect_list("provincia")).alias("variants"), F.sum("n").alias("messages"))
            .where(F.size("variants") >= 2)
            .select("fold", "variants", F.col("messages").cast("long").alias("messages")))
