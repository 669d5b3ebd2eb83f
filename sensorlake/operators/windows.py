"""One-minute window aggregates of the motion and weather feeds.

Every aggregate here is algebraic (count, sum, mean, min, max, population variance) or a
distinct count, so Spark computes partial results before the shuffle; a hot key costs one
small partial row per input partition, never a task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.timefmt import WINDOW, iso_utc, minute_window


def with_arrival_time(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """Give every row an ``arrival_time``: the supplied column, or the processing time of its
    micro-batch when the source carries no time of its own."""
    t = F.col(time_col) if time_col else F.current_timestamp()
    return df.withColumn("arrival_time", t.cast("timestamp"))


def closed(rows: DataFrame, as_of, size_minutes: int = 1, start_col: str = "window_start") -> DataFrame:
    """Rows of windows already closed at ``as_of`` (window end at or before it): final rows
    that later input cannot change. Used on keyed targets written in update mode."""
    end = F.col(start_col) + F.expr(f"INTERVAL {size_minutes} MINUTES")
    return rows.where(end <= F.lit(as_of))


def magnitude() -> Column:
    return F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))


def signal_magnitude_area() -> Column:
    return (F.abs("x") + F.abs("y") + F.abs("z")) / 3


def population_std(c: str) -> Column:
    """Population standard deviation: 0 for a single finite value, NaN if any value is NaN or infinite."""
    alone = (F.count(c) == 1) & (F.abs(F.max(c)) < float("inf"))
    return F.when(alone, F.lit(0.0)).otherwise(F.stddev_pop(c))


def signal_measures(streaming: bool = False) -> list[Column]:
    users = F.size(F.collect_set("usid")).cast("long") if streaming else F.count_distinct("usid")
    mag, sma = magnitude(), signal_magnitude_area()
    return [
        F.avg(mag).alias("avg_magnitude"),
        F.avg(sma).alias("sma"),
        population_std("x").alias("std_x"),
        population_std("y").alias("std_y"),
        population_std("z").alias("std_z"),
        (F.max("x") - F.min("x")).alias("range_x"),
        (F.max("y") - F.min("y")).alias("range_y"),
        (F.max("z") - F.min("z")).alias("range_z"),
        users.alias("unique_users"),
        F.count(F.lit(1)).alias("sample_cnt"),
    ]


def signal_stats(motion: DataFrame, time_col: str = "arrival_time", size: str = WINDOW, streaming: bool = False) -> DataFrame:
    """Ten signal measures per (sensor, action, window), labelled by window start. With ``streaming`` users are
    counted from the set of their ids, as Spark allows no distinct aggregates on streams."""
    agg = motion.groupBy("sensor", "action", minute_window(time_col, size).alias("w")) \
        .agg(*signal_measures(streaming))
    return agg.select("sensor", "action", "avg_magnitude", "sma", "std_x", "std_y", "std_z",
                      "range_x", "range_y", "range_z", "unique_users", "sample_cnt",
                      F.col("w.start").alias("window_start"))


def activity_counts(motion: DataFrame, time_col: str = "arrival_time", size: str = WINDOW) -> DataFrame:
    """Messages per (sensor, action, window), labelled by window start."""
    return (motion.groupBy("sensor", "action", minute_window(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("sensor", "action", "cnt", F.col("w.start").alias("window_start")))


def approx_users(motion: DataFrame, rsd: float = 0.02, time_col: str = "arrival_time",
                 size: str = WINDOW) -> DataFrame:
    """Estimated distinct users and exact sample count per (sensor, action, window)."""
    return (motion.groupBy("sensor", "action", minute_window(time_col, size).alias("w"))
            .agg(F.approx_count_distinct("usid", rsd).alias("approx_users"),
                 F.count(F.lit(1)).alias("sample_cnt"))
            .select("sensor", "action", F.col("w.start").alias("window_start"), "approx_users", "sample_cnt"))


def province_stats(weather: DataFrame, time_col: str = "arrival_time", size: str = WINDOW) -> DataFrame:
    """Count, mean temperature, total rain (NULL as 0.0) and peak gust per (provincia, window),
    labelled by the window's exclusive end as ISO text."""
    agg = weather.groupBy("provincia", minute_window(time_col, size).alias("w")).agg(
        F.count(F.lit(1)).alias("num_lecturas"),
        F.avg("tmed").alias("tmed_promedio"),
        F.sum(F.coalesce(F.col("prec"), F.lit(0.0))).alias("prec_acumulada"),
        F.max("racha").alias("racha_maxima"),
    )
    return agg.select("provincia", iso_utc(F.col("w.end")).alias("window_end"), "num_lecturas",
                      "tmed_promedio", "prec_acumulada", "racha_maxima")
