"""Window aggregates as parts that can be added up, so that a window may fill over many runs.

A part holds counts, sums, extremes and the squared deviations from its own mean. Parts of one window are
merged exactly, whichever messages each of them covers. Distinct users are kept as bitmaps: a part covers the
users of one range of 32,768 ids, and parts of the same range are united by OR.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import schemas
from ..functions.timefmt import WINDOW, iso_utc, minute_window
from .windows import magnitude, signal_magnitude_area

AXES = "xyz"
_SUMS = ["sample_cnt", "full", "magnitude", "area"]


def motion_parts(motion: DataFrame, group: list[Column]) -> DataFrame:
    """The signal measures of decoded motion messages as parts of ``group``."""
    mag, sma = magnitude(), signal_magnitude_area()
    measures = [F.count(F.lit(1)).alias("sample_cnt"), F.count(mag).alias("full"), F.sum(mag).alias("magnitude"), F.sum(sma).alias("area")]
    for a in AXES:
        alone = (F.count(a) == 1) & (F.abs(F.max(a)) < float("inf"))
        measures += [F.count(a).alias(f"n_{a}"), F.avg(a).alias(f"mean_{a}"),
                     F.when(alone, 0.0).otherwise(F.var_pop(a) * F.count(a)).alias(f"off_{a}"), F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}")]
    users = F.expr("bitmap_construct_agg(DISTINCT bitmap_bit_position(usid))")
    return motion.groupBy(*group, F.expr("bitmap_bucket_number(usid)").alias("id_range")).agg(*measures, users.alias("users"))


def around(parts: DataFrame, means: dict[str, Column]) -> DataFrame:
    """``parts`` with their deviations taken from ``means`` (by axis) instead of their own, which makes them sums."""
    moved = {f"off_{a}": F.col(f"off_{a}") + F.col(f"n_{a}") * F.pow(F.col(f"mean_{a}") - means[a], F.lit(2)) for a in AXES}
    return parts.withColumns(moved).withColumns({f"mean_{a}": means[a] for a in AXES})


def _around_own(parts: DataFrame, by: list[str]) -> DataFrame:
    group = Window.partitionBy(*by)
    means = {f"__{a}": F.sum(F.col(f"n_{a}") * F.col(f"mean_{a}")).over(group) / F.nullif(F.sum(f"n_{a}").over(group), F.lit(0)) for a in AXES}
    return around(parts.withColumns(means), {a: F.col(f"__{a}") for a in AXES}).drop(*means)


def added_up(parts: DataFrame, by: list[str]) -> DataFrame:
    """One part per group and id range, of parts whose deviations are from the mean of the group."""
    sums = [F.sum(c).alias(c) for c in _SUMS]
    for a in AXES:
        sums += [F.sum(f"n_{a}").alias(f"n_{a}"), F.max(f"mean_{a}").alias(f"mean_{a}"), F.sum(f"off_{a}").alias(f"off_{a}"),
                 F.min(f"min_{a}").alias(f"min_{a}"), F.max(f"max_{a}").alias(f"max_{a}")]
    return parts.groupBy(*by, "id_range").agg(*sums, F.expr("bitmap_or_agg(users)").alias("users"))


def measures_of(parts: DataFrame, by: list[str]) -> DataFrame:
    """The ten signal measures per group, from what ``added_up`` gives."""
    def spread(a):
        return F.sqrt(F.sum(f"off_{a}") / F.nullif(F.sum(f"n_{a}"), F.lit(0))).alias(f"std_{a}")

    return parts.groupBy(*by).agg(
        (F.sum("magnitude") / F.nullif(F.sum("full"), F.lit(0))).alias("avg_magnitude"), (F.sum("area") / F.nullif(F.sum("full"), F.lit(0))).alias("sma"),
        *[spread(a) for a in AXES], *[(F.max(f"max_{a}") - F.min(f"min_{a}")).alias(f"range_{a}") for a in AXES],
        F.sum(F.expr("bitmap_count(users)")).alias("unique_users"), F.sum("sample_cnt").alias("sample_cnt"))


# ---- the three kinds of window ---------------------------------------------------------------

@dataclass(frozen=True)
class WindowKind:
    """How one keyed window table is kept: ``parts`` of decoded messages, fewer parts by ``merge``, rows by ``rows``."""

    name: str
    topic: str
    key: tuple[str, ...]
    parts: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


def _minute(time_col: str = "arrival_time") -> Column:
    return minute_window(time_col, WINDOW)["start"]


def signal_parts(motion: DataFrame) -> DataFrame:
    return motion_parts(motion, [F.col("sensor"), F.col("action"), _minute().alias("window_start")])


def merged_signal_parts(parts: DataFrame) -> DataFrame:
    return added_up(_around_own(parts, [*schemas.SIGNAL_KEY, "id_range"]), schemas.SIGNAL_KEY)


def signal_rows(parts: DataFrame) -> DataFrame:
    return measures_of(added_up(_around_own(parts, schemas.SIGNAL_KEY), schemas.SIGNAL_KEY), schemas.SIGNAL_KEY) \
        .select(*schemas.SIGNAL_STATS_COLUMNS)


def count_parts(motion: DataFrame) -> DataFrame:
    return motion.groupBy("sensor", "action", _minute().alias("window_start")).agg(F.count(F.lit(1)).alias("cnt"))


def merged_count_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*schemas.ACTIVITY_KEY).agg(F.sum("cnt").alias("cnt"))


def province_parts(weather: DataFrame) -> DataFrame:
    end = minute_window("arrival_time", WINDOW)["end"]
    return (weather.groupBy("provincia", end.alias("end"))
            .agg(F.count(F.lit(1)).alias("num_lecturas"), F.count("tmed").alias("temperatures"), F.sum("tmed").alias("warmth"),
                 F.sum(F.coalesce("prec", F.lit(0.0))).alias("prec_acumulada"), F.max("racha").alias("racha_maxima")))


def merged_province_parts(parts: DataFrame) -> DataFrame:
    sums = ["num_lecturas", "temperatures", "warmth", "prec_acumulada"]
    return parts.groupBy("provincia", "end").agg(*[F.sum(c).alias(c) for c in sums], F.max("racha_maxima").alias("racha_maxima"))


def province_rows(parts: DataFrame) -> DataFrame:
    return merged_province_parts(parts).select(
        "provincia", iso_utc(F.col("end")).alias("window_end"), "num_lecturas",
        (F.col("warmth") / F.nullif("temperatures", F.lit(0))).alias("tmed_promedio"), "prec_acumulada", "racha_maxima")


# ---- hourly figures with subtotals ---------------------------------------------------------

DIMENSIONS = {"hour": "hour_start", "sensor": "sensor", "action": "action"}
OVERVIEW_KEY = ["level", *DIMENSIONS.values()]


def hour_parts(motion: DataFrame) -> DataFrame:
    return motion_parts(motion, [F.date_trunc("hour", "arrival_time").alias("hour_start"), F.col("sensor"), F.col("action")])


def merged_hour_parts(parts: DataFrame) -> DataFrame:
    by = list(DIMENSIONS.values())
    return added_up(_around_own(parts, [*by, "id_range"]), by)


def overview_rows(parts: DataFrame) -> DataFrame:
    """The ten measures per hour, sensor and action and for every subset of these; ``level`` names the subset.

    The mean of a group is found first and joined with its parts, so not even the group of all rows meets in one task."""
    levels = [F.struct(F.lit(",".join(n for n, own in zip(DIMENSIONS, chosen) if own) or "all").alias("level"),
                       *[(F.col(c) if own else F.lit(None)).cast("timestamp" if c == "hour_start" else "string").alias(c)
                         for c, own in zip(DIMENSIONS.values(), chosen)]) for chosen in product((True, False), repeat=3)]
    rest = [c for c in parts.columns if c not in DIMENSIONS.values()]
    spread = merged_hour_parts(parts).select(F.explode(F.array(*levels)).alias("group"), *rest).select("group.*", *rest)
    means = spread.groupBy(*OVERVIEW_KEY).agg(*[
        (F.sum(F.col(f"n_{a}") * F.col(f"mean_{a}")) / F.nullif(F.sum(f"n_{a}"), F.lit(0))).alias(f"__{a}") for a in AXES])
    joined = (spread.alias("p").join(means.alias("m"), [F.col(f"p.{k}").eqNullSafe(F.col(f"m.{k}")) for k in OVERVIEW_KEY])
              .select("p.*", *[f"__{a}" for a in AXES]))
    return (measures_of(added_up(around(joined, {a: F.col(f"__{a}") for a in AXES}), OVERVIEW_KEY), OVERVIEW_KEY)
            .select(*OVERVIEW_KEY, *schemas.SIGNAL_MEASURES))


SIGNAL = WindowKind("signal_stats", schemas.MOTION_TOPIC, tuple(schemas.SIGNAL_KEY), signal_parts, merged_signal_parts, signal_rows)
ACTIVITY = WindowKind("activity_count", schemas.MOTION_TOPIC, tuple(schemas.ACTIVITY_KEY), count_parts, merged_count_parts,
                      lambda parts: merged_count_parts(parts).select(*schemas.ACTIVITY_COUNT_COLUMNS))
PROVINCE = WindowKind("aemet_stats_por_provincia", schemas.WEATHER_TOPIC, tuple(schemas.PROVINCE_KEY), province_parts,
                      merged_province_parts, province_rows)
OVERVIEW = WindowKind("motion_overview", schemas.MOTION_TOPIC, tuple(OVERVIEW_KEY), hour_parts, merged_hour_parts, overview_rows)
