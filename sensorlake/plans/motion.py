"""Motion topic jobs: raw index, activity counts, signal statistics and their variants."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..config import run_folder
from ..operators import latest, messages as msg, window_parts, windows
from ..sinks import runs, tables as sink
from ..sources.tables import read_table
from . import window_index


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def parse_instant(text: str) -> datetime:
    """ISO-8601 text (a trailing Z meaning UTC) to an aware datetime."""
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


# ---- raw index ----------------------------------------------------------------------------

def motion_raw(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode topic smart into the seven typed motion columns, appended to index ``data``, where
    malformed messages are set aside under their own ``kind``."""
    path = f"{target or run_folder(spark, 'motion_raw')}/data"
    rows = msg.sort_out(msg.of_topic(_topic(spark, tables_dir), schemas.MOTION_TOPIC), msg.decode_motion)
    rows.write.mode("append").partitionBy("kind").parquet(path)
    return msg.read_sorted(rows, path)


# ---- window aggregates --------------------------------------------------------------------

def activity_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Messages per sensor, action and minute, upserted by key into ``activity_count``.

    With a lasting ``target``, each run adds the messages that came since the last one."""
    if target:
        return window_index.resume(spark, tables_dir, window_parts.ACTIVITY, "activity_counts", f"{target}/activity_count")
    rows = windows.activity_counts(msg.motion_messages(_topic(spark, tables_dir)))
    target = f"{run_folder(spark, 'activity_counts')}/activity_count"
    sink.upsert(rows, target, schemas.ACTIVITY_KEY)
    return sink.read_latest(spark, target, schemas.ACTIVITY_KEY).select(*schemas.ACTIVITY_COUNT_COLUMNS)


def signal_stats_rows(messages: DataFrame) -> DataFrame:
    """The ten signal measures per (sensor, action, minute) of the smart messages."""
    return windows.signal_stats(msg.motion_messages(messages))


def signal_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The flagship job: signal measures per sensor, action and minute, upserted by key.

    With a lasting ``target``, each run adds the messages that came since the last one."""
    if target:
        return window_index.resume(spark, tables_dir, window_parts.SIGNAL, "signal_stats", f"{target}/signal_stats")
    rows = signal_stats_rows(_topic(spark, tables_dir))
    target = f"{run_folder(spark, 'signal_stats')}/signal_stats"
    sink.upsert(rows, target, schemas.SIGNAL_KEY)
    return sink.read_latest(spark, target, schemas.SIGNAL_KEY).select(*schemas.SIGNAL_STATS_COLUMNS)


def motion_overview(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The ten signal measures per hour, sensor and action with all subtotals, for dashboards.

    With a lasting ``target``, each run reads only the messages that came since the last one and adds them."""
    return window_index.resume(spark, tables_dir, window_parts.OVERVIEW, "motion_overview",
                               f"{target or run_folder(spark, 'motion_overview')}/motion_overview")


def approx_unique_users(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct users per sensor, action and minute estimated with HyperLogLog++ (bounded
    state per group), with the exact sample count."""
    return windows.approx_users(msg.motion_messages(_topic(spark, tables_dir)), rsd=rsd)


def closed_windows(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-02T10:30:00Z") -> DataFrame:
    """Signal statistics of the windows whose end is at or before ``as_of``.

    A window ends at or before ``as_of`` exactly when its rows arrived before ``as_of``
    rounded down to the minute, so that bound filters the scan before any aggregation.
    """
    cut = parse_instant(as_of)
    floor = cut.replace(second=0, microsecond=0)
    motion = msg.motion_messages(_topic(spark, tables_dir).where(F.col("arrival_time") < F.lit(floor)))
    return windows.closed(windows.signal_stats(motion), cut)


# ---- restart from committed offsets -------------------------------------------------------

def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")


def resume_motion_raw(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Decode smart messages at or after consumer motion_raw's committed offsets and append them to ``data``.

    Rows and new offsets are committed at one moment, so a run that stops half-way and is repeated adds
    each message once."""
    index = f"{target or run_folder(spark, 'motion_raw')}/data"
    pending, commits = window_index.unread(spark, tables_dir, "motion_raw", schemas.MOTION_TOPIC, index, _commits(spark, tables_dir))
    rows = msg.decode_motion(pending, keep=("part_no", "msg_offset"))
    runs.commit(spark, index, {"rows": rows, "offsets": commits})
    return runs.read(spark, index, "rows", rows.schema)


def resume_activity_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Count only smart messages after consumer activity_counts' commits, added to ``activity_count``."""
    return window_index.resume(spark, tables_dir, window_parts.ACTIVITY, "activity_counts",
                               f"{target or run_folder(spark, 'activity_counts')}/activity_count", _commits(spark, tables_dir))


def resume_signal_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Signal statistics of smart messages after consumer signal_stats' commits, added to ``signal_stats``.

    A window that an earlier run with this ``target`` began is completed. Of one that was begun elsewhere only
    the new messages count; ``catch_up_signal_stats`` takes them all."""
    return window_index.resume(spark, tables_dir, window_parts.SIGNAL, "signal_stats",
                               f"{target or run_folder(spark, 'signal_stats')}/signal_stats", _commits(spark, tables_dir))


# ---- keyed index maintenance --------------------------------------------------------------

STAT_ORDER = ["batch_id", "written_at", "write_id"]


def current_index(stat_writes: DataFrame) -> DataFrame:
    """The signal statistics index as it stands: the surviving write per key."""
    return latest.latest_per_key(stat_writes, schemas.SIGNAL_KEY, STAT_ORDER)


def backfill_signal_stats(spark: SparkSession, tables_dir: str, start: str = "2026-03-02T10:00:00Z",
                          end: str = "2026-03-02T11:00:00Z") -> DataFrame:
    """Recompute the windows starting in [start, end) from the topic and merge them into the
    keyed index: keys outside the range keep their current row, keys inside are replaced by
    the recomputed rows (or removed when none is recomputed). Written as a new version."""
    lo, hi = parse_instant(start), parse_instant(end)
    in_range = (F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi))
    current = current_index(read_table(spark, tables_dir, "stat_writes")).where(~in_range) \
        .select(*schemas.SIGNAL_STATS_COLUMNS)
    # The last window runs to the end of its minute, so the bound on arrivals is rounded up; both
    # bounds reach the Parquet scan.
    until = hi + timedelta(seconds=-hi.timestamp() % 60)
    recent = _topic(spark, tables_dir).where((F.col("arrival_time") >= F.lit(lo)) & (F.col("arrival_time") < F.lit(until)))
    recomputed = signal_stats_rows(recent).where(in_range).select(*schemas.SIGNAL_STATS_COLUMNS)
    table = f"{run_folder(spark, 'backfill_signal_stats')}/signal_stats"
    path = sink.write_version(current.unionByName(recomputed), table)
    return spark.read.parquet(path)


def append_decoded(batch: DataFrame, target: str, batch_id: int) -> bool:
    """Append one delivered batch of broker records to the raw index ``target`` exactly once:
    smart messages decoded, identified by (part_no, msg_offset). A committed batch id is
    ignored and messages already in the index are not added again."""
    rows = msg.decode_motion(msg.of_topic(batch, schemas.MOTION_TOPIC), keep=("part_no", "msg_offset"))
    return sink.append_once(rows, target, batch_id, ["part_no", "msg_offset"])


def read_data_index(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the raw index written by ``append_decoded``."""
    cols = ["part_no", "msg_offset"] + schemas.MOTION_COLUMNS
    df = sink.read_append_index(spark, target)
    if df is None:
        return spark.createDataFrame([], schemas.struct(("part_no", schemas.I), ("msg_offset", schemas.L),
                                                        *[(f.name, f.dataType) for f in schemas.MOTION.fields]))
    return df.select(*cols)


def catch_up_signal_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring the signal statistics index up to date after a stop.

    Every window with a message that consumer signal_stats has not read is computed anew over all its
    messages, read and unread, and replaces its row or is added; other rows stay. The index is the one that
    ``signal_stats``, ``resume_signal_stats`` or this job left in ``target``, at first that of table ``stat_writes``.
    """
    earlier = current_index(read_table(spark, tables_dir, "stat_writes")).select(*schemas.SIGNAL_STATS_COLUMNS)
    return window_index.catch_up(spark, tables_dir, "signal_stats", f"{target or run_folder(spark, 'catch_up_signal_stats')}/signal_stats",
                                 _commits(spark, tables_dir), earlier)
