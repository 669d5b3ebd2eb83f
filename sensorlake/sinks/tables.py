"""Index and table writers with exactly-once and latest-wins semantics, built on Parquet
folders and commit markers (no table format is required).

* Committed batches: each write of batch N goes to a fresh folder
  ``batch_id=N/attempt=<id>/``; the marker ``_commits/N``, created once, names the attempt
  that counts. A retried or replayed batch N finds the marker and adds nothing, and readers
  see only committed attempts, so a write that died half-way is never read. Nothing is
  overwritten or deleted.
* Append index: committed batches, where rows whose key is already in the index are left out,
  so overlapping deliveries add nothing.
* Keyed upsert log: committed batches; readers take the row of the highest batch per key, from the
  newest snapshot and the batches after it.
* Versioned table: a full rewrite goes to ``version=N/``; readers take the highest version
  whose write has finished (``_SUCCESS``), so the old version serves until the new one is
  complete and no reader sees a moment of missing keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.latest import latest_per_key
from . import fs


def _numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    ids = []
    for name in fs.list_names(spark, folder):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


# ---- committed batches --------------------------------------------------------------------

def committed_batches(spark: SparkSession, target: str) -> list[int]:
    return _numbers(spark, f"{target}/_commits")


def commit_batch(df: DataFrame, target: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``target`` unless that batch is committed.
    Returns True when this call's write is the one that counts."""
    spark = df.sparkSession
    marker = f"{target}/_commits/{batch_id}"
    if fs.exists(spark, marker):
        return False
    attempt = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{target}/{attempt}")
    return fs.create_once(spark, marker, attempt)


def committed_paths(spark: SparkSession, target: str, up_to: int | None = None, after: int = -1) -> list[str]:
    ids = [i for i in committed_batches(spark, target) if i > after and (up_to is None or i <= up_to)]
    return [f"{target}/{fs.read_text(spark, f'{target}/_commits/{i}')}" for i in ids]


def read_committed(spark: SparkSession, target: str, up_to: int | None = None, after: int = -1) -> DataFrame | None:
    """Rows of the committed batches (with their ``batch_id``), or None when there are none."""
    paths = committed_paths(spark, target, up_to, after)
    if not paths:
        return None
    return spark.read.option("basePath", target).parquet(*paths).drop("attempt")


# ---- append index -------------------------------------------------------------------------

def read_append_index(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows of all committed batches (``batch_id`` column included), or None when empty."""
    return read_committed(spark, target)


def append_once(df: DataFrame, target: str, batch_id: int, key: list[str]) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is committed; rows whose ``key``
    is already in the index are left out, and a key that the batch repeats is added once. Returns True when the batch was written."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, target):
        return False
    existing = read_committed(spark, target)
    new = df = df.dropDuplicates(key)
    if existing is not None:
        seen = existing.select(*key)
        # Deliveries are offset ranges, so only index rows inside this batch's range of the
        # last key column can collide; the literal bounds let the scan skip other files.
        last = key[-1]
        lo, hi = df.agg(F.min(last), F.max(last)).first()
        if lo is not None:
            seen = seen.where(F.col(last).between(lo, hi))
        new = df.join(seen, key, "left_anti")
    return commit_batch(new, target, batch_id)


# ---- keyed upsert log ---------------------------------------------------------------------

SNAPSHOT_EVERY = 100


def upsert_batch(df: DataFrame, target: str, batch_id: int, keys: list[str], order: list[str] | None = None) -> None:
    """Write one batch of keyed rows; a retry of a committed batch id adds nothing.

    Every ``SNAPSHOT_EVERY`` batches the table as it stands is written beside the log, so that readers
    open one snapshot and the few batches after it, however long the log has grown."""
    spark = df.sparkSession
    if commit_batch(df, target, batch_id) and (batch_id + 1) % SNAPSHOT_EVERY == 0:
        commit_batch(_latest(spark, target, keys, order), f"{target}/_snapshots", batch_id)


def next_batch_id(spark: SparkSession, target: str) -> int:
    ids = committed_batches(spark, target)
    return (max(ids) + 1) if ids else 0


def upsert(df: DataFrame, target: str, keys: list[str], batch_id: int | None = None) -> int:
    """Upsert ``df`` into the keyed log at ``target`` as a new batch; returns its batch id."""
    if batch_id is None:
        batch_id = next_batch_id(df.sparkSession, target)
    upsert_batch(df, target, batch_id, keys)
    return batch_id


def _latest(spark: SparkSession, target: str, keys: list[str], order: list[str] | None) -> DataFrame:
    """The surviving row per key, with the batch that wrote it as ``written_by``."""
    snapshots = committed_batches(spark, f"{target}/_snapshots")
    after = snapshots[-1] if snapshots else -1
    log = read_committed(spark, target, after=after)
    if log is not None:
        log = log.withColumnRenamed("batch_id", "written_by")
    if snapshots:
        kept = read_committed(spark, f"{target}/_snapshots", after=after - 1).drop("batch_id")
        log = kept if log is None else kept.unionByName(log)
    if log is None:
        raise FileNotFoundError(f"no committed batch under {target}")
    return latest_per_key(log, keys, order or ["written_by"])


def read_latest(spark: SparkSession, target: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The keyed table as it stands: per key (NULL equal to NULL) the row of the highest batch, or the
    row with the greatest ``order`` columns, whichever batch brought it."""
    return _latest(spark, target, keys, order).drop("written_by")


def compact_log(spark: SparkSession, target: str, keys: list[str], table: str) -> str:
    """Write the keyed log at ``target`` as it stands (one row per key) as the next version of
    ``table``. Long-running upsert logs grow with every batch; readers of the compacted table
    read one row per key instead of the whole log. Returns the version's folder."""
    return write_version(read_latest(spark, target, keys), table)


# ---- versioned table ----------------------------------------------------------------------

def _versions(spark: SparkSession, table: str) -> list[int]:
    done = []
    for v in _numbers(spark, table, prefix="version="):
        if fs.exists(spark, f"{table}/version={v}/_SUCCESS"):
            done.append(v)
    return done


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder."""
    spark = df.sparkSession
    started = _numbers(spark, table, prefix="version=")
    version = (max(started) + 1) if started else 0
    path = f"{table}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = _versions(spark, table)
    return f"{table}/version={versions[-1]}" if versions else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete version of ``table``."""
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.parquet(path)
