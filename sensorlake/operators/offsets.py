"""Consumer offset commits: the latest position per partition and the messages after it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import schemas
from .latest import latest_per_key


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Latest commit per (consumer, topic, part_no): greatest committed_at, then next_offset."""
    return latest_per_key(offsets.select("consumer", "topic", "part_no", "committed_at", "next_offset"),
                          ["consumer", "topic", "part_no"], ["committed_at", "next_offset"])


def _any_of(conditions: list[Column]) -> Column:
    """OR of ``conditions`` as a balanced tree, so that many partitions make no deep expression."""
    while len(conditions) > 1:
        conditions = [a | b for a, b in zip(conditions[::2], conditions[1::2])] + conditions[len(conditions) & ~1:]
    return conditions[0] if conditions else F.lit(False)


def pending_messages(messages: DataFrame, offsets: DataFrame, consumer: str, topic: str) -> tuple[DataFrame, DataFrame]:
    """The messages of ``topic`` that ``consumer`` has not read, and the commits to store after them.

    A partition is read from its latest committed offset, or from its start without one, up to its
    end as of this call. Positions are one number per broker partition; they become literal bounds
    on part_no and msg_offset, so the scan skips what was read before, and every later scan of the
    result sees the same messages even while the topic grows.
    """
    mine = offsets.where((F.col("consumer") == consumer) & (F.col("topic") == topic))
    starts = {r["part_no"]: r["next_offset"] for r in latest_commits(mine).collect()}
    part, offset = F.col("part_no"), F.col("msg_offset")
    messages = messages.where(F.col("topic") == topic)
    unread = _any_of([~part.isin(*starts)] + [(part == p) & (offset >= start) for p, start in starts.items()])
    ends = {r["part_no"]: r["end"] for r in
            messages.where(unread).groupBy("part_no").agg((F.max("msg_offset") + 1).alias("end")).collect()}
    ranges = [(part == p) & (offset < end) & (offset >= starts[p] if p in starts else F.lit(True))
              for p, end in ends.items()]
    now = datetime.now(timezone.utc)
    commits = [(consumer, topic, p, end, now) for p, end in ends.items()]
    return messages.where(_any_of(ranges)), messages.sparkSession.createDataFrame(commits, schemas.CONSUMER_OFFSETS)


def with_latest_before(messages: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """``messages`` with ``latest_before``, the latest arrival among the earlier messages of their partition's log.

    The running maximum is a two-level scan, so no task holds a whole partition: the log is cut into
    chunks of ``chunk_offsets`` offsets, and a small table of each chunk's maximum supplies what came before it.
    """
    log = ["topic", "part_no"]
    m = messages.withColumn("chunk", F.floor(F.col("msg_offset") / chunk_offsets))
    in_chunk = Window.partitionBy(*log, "chunk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*log).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (m.groupBy(*log, "chunk").agg(F.max("arrival_time").alias("chunk_max"))
             .select(*log, "chunk", F.max("chunk_max").over(before).alias("carry")))
    return (m.withColumn("own", F.max("arrival_time").over(in_chunk)).join(carry, [*log, "chunk"], "left")
            .select(*messages.columns, F.greatest("own", "carry").alias("latest_before")))
