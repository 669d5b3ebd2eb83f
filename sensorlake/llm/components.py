"""Connected components of a link table, and helpers for links found inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..config import run_folder


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of the nodes 0..n-1 under the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        left = root[a] != root[b]
        a, b = a[left], b[left]
    return root


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 19) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones. That turns each component into a star around its
    smallest node in a number of steps that grows with the logarithm of its diameter. Each step
    is written to the shared run folder, so a lost executor costs one step at most. Nodes with
    many neighbours are aggregated before the exchange and joined, never gathered in one task.
    """
    spark = links.sparkSession
    root = run_folder(spark, name)

    def stored(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{root}/{step}")
        kept = spark.read.parquet(f"{root}/{step}")
        mark = kept.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return kept, tuple(mark)

    stars, mark = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .distinct(), 0)
    step = 0
    while True:
        step += 1
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        # Large star: each larger neighbour of a node is linked to the node's smallest neighbour.
        large = (stars.select(F.col("low").alias("node"), F.col("high").alias("far"))
                 .join(least.withColumnRenamed("high", "node"), "node")
                 .select(F.col("far").alias("high"), F.col("least").alias("low")).distinct())
        # Small star: each smaller neighbour, and the node itself, is linked to the smallest one.
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(lowest.select("high", F.col("least").alias("low"))).distinct())
        stars, now = stored(small, step)
        if now == mark:
            break
        mark = now
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
