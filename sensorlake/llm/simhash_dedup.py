"""Near-duplicate documents by SimHash fingerprints, linked through a covering code.

Two fingerprints are linked if they differ in at most ``max_bits`` bits. To find links without
comparing all fingerprints, codewords of the binary Golay code serve as anchors: every 23-bit
word lies within 3 bits of exactly one codeword. An anchor is a pair of codewords, for bits 0-22
and 23-45 of the fingerprint. Two linked fingerprints have a midpoint within half the threshold
of both, and the midpoint has an anchor within the covering radius. So copying each fingerprint
to the anchors within covering radius plus half the threshold brings every linked pair together,
about ten copies each at two bits. There are 16.8 million anchors, compared independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ..config import run_folder
from .components import connected_components, local_roots, whole_groups

CODE_BITS, RADIUS, GENERATOR = 23, 3, 0b101011100011
# Beyond this many fingerprints at one anchor, links are found through shared midpoints.
PAIRWISE = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased text: a bit is set if over half the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in
                       zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def work(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(bits.view(np.int64))], ["id", "bits"])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(work, "id long, bits long").withColumnRenamed("id", id_col)


@cache
def _golay(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndrome of each 23-bit word; error patterns of up to ``reach`` bits sorted by syndrome; their bounds."""
    single = []
    for i in range(CODE_BITS):
        rest = 1 << i
        for k in range(CODE_BITS - 1, 10, -1):
            if rest >> k & 1:
                rest ^= GENERATOR << (k - 11)
        single.append(rest)
    syndrome = np.zeros(1, np.uint16)
    for s in single:
        syndrome = np.concatenate((syndrome, syndrome ^ np.uint16(s)))
    errors = np.array([sum(1 << i for i in c) for k in range(reach + 1) for c in combinations(range(CODE_BITS), k)])
    errors = errors[np.argsort(syndrome[errors], kind="stable")]  # fewest bits first within a syndrome
    return syndrome, errors, np.searchsorted(syndrome[errors], np.arange(2049))


def _codewords(word: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All codewords within ``reach`` of each word: row index, codeword, bits beyond the radius."""
    syndrome, errors, bounds = _golay(reach)
    s = syndrome[word]
    n = bounds[s + 1] - bounds[s]
    row = np.repeat(np.arange(len(word)), n)
    error = errors[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + bounds[s][row]]
    return row, word[row] ^ error, np.maximum(np.bitwise_count(error).astype(np.int64) - RADIUS, 0)


def anchors(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row index and anchor of every copy of the fingerprints ``bits``."""
    half = (max_bits + 1) // 2
    low, high = (bits & np.uint64((1 << 23) - 1)).astype(np.int64), (bits >> np.uint64(23) & np.uint64((1 << 23) - 1)).astype(np.int64)
    row, first, used = _codewords(low, RADIUS + half)
    again, second, more = _codewords(high[row], RADIUS + half)
    near = used[again] + more <= half
    return row[again][near], (first[again] | second << 23)[near]


def group_links(anchor: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as row indexes) that connect what is within ``max_bits`` at the same anchor.

    ``anchor`` is sorted. Small groups are compared pair by pair. In a large group, rows are
    brought together by their common midpoints instead, whose number grows with the rows only.
    """
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    size = np.diff(np.append(start, len(anchor)))
    left = np.repeat(size, size)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rows = np.flatnonzero((left > 1) & (left <= PAIRWISE))
    for step in range(1, PAIRWISE):
        rows = rows[rows + step < len(anchor)]
        rows = rows[anchor[rows] == anchor[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits]
        found.append((near, near + step))
    half = (max_bits + 1) // 2
    flips = np.array([sum(1 << i for i in c) for k in range(half + 1) for c in combinations(range(64), k)], np.uint64)
    for at, n in zip(start[size > PAIRWISE], size[size > PAIRWISE]):
        middle = (bits[at:at + n, None] ^ flips).ravel()
        order = np.argsort(middle, kind="stable")
        who, middle = at + order // len(flips), middle[order]
        for step in range(1, n):
            same = np.flatnonzero(middle[step:] == middle[:-step])
            near = same[np.bitwise_count(bits[who[same]] ^ bits[who[same + step]]) <= max_bits]
            found.append((who[near], who[near + step]))
            # At an even threshold all rows with a common midpoint are linked, so a chain is enough.
            if not len(same) or max_bits == 2 * half:
                break
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def simhash_components(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    One row per row of ``docs``; its other columns are ignored. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Texts shorter than a shingle are one shingle.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "simhash")
    fingerprints(docs, shingle, id_col, text_col).write.parquet(f"{root}/bits")
    by_row = spark.read.parquet(f"{root}/bits")

    def copies(batches):
        for batch in batches:
            for part in (batch.slice(i, 1 << 16) for i in range(0, batch.num_rows, 1 << 16)):
                bits = part["bits"].to_numpy().view(np.uint64)
                row, anchor = anchors(bits, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(bits[row].view(np.int64))], ["anchor", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]):
        for table in whole_groups(batches, "anchor"):
            anchor, bits = table["anchor"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
            a, b = group_links(anchor, bits, max_bits)
            values, index = np.unique(bits[np.concatenate((a, b))], return_inverse=True)
            top = local_roots(len(values), index[:len(a)], index[len(a):])
            linked = np.flatnonzero(top != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[top[linked]].view(np.int64))], ["a", "b"])

    links = (by_row.select("bits").distinct().mapInArrow(copies, "anchor long, bits long")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long"))
    reached = connected_components(links, "simhash-links")
    classes = by_row.groupBy("bits").agg(F.min(id_col).alias("first"))
    linked = classes.join(reached.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(lowest, "component").select("bits", "component_id")
    return by_row.join(named, "bits").select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Rows that share an id stay or go together; they stay if one of them has the smallest id of its
    group, so every group keeps a text. Rows without an id stay.
    """
    dropped = (simhash_components(docs, shingle, max_bits, id_col, text_col).groupBy(F.col(id_col).alias("__dropped"))
               .agg(F.bool_and(F.col(id_col) != F.col("component_id")).alias("copy")).where("copy").drop("copy"))
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")
