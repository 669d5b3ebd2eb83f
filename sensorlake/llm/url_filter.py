"""Verdicts on URLs from a list of sites and paths, through a blocked Bloom filter.

The list holds canonical URLs (host and path prefix). Every URL can only be hit by entries made of
the end of its host and the start of its path. Such keys are tested against a Bloom filter first,
each within one block of 512 bits, and those that may be listed go to an exact join with the list,
which removes false positives. The filter is broadcast and never exceeds ``max_blocks`` blocks: a
longer list lets more false positives through to the join, and the verdicts stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After the scheme: the host up to a slash, query or fragment, then the path up to the last two.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WORDS = 8  # of 64 bits in a block; a key sets one bit in each


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _bit(key: Column, word: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")


def bloom_filter(keys: DataFrame, column: str, max_blocks: int = 1 << 20) -> np.ndarray:
    """Blocks of the filter over the hashes in ``column``; their number follows the number of keys."""
    number = keys.count()
    blocks = min(max_blocks, 1 << max(0, (number * 12 // 512).bit_length()))
    key = F.col(column)
    words = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key, i))).alias(str(i)) for i in range(WORDS)]
    rows = keys.groupBy(F.pmod(key, F.lit(blocks)).alias("block")).agg(*words)
    table = np.zeros((blocks, WORDS), np.int64)
    for row in rows.toLocalIterator():
        table[row[0]] = row[1:]
    return table


def may_contain(table: np.ndarray, key: str, spark) -> Column:
    """Whether the hash in column ``key`` may be in the filter."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(rows: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for block, *bits in rows:
            own = shared.value[block.to_numpy()]
            wanted = np.stack([b.to_numpy() for b in bits], axis=1)
            yield pd.Series((own >> wanted & 1).all(axis=1))

    return test(F.pmod(F.col(key), F.lit(len(table))), *[_bit(F.col(key), i) for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id_col``, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest one wins, among equals that with the longer host. URLs
    that no rule fits get ``unlisted`` and a null rule. A null URL, or one without ``://``, has an
    empty host and path. Hosts are compared in lower case, paths as they are. If a host and path are
    listed twice with different verdicts, block wins.
    """
    spark = pages.sparkSession
    listed = (rules.select(F.translate("host", UPPER, LOWER).alias("h"), F.coalesce("path", F.lit("")).alias("p"), "verdict")
              .where("h is not null and verdict is not null").groupBy("h", "p").agg(F.max("verdict").alias("verdict"))
              .withColumn("rule", F.concat("h", "p")).withColumn("key", F.xxhash64("h", "p")))
    table = bloom_filter(listed.select("key"), "key")
    # At most as many as a path has characters.
    lengths = [r[0] for r in listed.select(F.length("p")).distinct().collect()]

    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    keys = (urls.select("host", "path").distinct().withColumn("h", F.explode(ends)).withColumn("n", F.explode(starts))
            .where(F.length("path") >= F.col("n")).withColumn("p", F.substring("path", F.lit(1), F.col("n")))
            .withColumn("key", F.xxhash64("h", "p")))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("h"))).alias("best")
    fits = keys.where(may_contain(table, "key", spark)).join(listed.drop("key"), ["h", "p"]).groupBy("host", "path").agg(best)
    return urls.join(fits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
