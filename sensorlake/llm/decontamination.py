"""Benchmark items inside documents, by MinHash containment search in DataFrame operations only.

An item leaks into a document that holds ``containment`` of its word shingles, however long the
document is. Items are partitioned by size, in powers of two. Every item of a partition keeps the
same number of its smallest shingle hashes as a sketch, one more than an item of that size may
lack. So a document that holds enough of an item holds a hash of its sketch at least, and no leak
is missed. Documents that hit a sketch are then verified on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..config import run_folder


# Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def with_codes(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with ``codes``, the hashes of the text's words (letters and digits in lower case), instead of the text."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), _UNSPACED, " $1 ")
    words = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return rows.withColumn("codes", F.transform(words, lambda w: F.xxhash64(w))).drop(text_col)


def shingles(length: int) -> Column:
    """A hash of every run of ``length`` words in ``codes``, which must be a column of its own, as each run looks into it."""
    codes = F.col("codes")
    starts = F.slice(codes, 1, F.greatest(F.size(codes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(codes, i + k) for k in range(length)]))


def leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, length: int = 5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, shared, item_shingles, containment.

    ``items`` has item_id and text. Case and punctuation don't matter. An item of fewer
    than ``length`` words is one shingle of its own length, so it must occur as a whole. Null and empty texts
    match nothing. An item_id with several texts is matched by each and reported with the best, and so is
    a doc_id with several texts. Item tables are joined without a hint: Spark broadcasts them while they are
    small and shuffles both sides otherwise.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "leaks")
    size = F.least(F.size("codes"), F.lit(length))
    own = F.coalesce(*[F.when(size == n, shingles(n)) for n in range(length, 0, -1)])
    (with_codes(items.select("item_id", F.xxhash64("item_id", "text").alias("item"), "text"), "text").where(size > 0)
     .select("item_id", "item", size.alias("length"), F.array_distinct(own).alias("all")).dropDuplicates(["item"]).write.parquet(f"{root}/items"))
    known = spark.read.parquet(f"{root}/items").withColumn("n", F.size("all"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    may_lack = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    (known.select(F.explode(F.slice(F.array_sort("all"), 1, may_lack + 1)).alias("h")).distinct().write.parquet(f"{root}/sketches"))
    known.select("item_id", "item", "n", F.explode("all").alias("h")).write.parquet(f"{root}/shingles")

    lengths = sorted(r["length"] for r in known.select("length").distinct().collect()) or [length]
    every = F.concat(*[shingles(n) for n in lengths]) if len(lengths) > 1 else shingles(lengths[0])
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # explode_outer, as explode makes Spark filter on the array before and so compute it twice.
    hits = (with_codes(slim, "text").select("doc_id", F.explode_outer(every).alias("h"))
            .join(spark.read.parquet(f"{root}/sketches"), "h", "left_semi").select("doc_id").distinct())
    hits.write.parquet(f"{root}/hits")
    suspects = slim.join(spark.read.parquet(f"{root}/hits"), "doc_id", "left_semi").withColumn("row", F.xxhash64("text"))
    shared = (with_codes(suspects, "text").select("doc_id", "row", F.explode_outer(F.array_distinct(every)).alias("h"))
              .join(spark.read.parquet(f"{root}/shingles"), "h")
              .groupBy("doc_id", "row", "item_id", "item", "n").agg(F.count_distinct("h").alias("shared"))
              .where(F.col("shared") >= F.col("n") * containment - 1e-9))
    best = F.max(F.struct((F.col("shared") / F.col("n")).alias("containment"), "shared", "n")).alias("best")
    return (shared.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.shared", F.col("best.n").alias("item_shingles"), "best.containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows that share an id go together, rows without one stay."""
    found = leaks(docs, items, containment, id_col=id_col, text_col=text_col).select(F.col("doc_id").alias("__leaking")).distinct()
    return docs.join(found, docs[id_col] == found["__leaking"], "left_anti")
