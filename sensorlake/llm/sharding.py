"""Shards of near-equal size by sampled splitters, in DataFrame operations only.

Keys are sampled with a probability in proportion to their record's size. Quantiles of that sample
split the key space into ranges of about equal bytes. Each range is then measured, and a range
that holds more than ``range_bytes`` is subdivided by a hash of the record. What remains is small
enough to be summed up in key order by one task, which gives every record its exact position among
all bytes; equal steps of that position are the shards. Neighbouring keys stay together, so equal
texts meet in one shard unless a border between shards or a subdivided range parts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..config import run_folder


def size_balanced_shards(records: DataFrame, key: list[str], size: str, shards: int, ranges_per_shard: int = 4,
                         samples_per_range: int = 32, range_bytes: int = 256 << 20) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``key`` names long columns by which records are ordered; make the last one unique, so that
    records with a frequent key can be told apart. ``size`` is a long above zero. Pass only the
    columns the result needs: they are shuffled. Sizes of shards differ by about one record. The
    driver gets the splitters only, ``shards * ranges_per_shard`` of them.
    """
    spark = records.sparkSession
    root = run_folder(spark, "shards")
    records.write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    total = records.agg(F.sum(size)).first()[0] or 1
    ranges = shards * ranges_per_shard
    step = max(1, total // (ranges * samples_per_range))

    # One draw for each record, the same whenever a task is run again.
    draw = F.pmod(F.xxhash64(F.lit("splitters"), *key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = (records.where(draw * step < F.col(size))
              .select(*key, F.greatest(F.col(size), F.lit(step)).alias("weight")))
    running = F.sum("weight").over(Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, 0))
    quantile = F.floor(running * ranges / F.lit(total)).alias("quantile")
    splitters = (sample.select(*key, quantile).groupBy("quantile").agg(F.min(F.struct(*key)).alias("splitter"))
                 .where("quantile > 0").orderBy("splitter").collect())
    own = F.struct(*key)
    if splitters:
        borders = F.array(*[F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(key, s["splitter"])]) for s in splitters])
        of_range = F.size(F.filter(borders, lambda b: b <= own))
    else:
        of_range = F.lit(0)
    ranged = records.withColumn("__range", of_range)

    overfull = ranged.groupBy("__range").agg(F.ceil(F.sum(size) / F.lit(range_bytes)).cast("int").alias("__parts"))
    # As many rows as there are splitters, so this side is small whatever the input.
    cells = (ranged.join(F.broadcast(overfull), "__range")
             .withColumn("__part", F.pmod(F.xxhash64(F.lit("part"), *key), F.col("__parts"))).drop("__parts"))
    # One row for each ``range_bytes`` of input.
    before = Window.orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cells.groupBy("__range", "__part").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
               .select("__range", "__part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__rows")))
    within = Window.partitionBy("__range", "__part").orderBy(*key)
    position = F.col("__bytes") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size) / 2
    placed = (cells.join(offsets, ["__range", "__part"])
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(position * shards / F.lit(total))).cast("int"))
              .withColumn("__index", F.col("__rows") + F.row_number().over(within) - 1)
              .drop("__range", "__part", "__bytes", "__rows"))
    placed.write.parquet(f"{root}/placed")
    placed = spark.read.parquet(f"{root}/placed")
    first = placed.groupBy("shard").agg(F.min("__index").alias("__first"))  # a row for each shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("__index") - F.col("__first")).drop("__index", "__first")


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Null texts count as empty. Repeated rows get slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
                       F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("row_key"))
    return size_balanced_shards(slim, ["text_key", "row_key"], "size", shards).drop("text_key", "row_key")
