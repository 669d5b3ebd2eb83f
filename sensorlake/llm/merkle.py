"""A Merkle manifest of a table: one hash for all rows, and for each row a proof that it belongs to it.

Every record is hashed. In each group the hashes are lined up and every run of three becomes its hash,
level by level, until one is left; the groups' hashes are joined in the same way. The lines are cut into
aligned blocks. A block keeps each of its levels as one string of hashes, all of one width, so parents are
hashes of fixed-width substrings, and a node's siblings are the substrings beside it. The blocks' last
hashes are lined up in turn, so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..config import run_folder

RUN = 3
LEVELS = 6  # of a block, which so holds 3 ** 6 nodes
HEX = 64  # characters of a hash
_SIBLINGS = "array<struct<before: string, after: string>>"


def record_hash(*columns: Column | str) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes in front and '-' for null, so that no two
    records give the same input."""
    def part(name):
        text = (F.col(name) if isinstance(name, str) else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def siblings_hash(siblings: Column) -> Column:
    """SHA-256 of all hashes of a proof in order: a short form to compare or publish."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and its ``siblings`` lead to. It is the manifest's only if the record is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _placed(rows: DataFrame, order: list[str], root: str) -> DataFrame:
    """``rows`` written with ``place``, their number in the order of ``order`` (from 0), nulls first."""
    spark = rows.sparkSession
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")).write.parquet(root))
    rows = spark.read.parquet(root)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("__part").agg(F.min("__id").alias("first"), F.count("*").alias("n"))  # a row for each partition
             .select("__part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return rows.join(F.broadcast(parts), "__part").withColumn("place", F.col("__id") + F.col("shift")).drop("__part", "__id", "shift")


def _parents(level: Column) -> Column:
    """The next level: a hash of each run of nodes of ``level``, whose last run may be shorter."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(RUN * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN * HEX)), 256)), "").cast("binary")


def _climb(nodes: DataFrame, root: str, step: int = 0) -> DataFrame:
    """``nodes`` with the ``siblings`` on their way up, ``subroot`` and ``root``.

    ``nodes`` has ``tree``, ``total`` nodes of the tree, ``groups`` (how many trees there are), ``place`` in the tree,
    ``hash`` and columns to carry along.
    """
    spark = nodes.sparkSession
    node = F.struct(*[c for c in nodes.columns if c not in ("tree", "total", "groups")])
    sizes = F.array(*[F.lit(RUN ** k).cast("long") for k in range(LEVELS)])
    # Strings of ASCII characters are kept as bytes, of which any substring is found at once.
    line = F.array_join(F.transform("nodes", lambda n: n["hash"]), "").cast("binary")
    levels = F.aggregate(F.slice(sizes, 1, F.size(F.filter(sizes, lambda s: s < F.col("total")))), F.array(F.col("line")),
                         lambda done, _: F.array_append(done, _parents(F.element_at(done, -1))))
    (nodes.groupBy("tree", "groups", "total", F.floor(F.col("place") / RUN ** LEVELS).alias("block"))
     .agg(F.sort_array(F.collect_list(node)).alias("nodes")).withColumn("line", line)
     .select("tree", "groups", "total", "block", "nodes", levels.alias("levels")).write.parquet(f"{root}/{step}"))
    blocks = spark.read.parquet(f"{root}/{step}")
    tops = blocks.select("tree", "groups", "total", "block", F.element_at("levels", -1).cast("string").alias("hash"))
    largest, groups = blocks.agg(F.max("total"), F.max("groups")).first()
    if (largest or 0) > RUN ** LEVELS:
        above = _climb(tops.select("tree", "groups", F.col("block").alias("place"), F.ceil(F.col("total") / RUN ** LEVELS).alias("total"), "hash"),
                       root, step + 1).withColumnRenamed("place", "block")
    elif (groups or 0) > 1:  # each tree has come down to one hash, and these are the nodes of the last tree
        above = _climb(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("groups").alias("total"),
                                   F.lit(1).cast("long").alias("groups"), "hash", F.col("hash").alias("of_group")), root, step + 1)
        above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("block"), "siblings", F.col("of_group").alias("subroot"), "root")
    else:
        above = tops.select("tree", "block", F.array().cast(_SIBLINGS).alias("siblings"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    above = above.select("tree", "block", F.col("siblings").alias("higher"), "subroot", "root")

    def beside(place: Column) -> Column:
        def at(level, number):
            own = F.floor(place % RUN ** LEVELS / F.element_at(sizes, number + 1)).cast("int")
            first = own - own % RUN
            return F.struct(F.substring(level, first * HEX + 1, (own - first) * HEX).cast("string").alias("before"),
                            F.substring(level, (own + 1) * HEX + 1, (first + RUN - 1 - own) * HEX).cast("string").alias("after"))
        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), at)

    proofs = F.transform("nodes", lambda n: F.struct(n.alias("node"), F.concat(beside(n["place"]), F.col("higher")).alias("siblings")))
    return (blocks.join(above, ["tree", "block"]).select("tree", "subroot", "root", F.inline(proofs))
            .select("tree", "node.*", "siblings", "subroot", "root"))


def manifest(records: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``records`` with ``siblings`` (the proof, from the lowest level up), ``subroot`` of their group and ``root`` of all.

    ``records`` has ``hash`` (see ``record_hash``) and whatever else the result shall carry, which should be
    little: it travels along (columns with the names of the
    new ones are left out). Records of a group are lined up by the columns ``order`` and then by hash, and
    groups by the bytes of their text, nulls first. Repeated records are nodes of their own. A lone record is
    its group's hash, and a lone group's hash is the root. An empty table gives an empty result.
    """
    root = run_folder(records.sparkSession, "manifest")
    kept = [c for c in records.columns if c not in ("siblings", "subroot", "root")]
    keys = [f"key{i}" for i in range(len(order))]
    (records.select(F.col(group).alias("of"), *[F.col(c).alias(k) for c, k in zip(order, keys)], "hash", F.struct(*kept).alias("record"))
     .write.parquet(f"{root}/records"))
    rows = _placed(records.sparkSession.read.parquet(f"{root}/records"), ["of", *keys, "hash"], f"{root}/rows")
    groups = _placed(rows.groupBy(F.col("of").alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("total")),
                     ["name"], f"{root}/groups").withColumnRenamed("place", "tree")
    nodes = (rows.join(groups, F.col("of").eqNullSafe(F.col("name")))
             .select("tree", "total", F.lit(groups.count()).cast("long").alias("groups"), (F.col("place") - F.col("first")).alias("place"),
                     "hash", "record"))
    return _climb(nodes, f"{root}/blocks").select("record.*", "siblings", "subroot", "root")
