"""Hard negatives: rows of other labels that score nearly as high for an anchor as its own kind.

All rows are put into a tree of split points: a row goes to the nearest of ``FANOUT`` points, and within it to
the nearest of that point's own. Each point stores between which distances the rows of every sibling
subtree lie. A search for scores in a window is one for distances in an annulus around the anchor; by the
triangle inequality it leaves out each subtree whose stored range the annulus, seen from any sibling
point, does not meet. What is left is compared exactly.

Scores are inner products. One more coordinate gives all rows the same length, and with that the
distance from an anchor falls as the score rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..config import run_folder

FANOUT = 8
# Rows that split points are chosen from, whatever the size of the table.
SAMPLE = 4096
# Scores that are held at a time: as many as anchors times rows.
CHUNK = 1 << 21
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def rows_of(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of integers, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: in double precision where that holds them, as it is much faster."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1) < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


@dataclass
class SplitTree:
    """``points[0]`` are the top split points and ``points[1 + i]`` those within the i-th; a leaf is
    ``top * FANOUT + own``. ``near`` and ``far`` hold, by group of points, the distances of each point to the rows
    of each subtree of that group. ``length`` is the common length of all rows."""

    points: np.ndarray
    length: float
    near: np.ndarray
    far: np.ndarray

    def distances(self, x: np.ndarray, group: int, anchor: bool) -> np.ndarray:
        """Distances of rows, or of anchors, to the points of one group."""
        p = self.points[group]
        square = (p ** 2).sum(1)
        lift = np.sqrt(np.maximum(self.length ** 2 - square, 0))
        own = (x.astype(float) ** 2).sum(1)[:, None]
        other = 0.0 if anchor else np.sqrt(np.maximum(self.length ** 2 - own, 0))
        return np.sqrt(np.maximum(own + other ** 2 + self.length ** 2 - 2 * (x @ p.T + other * lift), 0))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        top = self.distances(x, 0, False).argmin(axis=1)
        own = np.zeros(len(x), np.int64)
        for group in np.unique(top):
            at = top == group
            own[at] = self.distances(x[at], group + 1, False).argmin(axis=1)
        return top * FANOUT + own

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor and leaf that may hold a score from ``low`` to ``high``."""
        base = (anchors.astype(float) ** 2).sum(1) + self.length ** 2
        slack = 1e-6 * (1 + np.sqrt(base))
        inner = np.sqrt(np.maximum(base - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(base - 2.0 * low, 0)) + slack

        def met(group: int, rows: np.ndarray) -> np.ndarray:
            d = self.distances(anchors[rows], group, True)
            least = np.maximum(d - outer[rows, None], inner[rows, None] - d)[:, :, None]
            return ((self.far[group] >= least) & (self.near[group] <= (d + outer[rows, None])[:, :, None])).all(axis=1)

        found = []
        top = met(0, np.arange(len(anchors)))
        for group in range(FANOUT):
            rows = np.flatnonzero(top[:, group])
            row, own = np.nonzero(met(group + 1, rows))
            found.append((rows[row], group * FANOUT + own))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _spread_points(x: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of ``x`` far from each other, repeated if there are fewer."""
    if not len(x):
        return np.zeros((n, x.shape[1]))
    chosen, apart = [x[0]], ((x - x[0]) ** 2).sum(1)
    while len(chosen) < n:
        chosen.append(x[apart.argmax()])
        apart = np.minimum(apart, ((x - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def _sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def build_tree(rows: DataFrame, dims: int) -> SplitTree:
    """Split points from ``SAMPLE`` rows, chosen by a hash, and distance ranges over all ``rows`` (id, v)."""
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0.0
    some = rows.orderBy(F.xxhash64("id"), "id").select("v").limit(SAMPLE).toArrow()["v"].combine_chunks()
    sample = rows_of(some, dims).astype(float) if len(some) else np.zeros((0, dims))
    top = _spread_points(sample, FANOUT)
    tree = SplitTree(np.repeat(top[None], FANOUT + 1, 0), float(np.sqrt(longest)), np.full((FANOUT + 1, FANOUT, FANOUT), np.inf),
                     np.full((FANOUT + 1, FANOUT, FANOUT), -np.inf))
    nearest = tree.distances(sample, 0, False).argmin(axis=1)
    tree.points = np.stack([top, *(_spread_points(sample[nearest == g], FANOUT) for g in range(FANOUT))])

    def measure(batches):
        near, far = tree.near.copy(), tree.far.copy()
        for batch in batches:
            x = rows_of(batch["v"], dims)
            leaf = tree.leaves(x)
            for group in range(FANOUT + 1):
                at = np.arange(len(x)) if not group else np.flatnonzero(leaf // FANOUT == group - 1)
                subtree = leaf[at] % FANOUT if group else leaf // FANOUT
                d = tree.distances(x[at], group, False)
                for own in np.unique(subtree):
                    near[group, :, own] = np.minimum(near[group, :, own], d[subtree == own].min(axis=0))
                    far[group, :, own] = np.maximum(far[group, :, own], d[subtree == own].max(axis=0))
        place = np.flatnonzero(far >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(near.ravel()[place]), pa.array(far.ravel()[place])], ["place", "near", "far"])

    # A row for each pair of sibling subtrees, whatever the size of the table.
    ranges = (rows.select("v").mapInArrow(measure, "place long, near double, far double").groupBy("place")
              .agg(F.min("near"), F.max("far")).toArrow())
    for values, column in ((tree.near, 1), (tree.far, 2)):
        values.ravel()[ranges[0].to_numpy()] = ranges[column].to_numpy()
    return tree


def _best(anchors: pa.Table, rows: pa.Table, dims: int, same_label: bool) -> pa.Table:
    """The first rows of one part of a leaf for each window of the anchors: anchor, positive, id and score."""
    rows = rows.sort_by("id")
    x, ids = rows_of(rows["v"].combine_chunks(), dims), rows["id"].to_numpy()
    q = rows_of(anchors["v"].combine_chunks(), dims)
    own_label = np.unique(np.concatenate((rows["label"].to_numpy(), anchors["label"].to_numpy())), return_inverse=True)[1]
    labels, wanted = own_label[:len(ids)], own_label[len(ids):]
    anchor, low, high, number = (anchors[c].to_numpy() for c in ("anchor", "low", "high", "number"))
    found = []
    step = max(CHUNK // max(len(ids), 1), 1)
    for at in range(0, len(anchor), step):
        part = slice(at, at + step)
        score = products(q[part], x)
        fits = (labels == wanted[part, None]) == same_label
        fits &= (score >= low[part, None]) & (score <= high[part, None]) & (ids != anchor[part, None])
        window, row = np.nonzero(fits)
        value = score[window, row]
        order = np.lexsort((row, -value, window))
        window, row, value = window[order], row[order], value[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < number[part][window]
        found.append((window[kept] + at, row[kept], value[kept]))
    window, row, value = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]).astype(np.int64) for i in range(3))
    return pa.table({"anchor": anchor[window], "positive": anchors["positive"].to_numpy()[window], "id": ids[row], "score": value})


def _search(windows: DataFrame, rows: DataFrame, tree: SplitTree, dims: int, same_label: bool, root: str, block: int) -> DataFrame:
    """The first ``number`` rows of each window (anchor, positive, label, v, low, high, number) by score and then id.

    The leaf that the anchor itself falls into is searched first. What it gives narrows the window for the others.
    """
    spark = rows.sparkSession
    schema = (f"anchor long, positive long, label {_sql_type(rows, 'label')}, v array<bigint>, low long, high long, number int, leaf int")
    names = [c.split()[0] for c in schema.split(", ")]
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))

    def spread(home: bool):
        def work(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, 8192):
                    part = batch.slice(at, 8192)
                    q, low, high = rows_of(part["v"], dims), part["low"].to_numpy(), part["high"].to_numpy()
                    leaf = tree.leaves(q)
                    row = np.arange(len(q))
                    if not home:
                        row, other = tree.visits(q, low, high)
                        leaf, row = other[other != leaf[row]], row[other != leaf[row]]
                    yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(row)) for c in names[:-1]), pa.array(leaf.astype(np.int32))], names)
        return work

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        return _best(left, right, dims, same_label)

    def first(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return (found.join(windows.select("anchor", "positive", "number"), ["anchor", "positive"])
                .withColumn("rank", F.row_number().over(order)).where("rank <= number").drop("number"))

    def meet(asked: DataFrame, home: bool, name: str) -> DataFrame:
        # Each part of a leaf meets every block of the anchors that come to the leaf.
        guests = asked.select(*names[:-1]).mapInArrow(spread(home), schema)
        guests.write.parquet(f"{root}/{name}-guests")
        guests = spark.read.parquet(f"{root}/{name}-guests")
        blocks = guests.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
        sizes.join(blocks, "leaf").write.parquet(f"{root}/{name}-shape")  # a row for each leaf
        left = guests.join(F.broadcast(spark.read.parquet(f"{root}/{name}-shape")), "leaf").select(
            "*", F.pmod(F.xxhash64("anchor", "positive"), "blocks").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"))
        right = rows.join(F.broadcast(spark.read.parquet(f"{root}/{name}-shape")), "leaf").select(
            "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.pmod(F.xxhash64("id"), "parts").cast("int").alias("j"))
        (left.groupBy("leaf", "i", "j").cogroup(right.groupBy("leaf", "i", "j"))
         .applyInArrow(compare, "anchor long, positive long, id long, score long").write.parquet(f"{root}/{name}"))
        return spark.read.parquet(f"{root}/{name}")

    at_home = meet(windows, True, "home")
    least = first(at_home).where("rank = number").select("anchor", "positive", F.col("score").alias("least"))
    narrowed = windows.join(least, ["anchor", "positive"], "left").withColumn("low", F.greatest("low", "least"))
    first(at_home.unionByName(meet(narrowed, False, "away"))).write.parquet(f"{root}/first")
    return spark.read.parquet(f"{root}/first")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, least: float = 0.3, most: float = 0.9, positives: int = 5, negatives: int = 10,
                        scale: int = 256, block: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product with the anchor.
    The ``positives`` best other rows of an anchor's label are its positives. For each of them, the ``negatives``
    best rows of other labels follow whose score is ``least`` to ``most`` times that of the positive (both kept to
    the percent). Of equal scores the smaller id comes first; if there are fewer rows, all are taken.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part; shorter vectors
    are filled up with zeros. Of equal vectors with one label only the first ones can be in any result, and
    only they are searched. No task holds more than ``block`` anchors and as many rows.
    """
    spark = vectors.sparkSession
    root = run_folder(spark, "hard-negatives")
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"),
                         F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    (own.where("id is not null and label is not null").where(F.coalesce(sound, F.lit(False)))
     .withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * scale))).write.parquet(f"{root}/own"))
    own = spark.read.parquet(f"{root}/own")
    dims = own.agg(F.max(F.size("v"))).first()[0] or 1
    copies = Window.partitionBy("label", "v").orderBy("id")
    distinct = own.drop("asks").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    tree = build_tree(own, dims)

    def place(batches):
        for batch in batches:
            leaf = tree.leaves(rows_of(batch["v"], dims)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    distinct.mapInArrow(place, f"id long, label {_sql_type(own, 'label')}, v array<bigint>, leaf int").write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")

    anchors = own.where("asks").select(F.col("id").alias("anchor"), "label", "v")
    everything = anchors.select("anchor", F.lit(-1).cast("long").alias("positive"), "label", "v", F.lit(_LOWEST).alias("low"),
                                F.lit(_HIGHEST).alias("high"), F.lit(positives).alias("number"))
    best = _search(everything, rows, tree, dims, True, f"{root}/positives", block).select("anchor", F.col("id").alias("positive"), "score")
    # 100 * negative is to lie between these shares of the positive, in whole numbers.
    low, high = (round(100 * share) for share in (least, most))
    windows = (best.join(anchors, "anchor").where(F.col("score") * low <= F.col("score") * high)  # no window below zero
               .select("anchor", "positive", "label", "v", F.expr(f"({low} * score + 99) div 100").alias("low"),
                       F.expr(f"{high} * score div 100").alias("high"), F.lit(negatives).alias("number")))
    found = _search(windows, rows, tree, dims, False, f"{root}/negatives", block)
    return (found.join(best.withColumnRenamed("score", "positive_score"), ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
