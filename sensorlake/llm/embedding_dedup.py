"""Near-duplicate embeddings by an exact metric range join.

On unit vectors a cosine threshold is a distance r. Each vector belongs to the cell of its nearest
pivot. By the triangle inequality, a partner of x can only live in the cell of pivot q if q is at most
2r farther from x than x's own pivot; the distance of x to the border between both cells narrows that
down. So x visits those cells too, and every cell is joined on its own, without losing a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..config import run_folder
from .components import connected_components, local_roots


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of length one in double precision, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps the squares in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def cells_of(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row index, cell and whether it is the row's own, for every cell that a row belongs to or visits."""
    square = np.maximum(2 - 2 * x @ pivots.T, 0)
    own = square.argmin(axis=1)
    nearest = square[np.arange(len(x)), own][:, None]
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[own]
    slack = 1e-9
    visits = (np.sqrt(square) <= np.sqrt(nearest) + 2 * radius + slack) & (square - nearest <= 2 * radius * apart + slack)
    visits[np.arange(len(x)), own] = True
    row, cell = np.nonzero(visits)
    return row, cell, own[row] == cell


def near_vectors(vectors: DataFrame, cosine: float = 0.93, pivots: int = 12, block: int = 4096, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows are linked if their labels are equal and their cosine is ``cosine`` (above 0) or more. Null
    labels, and vectors that are null, empty, zero or hold null or non-finite components, have no
    links. ``n_links`` counts the other rows linked directly, equal vectors included;
    ``component_id`` is the smallest id reachable. Equal vectors are compared once. Cells of more than
    ``block`` rows are joined block by block, so no task holds a whole cell.
    """
    spark = vectors.sparkSession
    root = run_folder(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    sound = (F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = rows.where(F.coalesce(sound, F.lit(False))).where("id is not null")
    (usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(f"{root}/classes"))
    classes = spark.read.parquet(f"{root}/classes")
    dims = classes.agg(F.max(F.size("v"))).first()[0] or 1
    chosen = classes.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).toArrow()["v"].combine_chunks()
    centres = unit_rows(chosen, dims) if len(chosen) else np.zeros((1, dims))
    radius = float(np.sqrt(2 - 2 * cosine))

    def spread(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                part = batch.slice(at, 8192)
                row, cell, home = cells_of(unit_rows(part["v"], dims), centres, radius)
                yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(row)) for c in ("label", "id", "copies", "v")),
                                                  pa.array(cell.astype(np.int32)), pa.array(home)], names)

    names = ["label", "id", "copies", "v", "cell", "home"]
    label, vector = (classes.schema[c].dataType.simpleString() for c in ("label", "v"))
    (classes.select("label", "id", "copies", "v")
     .mapInArrow(spread, f"label {label}, id long, copies long, v {vector}, cell int, home boolean").write.parquet(f"{root}/cells"))
    cells = spark.read.parquet(f"{root}/cells")
    sizes = cells.groupBy("label", "cell").agg(F.ceil(F.count_if("home") / block).cast("int").alias("homes"), F.ceil(F.count("*") / block).cast("int").alias("guests"))
    sized = cells.join(sizes.where("homes > 0"), ["label", "cell"])
    # Each block of a cell's own rows meets each block of all rows that are there.
    part = F.xxhash64("id")
    as_home = sized.where("home").select("*", F.lit(True).alias("target"), F.pmod(part, "homes").alias("i"), F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("j"))
    as_guest = sized.select("*", F.lit(False).alias("target"), F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("i"), F.pmod(part, "guests").alias("j"))
    columns = ["label", "cell", F.col("i").cast("int"), F.col("j").cast("int"), "id", "copies", "v", "target"]

    def compare(rows: pa.Table) -> pa.Table:
        x = unit_rows(rows["v"].combine_chunks(), dims)
        ids, copies, target = (rows[c].to_numpy() for c in ("id", "copies", "target"))
        homes, guests = np.flatnonzero(target), np.flatnonzero(~target)
        links, pairs = np.zeros(len(ids), np.int64), []
        for at in range(0, len(guests), 1024):
            some = guests[at:at + 1024]
            near = (x[some] @ x[homes].T >= cosine) & (ids[some][:, None] != ids[homes])
            links[some] = near @ copies[homes]
            g, h = np.nonzero(near)
            pairs.append((some[g], homes[h]))
        values, number = np.unique(ids, return_inverse=True)
        top = np.arange(len(values))
        for a, b in pairs:  # links so far count as those to each row's root
            top = local_roots(len(values), np.concatenate((number[a], np.arange(len(values)))), np.concatenate((number[b], top)))
        total = np.bincount(number, links, len(values)).astype(np.int64)
        found = top != np.arange(len(values))
        found |= total > 0
        return pa.table({"id": values[found], "links": total[found], "root": values[top[found]]})

    (as_home.select(columns).unionByName(as_guest.select(columns)).groupBy("label", "cell", "i", "j")
     .applyInArrow(compare, "id long, links long, root long").write.parquet(f"{root}/links"))
    found = spark.read.parquet(f"{root}/links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-links")
    named = (classes.join(counts, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, ["label", "v"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
