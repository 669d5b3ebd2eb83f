"""Tables that grow by runs, where all that a run writes becomes visible at one moment.

A run writes each of its tables below a folder of its own; the marker ``_commits/<run>``, created once, names
that folder. So the rows of a run and the offsets up to which it read count together or not at all: a run
that stops half-way leaves nothing behind that readers see, and one that is repeated adds nothing.
``_whole/<run>`` names a folder that stands for everything up to that run. Readers start from the newest of
these, so they open few folders however many runs there were. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from . import fs


def _runs(spark: SparkSession, target: str, kind: str) -> list[int]:
    return sorted(int(name) for name in fs.list_names(spark, f"{target}/{kind}") if name.isdigit())


def last_run(spark: SparkSession, target: str) -> int:
    """The number of the newest run, or -1."""
    return max([-1, *_runs(spark, target, "_commits"), *_runs(spark, target, "_whole")])


def folders(spark: SparkSession, target: str) -> list[str]:
    """The folders that make up the tables of ``target``, the oldest first."""
    whole = _runs(spark, target, "_whole")[-1:]
    markers = [f"_whole/{run}" for run in whole] + [f"_commits/{run}" for run in _runs(spark, target, "_commits") if run > (whole or [-1])[0]]
    return [f"{target}/{fs.read_text(spark, f'{target}/{marker}')}" for marker in markers]


def commit(spark: SparkSession, target: str, tables: dict[str, DataFrame], run: int | None = None, whole: bool = False) -> bool:
    """Write ``tables`` by name as a run, the next one unless ``run`` is given. With ``whole`` they take the place of
    all runs so far. Returns False if that run was committed before."""
    run = last_run(spark, target) + 1 if run is None else run
    marker = f"{target}/{'_whole' if whole else '_commits'}/{run}"
    if fs.exists(spark, marker):
        return False
    folder = f"run-{run}-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{target}/{folder}/{name}")
    return fs.create_once(spark, marker, folder)


def read(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of table ``name`` in all runs; none if no run wrote it."""
    paths = [path for path in (f"{folder}/{name}" for folder in folders(spark, target)) if fs.is_dir(spark, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
