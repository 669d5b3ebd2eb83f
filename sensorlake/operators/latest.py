"""Latest-write-wins reads of keyed write logs.

The survivor of a key is found with one grouped ``max`` over a struct whose leading fields
are the ordering columns. The aggregate is computed partially before the shuffle, so a key
written a million times still moves one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], alias: str = "_win") -> DataFrame:
    """One row per key (NULL equal to NULL) holding the row with the greatest ``order`` tuple.

    Rows equal in every ordering column are ties; list a unique column last to break them.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias(alias))
    return agg.select(*keys, *[F.col(f"{alias}.{c}").alias(c) for c in order + rest])
