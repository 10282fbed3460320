"""Latest row per key.

``row_number() = 1`` over the key is planned with a *partial* window-group
limit before the shuffle (Spark 3.5+): every input partition keeps only its
best row per key, so a key that holds a large share of the rows reaches the
shuffle as one row per partition -- the same map-side reduction a partial
aggregate gives, without aggregating wide rows in a sort-based aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    NULL orders lowest in every position.  Remaining columns break any tie,
    so the choice is deterministic even between rows that differ only there.
    """
    from pyspark.sql import Window

    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tie_break = [F.col(c) for c in columns]
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order_cols + tie_break])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*keys, *columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n per key by ``order`` (a top-k report).

    ``row_number() <= n`` is planned with a partial window-group limit that
    keeps at most ``n`` rows per key and input partition before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
