"""Table-change operators: upsert, windowed reload, update, delete, insert.

Each returns the new table as a DataFrame (plus a one-row count where the
change reports one); writing it is a separate step (see ``sources.tables``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows of ``target`` whose key occurs in ``batch``; add new keys.

    Keys compare NULL-safely, so a NULL key part is a key value like any other.
    ``batch`` must hold one row per key.  Rerunning with the same batch leaves
    the result unchanged.
    """
    keys = list(keys)
    incoming = batch.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    cond = [target[k].eqNullSafe(incoming[f"_key_{k}"]) for k in keys]
    kept = target.join(incoming, on=cond, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def reload_window(target: DataFrame, batch: DataFrame, date_col: str, cutoff) -> DataFrame:
    """Rows of ``target`` before ``cutoff`` (or with no date), plus ``batch``.

    The caller decides what an empty batch means; see ``reload_if_nonempty``.
    """
    cut = F.lit(cutoff) if not isinstance(cutoff, Column) else cutoff
    kept = target.where((F.col(date_col) < cut) | F.col(date_col).isNull())
    return kept.unionByName(batch.select(*target.columns))


def reload_if_nonempty(target: DataFrame, batch: DataFrame, date_col: str, cutoff) -> DataFrame:
    """``reload_window`` unless the batch is empty, in which case nothing changes."""
    if batch.isEmpty():
        return target
    return reload_window(target, batch, date_col, cutoff)


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` to rows where ``cond`` is true.

    All assignments see the old row.  Returns the new table and a one-row
    ``updated`` count (rows where the condition holds, changed or not).
    """
    hit = _true(cond)
    changed = {name: F.when(hit, expr).otherwise(F.col(name)).cast(df.schema[name].dataType)
               for name, expr in assignments.items()}
    new = df.withColumns(changed)
    count = df.agg(F.count_if(hit).cast("bigint").alias("updated"))
    return new, count


def delete_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Drop rows where ``cond`` is true; rows where it is false or NULL stay."""
    hit = _true(cond)
    return df.where(~hit), df.agg(F.count_if(hit).cast("bigint").alias("deleted"))


def insert_rows(df: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` (duplicates included); returns the new table and the inserted count."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(rows), rows.agg(F.count(F.lit(1)).cast("bigint").alias("inserted"))
