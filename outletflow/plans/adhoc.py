"""Ad-hoc table work on the stored tables: preview, parameterised queries and changes.

Queries run through ``spark.sql`` over temporary views of the stored
tables; changes compute the new table as a DataFrame and store it as the
table's next version.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import upsert
from ..sources.tables import TableStore

# Ad-hoc selects return at most this many rows.
PREVIEW_LIMIT = 200

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def register_views(store: TableStore, names: Sequence[str] | None = None) -> list[str]:
    """Expose stored tables as temporary views named after them."""
    names = list(names) if names is not None else store.tables()
    for n in names:
        store.read(n).createOrReplaceTempView(n)
    return names


def preview_query(spark: SparkSession, sql: str, limit: int = PREVIEW_LIMIT) -> DataFrame:
    """The first ``limit`` rows of an ad-hoc select (the limit is pushed into the plan)."""
    return spark.sql(sql).limit(limit)


def to_parameter_markers(sql_text: str) -> str:
    """Turn ``{name}`` placeholders of a stored query into ``:name`` parameter markers."""
    return _PLACEHOLDER.sub(lambda m: f":{m.group(1)}", sql_text)


def templated_query(spark: SparkSession, sql_text: str, params: Mapping[str, object]) -> DataFrame:
    """Run a stored query with its named parameters bound as values, never spliced in as text."""
    return spark.sql(to_parameter_markers(sql_text), args=dict(params))


def create_table(store: TableStore, name: str, source: DataFrame | StructType) -> DataFrame:
    """Create ``name`` from a query result or as an empty table of a declared schema."""
    spark = store.spark
    df = source if isinstance(source, DataFrame) else spark.createDataFrame([], source)
    store.write(name, df)
    return store.read(name, df.schema)


def insert_rows(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``name`` (duplicates kept) and return the one-row ``inserted`` count."""
    current = store.read(name)
    new, count = upsert.insert_rows(current, rows)
    n = count.first()[0]
    store.write(name, new)
    return store.spark.createDataFrame([(n,)], "inserted BIGINT")


def update_where(store: TableStore, name: str, condition: str, assignments: Mapping[str, str]) -> DataFrame:
    """Set ``column = expression`` on rows of ``name`` where the SQL ``condition`` holds."""
    current = store.read(name)
    new, count = upsert.update_where(current, F.expr(condition), {k: F.expr(v) for k, v in assignments.items()})
    n = count.first()[0]
    store.write(name, new)
    return store.spark.createDataFrame([(n,)], "updated BIGINT")


def delete_where(store: TableStore, name: str, condition: str) -> DataFrame:
    """Remove rows of ``name`` where the SQL ``condition`` holds (NULL keeps the row)."""
    current = store.read(name)
    new, count = upsert.delete_where(current, F.expr(condition))
    n = count.first()[0]
    store.write(name, new)
    return store.spark.createDataFrame([(n,)], "deleted BIGINT")


def list_catalog(store: TableStore, names: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, position, data_type) of the stored tables."""
    names = list(names) if names is not None else store.tables()
    rows = []
    for n in names:
        for i, f in enumerate(store.read(n).schema.fields, start=1):
            rows.append((n.lower(), f.name, i, f.dataType.simpleString().upper()))
    return store.spark.createDataFrame(rows, "table_name STRING, column_name STRING, position INT, data_type STRING")


def add_columns(store: TableStore, name: str, columns: Mapping[str, str]) -> DataFrame:
    """Add NULL columns of the given SQL types to ``name`` (``ALTER TABLE ... ADD COLUMNS``)."""
    current = store.read(name)
    clash = [c for c in columns if c in current.columns]
    if clash:
        raise ValueError(f"columns already present: {clash}")
    store.write(name, current.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()}))
    return store.read(name)
