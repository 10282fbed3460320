"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``; a temporary folder only where Spark runs on one machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="outletflow-llm-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that a lost executor costs a reread and not a recomputation.

    The table goes when the Python process ends."""
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_delete, spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``written`` has returned and nothing reads any more."""
    for table in tables:
        _delete(table.sparkSession, _PATHS.pop(table))


def _delete(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is not None:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def has_unique_ids(rows: DataFrame, id: str) -> bool:
    """Whether the column ``id`` holds whole numbers, each once and none missing."""
    if rows.schema[id].dataType.typeName() not in ("long", "integer", "short", "byte"):
        return False
    return rows.groupBy(F.col(id).alias("id")).count().where("count > 1 or id is null").isEmpty()


def numbered(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, bool]:
    """``row, id, text`` with a whole number per row that is unique and rises with the id.

    Unique integer ids serve as they are, which the flag says.  Otherwise rows are numbered by id (null
    last) and text."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    if has_unique_ids(rows, "id"):
        return rows.select(F.col("id").cast("bigint").alias("row"), "id", "text"), True
    return written(rows.orderBy(F.asc_nulls_last("id"), "text").select(F.monotonically_increasing_id().alias("row"), "id", "text")), False


def named(result: DataFrame, data: DataFrame, own: bool) -> DataFrame:
    """``result`` with the ids of ``data`` in place of the row numbers that ``numbered`` gave."""
    others = [F.col(c) for c in result.columns if c != "row"]
    if own:
        return result.select(F.col("row").cast(data.schema["id"].dataType).alias("id"), *others)
    return result.join(data.select("row", "id"), "row").select("id", *others)
