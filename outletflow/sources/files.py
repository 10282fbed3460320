"""Readers for the raw export files.

* Service-desk ticket exports: ``;``-separated, quoted, UTF-8, multi-line fields.
* Hours schedules and registries: ``;``-separated cp1251 text.
* Warehouse sales: a JDBC query with the filter and aggregate pushed into it.

Every reader returns the raw columns under the names the ingest jobs expect,
all as text unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas

# Header of each ticket-export column and the raw column it becomes.
TICKET_EXPORT_HEADERS = {
    "Код": "ticket_id",
    "Краткое описание": "short_desc",
    "Описание": "description",
    "Время регистрации": "registered",
    "Статус": "status",
    "Внутренний Клиент": "client",
    "Организация": "org",
    "ID подразделения ВК": "dep_id",
}


def _text_schema(headers) -> StructType:
    return StructType([StructField(h, StringType(), True) for h in headers])


def read_ticket_export(spark: SparkSession, path: str, exported_at=None) -> DataFrame:
    """Ticket export(s) at ``path`` (a file, folder or glob) as raw ticket rows.

    The header is checked against the declared all-text schema.  ``exported_at``
    is the export time; by default each file's modification time, so a later
    export of the same ticket wins.
    """
    df = (
        spark.read.schema(_text_schema(TICKET_EXPORT_HEADERS))
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    stamp = F.lit(exported_at) if exported_at is not None else F.col("_metadata.file_modification_time")
    out = df.select(*[F.col(h).alias(n) for h, n in TICKET_EXPORT_HEADERS.items()], stamp.cast("timestamp_ntz").alias("exported_at"))
    return schemas.conform(out, schemas.ORDER_TICKETS)


def write_ticket_export(df: DataFrame, path: str) -> str:
    """Write raw ticket rows in the service desk's export layout (for hand-offs and round trips)."""
    out = df.select(*[F.col(n).alias(h) for h, n in TICKET_EXPORT_HEADERS.items()])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_cp1251_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A ``;``-separated cp1251 file with a header row.

    Spark accepts legacy Java charsets only with ``spark.sql.legacy.javaCharsets``
    on; the reader turns it on for the session when it is off.
    """
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("header", True).option("sep", ";").option("encoding", "windows-1251")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_hours_schedule(spark: SparkSession, path: str) -> DataFrame:
    """The holiday schedule export (cp1251) with the declared schedule schema."""
    return read_cp1251_csv(spark, path, schemas.HOURS_SCHEDULE)


def warehouse_sales_query(table: str, since) -> str:
    """Sub-query run by the warehouse: SIM sales of the reload window, aggregated at the source."""
    from ..plans.ingest import SIM_PRODUCT_IDS, SIM_SALE_OPERATION_IDS

    products = ", ".join(str(p) for p in SIM_PRODUCT_IDS)
    operations = ", ".join(str(o) for o in SIM_SALE_OPERATION_IDS)
    return (
        f"(SELECT date_report, date_month, employee_id, employee_fio, employee_position_gr, urf_code_uni, "
        f"product_id, operation_id, SUM(quantity) AS quantity FROM {table} "
        f"WHERE product_id IN ({products}) AND operation_id IN ({operations}) AND date_report >= DATE '{since}' "
        f"GROUP BY date_report, date_month, employee_id, employee_fio, employee_position_gr, urf_code_uni, "
        f"product_id, operation_id) sales"
    )


def read_warehouse_sales(
    spark: SparkSession,
    url: str,
    table: str,
    since,
    until,
    properties: Mapping[str, str] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """SIM-sale operations from a warehouse over JDBC, in the raw operations shape.

    The product/operation/date filter and a first aggregation run in the
    warehouse.  The read is split on ``date_report`` into ``partitions`` ranges
    between ``since`` and ``until``; the bounds only set the split, rows
    outside them are still read.
    """
    end = until
    props = dict(properties or {})
    df = spark.read.jdbc(
        url,
        warehouse_sales_query(table, since),
        column="date_report",
        lowerBound=str(since),
        upperBound=str(end),
        numPartitions=partitions,
        properties=props,
    )
    return schemas.conform(df, schemas.RETAIL_OPERATIONS)
