"""Raw input tables stored as ``<folder>/<name>.parquet``, and the stored feeds derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema when there is one."""
    reader = spark.read
    schema = schemas.RAW.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the raw tables of one folder and to the feeds the ingest jobs build from them.

    A job usually needs a feed several times (the ledger horizon, the ledger
    itself, the triage look-ups), and the feeds come out of a parse and a
    shuffle.  With ``reuse`` on, each feed is persisted (memory, spilling to
    disk) the first time it is computed; lost blocks are recomputed from the
    lineage, so this is only a cache.
    """

    def __init__(self, spark: SparkSession, folder: str, reuse: bool = True):
        self.spark = spark
        self.folder = folder
        self.reuse = reuse

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.reuse else df

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW or name in {"customer", "nation", "region", "events"}:
            return self.table(name)
        raise AttributeError(name)

    # -- stored feeds as the ingest jobs would write them into empty tables --
    @cached_property
    def orders(self) -> DataFrame:
        from ..plans import ingest

        return self._keep(ingest.order_tickets_batch(self.table("order_tickets")))

    @cached_property
    def auto_batch(self) -> DataFrame:
        from ..plans import ingest

        return ingest.auto_deliveries_batch(self.table("auto_deliveries"))

    @cached_property
    def urgent_batch(self) -> DataFrame:
        from ..plans import ingest

        return ingest.urgent_deliveries_batch(self.table("urgent_deliveries"), self.orders)

    @cached_property
    def deliveries(self) -> DataFrame:
        from ..plans import ingest

        return self._keep(ingest.deliveries_table(self.auto_batch, self.urgent_batch))

    @cached_property
    def expense(self) -> DataFrame:
        from ..plans import ingest

        return self._keep(ingest.expense_batch(self.table("retail_operations"), since=ingest.DEFAULT_SALES_START))

    @cached_property
    def balances(self) -> DataFrame:
        return schemas.conform(self.table("stock_snapshots"), schemas.BALANCES)
