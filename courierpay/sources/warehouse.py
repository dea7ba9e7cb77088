"""Reading warehouse tables.

A :class:`Warehouse` maps table names to either a storage path or an
already-built DataFrame, so that one job's output can feed the next job
without a round trip through storage. Reads select only the columns a
job needs, so Parquet scans prune columns and take pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courierpay.schemas import schema


class Warehouse:
    def __init__(self, spark: SparkSession, tables: Mapping[str, str | DataFrame] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._tables: dict[str, str | DataFrame] = dict(tables or {})

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Tables stored as ``<root>/<name>.parquet``."""
        return cls(spark, root=root)

    def path(self, name: str) -> str:
        found = self._tables.get(name)
        if isinstance(found, str):
            return found
        if self.root is None:
            raise KeyError(f"no location for table {name}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, *columns: str) -> DataFrame:
        found = self._tables.get(name)
        if isinstance(found, DataFrame):
            df = found
        else:
            df = self.spark.read.schema(schema(name)).parquet(self.path(name)) \
                if name in _TYPED else self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def replace(self, **tables: str | DataFrame) -> "Warehouse":
        """A view of this warehouse with some tables swapped for new versions."""
        merged = dict(self._tables)
        merged.update(tables)
        return Warehouse(self.spark, merged, self.root)


# Tables read with their declared schema rather than the file footer, so
# that an empty or freshly written version reads back with the same types.
_TYPED = {"stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries", "dm_orders",
          "dm_courier_ledger", "srv_wf_settings", "feed_pages", "fct_product_sales"}
