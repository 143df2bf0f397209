"""Scans of the raw landing tables with their declared column types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.schemas import ETL_BATCHES, RAW_SCHEMAS


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, typed by :data:`orderflow.schemas.RAW_SCHEMAS`."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(_table_path(folder, name))


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch control table (one row per delivery run)."""
    return spark.read.schema(ETL_BATCHES).parquet(_table_path(folder, "etl_batches"))


@dataclass(frozen=True)
class RawTables:
    """The four raw change tables plus batch control, all lazily scanned."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    batches: DataFrame

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "RawTables":
        return RawTables(
            customers=read_raw(spark, folder, "raw_customer_src"),
            orders=read_raw(spark, folder, "raw_order_src"),
            items=read_raw(spark, folder, "raw_order_item_src"),
            payments=read_raw(spark, folder, "raw_payment_src"),
            batches=read_batches(spark, folder),
        )

    @staticmethod
    def from_catalog(spark: SparkSession, schema: str) -> "RawTables":
        """The same tables from Spark's catalog; ``schema`` may name its
        catalog too (``lake.landing``)."""
        def table(name: str, columns: StructType) -> DataFrame:
            return spark.table(f"{schema}.{name}").select(*[F.col(c.name).cast(c.dataType) for c in columns])

        sources = ("raw_customer_src", "raw_order_src", "raw_order_item_src", "raw_payment_src")
        return RawTables(*[table(n, RAW_SCHEMAS[n]) for n in sources], table("etl_batches", ETL_BATCHES))

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_customer_src": self.customers,
            "raw_order_src": self.orders,
            "raw_order_item_src": self.items,
            "raw_payment_src": self.payments,
        }

    def upto(self, etl_nr: int | None) -> "RawTables":
        """The rows a run of batch ``etl_nr`` sees: every row with ``etl_nr``
        at or below it (all rows when ``None``).  The filter reaches the
        Parquet scan as a pushed predicate."""
        if etl_nr is None:
            return self
        cut = F.col("etl_nr") <= F.lit(int(etl_nr)).cast("long")
        return RawTables(
            self.customers.filter(cut),
            self.orders.filter(cut),
            self.items.filter(cut),
            self.payments.filter(cut),
            self.batches,
        )
