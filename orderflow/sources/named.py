"""Built tables known by their names in Spark's catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NamedTables:
    """The tables of one catalog schema.

    A name that is rebuilt is a view of its latest version, which is switched only after the
    version is written in full: a new version can read the old one, and a failed run leaves
    the old one in place.  Versions no longer in use stay until somebody drops them.  A name
    that only grows is a plain table."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark, self.schema = spark, schema

    def path(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        version = self.path(f"{name}_{uuid.uuid4().hex}")
        rows.write.format("parquet").saveAsTable(version)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.path(name)} AS SELECT * FROM {version}")
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.format("parquet").mode("append").saveAsTable(self.path(name))
        return self.read(name)
