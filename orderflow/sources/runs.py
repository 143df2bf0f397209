"""Tables that are kept up to date by recomputing only the keys a run affects.

Spark writes every run's rows to the run's own partition, so a run that is repeated after a
stop replaces what it had written and nothing else.  A key's current rows are those of the
last completed run that affected it.  :class:`UpsertedRuns` is for runs that only load rows,
:class:`KeyedRuns` for runs that can also take a key's last row away.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.sources.store import COMPRESSION

RUN = "run"

#: Most keys that are sent to every task, which takes about 50 bytes for each.
SENT_KEYS = 5_000_000


def of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys`` (one column, in which keys may repeat).

    While the keys are few enough for each task to hold them, the rows are not shuffled."""
    found = keys.distinct()
    return rows.join(F.broadcast(found) if keys.count() <= SENT_KEYS else found, keys.columns, "left_semi")


def write_runs(rows: DataFrame, path: str, runs: list[int]) -> DataFrame:
    """Store ``rows``, each in the partition that its column ``run`` names; returns them read back."""
    rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression=COMPRESSION).partitionBy(RUN).parquet(path)
    return read_runs(rows.sparkSession, path, rows.drop(RUN).schema).where(F.col(RUN).isin([int(r) for r in runs]))


def write_run(rows: DataFrame, path: str, run: int) -> DataFrame:
    """Store ``rows`` as partition ``run`` of the table at ``path``; returns them read back."""
    return write_runs(rows.withColumn(RUN, F.lit(int(run)).cast("long")), path, [run]).drop(RUN)


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all runs, with the column ``run``."""
    return spark.read.schema(StructType([*schema.fields]).add(RUN, "long")).parquet(path)


class KeyedRuns:
    """A table at ``path`` whose rows belong to keys (columns ``keys`` of ``schema``)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self._done = StructType().add("done", "boolean")
        # An empty table, so that reading works before the first run.
        spark.createDataFrame([], self._done).write.mode("append").parquet(f"{self.path}/completed")

    def completed(self) -> DataFrame:
        """One row ``run`` per completed run."""
        return read_runs(self.spark, f"{self.path}/completed", self._done).select(RUN).distinct()

    def last_run(self) -> int | None:
        return self.completed().agg(F.max(RUN)).first()[0]

    def write(self, run: int, affected: DataFrame, build: Callable[[DataFrame], DataFrame]) -> None:
        """Recompute the rows of the ``affected`` keys with ``build(keys)``.  Readers see the run
        once all of it is stored."""
        number = F.lit(int(run)).cast("long")
        self.write_all([run], affected.withColumn(RUN, number), lambda keys: build(keys.drop(RUN)).withColumn(RUN, number))

    def write_all(self, runs: list[int], affected: DataFrame, build: Callable[[DataFrame], DataFrame]) -> None:
        """Several runs in one pass: ``affected`` and what ``build(keys)`` returns name each row's run."""
        keys = write_runs(affected.select(*self.keys, RUN), f"{self.path}/affected", runs)
        write_runs(build(keys).select(*self.schema.fieldNames(), RUN), f"{self.path}/rows", runs)
        # In order, so that after a stop no run is missing before the last completed one.
        for run in sorted(runs):
            write_run(self.spark.range(1).select(F.lit(True).alias("done")), f"{self.path}/completed", run)

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Store rows that the runs being written share, in a new folder; returns them read back."""
        path = f"{self.path}/shared/{name}-{uuid.uuid4().hex}"
        rows.write.option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def affected(self) -> DataFrame:
        """The keys that each completed run affected, with the run."""
        keys = StructType([self.schema[k] for k in self.keys])
        return read_runs(self.spark, f"{self.path}/affected", keys).join(F.broadcast(self.completed()), RUN, "left_semi")

    def versions(self) -> DataFrame:
        """The rows that each completed run wrote, with the run."""
        return read_runs(self.spark, f"{self.path}/rows", self.schema).join(F.broadcast(self.completed()), RUN, "left_semi")

    def read(self) -> DataFrame:
        """The current rows.  Keys are never null."""
        last = self.affected().groupBy(*self.keys).agg(F.max(RUN).alias(RUN))
        return self.versions().join(last, [*self.keys, RUN]).select(*self.schema.fieldNames())


class UpsertedRuns:
    """A table at ``path`` that numbered runs upsert by ``key``, each writing only the rows it loads.

    A run's rows replace all rows that earlier runs stored for their keys.  Rows without a key
    match nothing, so they all stay.  Beside its rows, a run stores which keys it replaces, and how
    many rows of each: those are few, and readers need no others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self._replaced_schema = StructType([schema[key]]).add("rows", "long")

    def write(self, run: int, rows: DataFrame) -> DataFrame:
        """Store the rows that ``run`` loads; returns them read back."""
        earlier = self._stored(self.path, self.schema)
        loaded = write_run(rows.select(*self.schema.fieldNames()), self.path, run)
        if earlier is not None:
            keys = loaded.select(self.key).where(F.col(self.key).isNotNull())
            found = of_keys(earlier.where(F.col(RUN) < int(run)).select(self.key, RUN), keys)
            # Of a key's earlier rows, those of its last run are the ones that were still current.
            counts = found.groupBy(self.key, RUN).agg(F.count(F.lit(1)).alias("rows"))
            write_run(counts.groupBy(self.key).agg(F.max_by("rows", RUN).alias("rows")), f"{self.path}_replaced", run)
        return loaded

    def _stored(self, path: str, schema: StructType) -> DataFrame | None:
        try:
            return read_runs(self.spark, path, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def written(self, before: int) -> DataFrame | None:
        """All rows stored by runs before this one, replaced rows too; None if nothing was ever stored."""
        rows = self._stored(self.path, self.schema)
        return None if rows is None else rows.where(F.col(RUN) < int(before)).drop(RUN)

    def _replaced(self) -> DataFrame:
        """The keys that each run replaced, how many rows of each, and the run."""
        replaced = self._stored(f"{self.path}_replaced", self._replaced_schema)
        if replaced is None:
            return self.spark.createDataFrame([], self._replaced_schema).withColumn(RUN, F.lit(0).cast("long"))
        return replaced

    def count(self, upto: int) -> int:
        """How many rows are current after run ``upto``, without looking for them."""
        rows, replaced = (df.where(F.col(RUN) <= int(upto)) for df in (read_runs(self.spark, self.path, self.schema), self._replaced()))
        return rows.count() - (replaced.agg(F.sum("rows")).first()[0] or 0)

    def read(self, upto: int | None = None) -> DataFrame:
        """The current rows after run ``upto``, or after the last run.

        While the replaced keys are few enough for each task to hold them, the table is not shuffled."""
        rows, replaced = read_runs(self.spark, self.path, self.schema), self._replaced()
        if upto is not None:
            rows, replaced = (df.where(F.col(RUN) <= int(upto)) for df in (rows, replaced))
        count = replaced.count()
        if not count:
            return rows.drop(RUN)
        last = replaced.groupBy(self.key).agg(F.max(RUN).alias("_last"))
        return rows.join(F.broadcast(last) if count <= SENT_KEYS else last, self.key, "left").where(
            F.col("_last").isNull() | (F.col(RUN) >= F.col("_last"))).select(*self.schema.fieldNames())
