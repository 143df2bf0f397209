"""Versioned Parquet tables with all-or-nothing commits.

Plain Parquet has no transactions, and overwriting a folder that the same plan
reads deletes its files before the read.  So every write lands in a new
folder, and what each table holds is defined by one commit log per store: a
small Parquet log of ``(commit, place, table, folder, mode, tag)`` rows (``place``
keeps the order of writes within a commit), appended only after the data
writes succeeded.  A failed or interrupted write therefore
leaves the previous versions readable, and a reader never sees half a write.

``overwrite`` starts a new snapshot of a table; ``append`` adds a folder to
its current snapshot.  A :meth:`TableStore.transaction` groups writes to
several tables into one commit, so a multi-table run becomes visible at once
or not at all.  ``tag`` labels a commit entry (a batch number, for example)
so that guards can ask the log instead of scanning data.  One writer process
per store is assumed; threads of that process may write different tables
concurrently.
"""

from __future__ import annotations

import contextlib
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit", T.LongType(), False),
        T.StructField("place", T.LongType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
    ]
)

Entry = tuple[int, str, str, str, str | None]

#: Compression of stored tables: smaller files than Spark's default, at about the same speed.
COMPRESSION = "zstd"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal rows built from SQL literals.

    Unlike ``createDataFrame`` on Python objects, the plan is a JVM-side
    local relation, so running it needs no Python worker.  Meant for
    bookkeeping rows (commit entries, run marks), not for data.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def shared_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or
    ``None`` when the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )


class TableStore:
    """Named tables under one root folder.

    >>> store = TableStore(spark, root)
    >>> store.write("stg_orders", df)          # new snapshot, returns a fresh read
    >>> store.append("tgt_sales", rollup)      # adds rows to the snapshot
    >>> with store.transaction():              # both visible together, or neither
    ...     store.write("a", df_a)
    ...     store.write("b", df_b)
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Entry] | None = None
        self._pending: list[Entry] | None = None
        self._lock = threading.RLock()

    @staticmethod
    def fresh(spark: SparkSession, parent: str, prefix: str = "orderflow") -> "TableStore":
        """A store in a new, uniquely named folder under ``parent``."""
        return TableStore(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}")

    # ---- the commit log ----------------------------------------------------

    def _committed(self) -> list[Entry]:
        with self._lock:
            if self._log is None:
                try:
                    rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
                    rows = []
                rows.sort(key=lambda r: (r["commit"], r["place"]))
                self._log = [(r["commit"], r["table"], r["folder"], r["mode"], r["tag"]) for r in rows]
            return self._log

    def _entries(self, name: str) -> list[Entry]:
        with self._lock:
            pending = self._pending or []
            return [e for e in self._committed() + pending if e[1] == name]

    def _append_log(self, entries: list[Entry]) -> None:
        if not entries:
            return
        commit = (self._committed()[-1][0] if self._committed() else 0) + 1
        entries = [(commit,) + e[1:] for e in entries]
        rows = [(e[0], place, *e[1:]) for place, e in enumerate(entries)]
        literal_rows(self.spark, rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._log = self._committed() + entries

    @contextlib.contextmanager
    def transaction(self):
        """Group every write made inside into one commit (not re-entrant)."""
        with self._lock:
            if self._pending is not None:
                raise RuntimeError("a transaction is already open on this store")
            self._pending = []
        try:
            yield self
            with self._lock:
                self._append_log(self._pending)
        finally:
            with self._lock:
                self._pending = None

    # ---- tables --------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return bool(self._entries(name))

    def version(self, name: str) -> int:
        return len(self._entries(name))

    def tags(self, name: str) -> set[str]:
        """Tags of every entry of ``name`` (committed or in the open transaction)."""
        return {e[4] for e in self._entries(name) if e[4] is not None}

    def untagged(self, name: str) -> int:
        """Number of entries of ``name`` written without a tag."""
        return sum(1 for e in self._entries(name) if e[4] is None)

    def folders(self, name: str) -> list[str]:
        """Data folders that make up the current snapshot."""
        log = self._entries(name)
        start = max((i for i, e in enumerate(log) if e[3] == "overwrite"), default=0)
        return [e[2] for e in log[start:]]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        folders = self.folders(name)
        if not folders:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders)

    def read_or_none(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        return self.read(name, schema) if self.exists(name) else None

    def _write(self, name: str, df: DataFrame, mode: str, partition_by: list[str] | None, tag: str | None) -> DataFrame:
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        entry: Entry = (0, name, folder, mode, None if tag is None else str(tag))
        with self._lock:
            if self._pending is not None:
                self._pending.append(entry)
            else:
                self._append_log([entry])
        return self.read(name, None if partition_by else df.schema)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> DataFrame:
        """Replace the table's content with ``df``; returns a fresh read."""
        return self._write(name, df, "overwrite", partition_by, tag)

    def link(self, name: str, sources: list[str], new_rows: DataFrame | None = None) -> DataFrame:
        """New snapshot of ``name`` made of ``new_rows`` (written to a new
        folder) plus the current folders of the ``sources`` tables, linked
        without copying.  Folders are never modified after their commit, so
        sharing them between tables is safe.  All parts must have the same
        columns in the same order."""
        entries: list[Entry] = []
        if new_rows is not None:
            folder = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
            new_rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(folder)
            entries.append((0, name, folder, "overwrite", None))
        for src in sources:
            for f in self.folders(src):
                entries.append((0, name, f, "append" if entries else "overwrite", None))
        if not entries:
            raise ValueError("nothing to link")
        with self._lock:
            if self._pending is not None:
                self._pending.extend(entries)
            else:
                self._append_log(entries)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> DataFrame:
        """Add ``df``'s rows to the table (creating it if absent)."""
        return self._write(name, df, "append" if self.exists(name) else "overwrite", partition_by, tag)
