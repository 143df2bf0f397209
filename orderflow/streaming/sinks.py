"""Micro-batch sinks that write to a :class:`TableStore` exactly once.

``foreachBatch`` may replay a micro-batch after a failure.  Each sink applies
a micro-batch and records its batch id in one store transaction, and skips a
batch id it has already recorded, so a batch's effect is stored once.

Tables fed by streams are kept merge-on-read: a micro-batch appends only its
own rows (stamped with the batch id in ``_seq``), a table-specific resolve
function turns base plus deltas into the current content when read, and
every ``compact_every`` appends the resolved content is written back as the
new base.  A micro-batch thus writes in proportion to its own size, not to
the table's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.sources.store import TableStore, literal_rows

_PROGRESS = T.StructType([T.StructField("batch_id", T.LongType())])
SEQ = "_seq"


class MergeOnReadTable:
    """Base snapshot plus appended deltas, resolved when read."""

    def __init__(self, store: TableStore, name: str, resolve: Callable[[DataFrame], DataFrame],
                 compact_every: int = 16):
        self.store = store
        self.name = name
        self.resolve = resolve
        self.compact_every = compact_every

    def stored(self) -> DataFrame | None:
        """Base and deltas as stored, with ``_seq``."""
        return self.store.read_or_none(self.name)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.store.append(self.name, rows.withColumn(SEQ, F.lit(int(batch_id)).cast("long")))
        if self.store.version(self.name) % self.compact_every == 0:
            self.store.write(self.name, self.resolve(self.store.read(self.name)))

    def current(self) -> DataFrame:
        return self.resolve(self.store.read(self.name)).drop(SEQ)


class ExactlyOnceSink:
    """Applies ``merge(store, batch_df, batch_id)`` once per micro-batch."""

    def __init__(self, store: TableStore, name: str, merge: Callable[[TableStore, DataFrame, int], None]):
        self.store = store
        self.name = name
        self.merge = merge
        self._progress = f"{name}__progress"

    def committed(self, batch_id: int) -> bool:
        return str(batch_id) in self.store.tags(self._progress)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        spark: SparkSession = batch.sparkSession
        with self.store.transaction():
            self.merge(self.store, batch, batch_id)
            self.store.append(self._progress, literal_rows(spark, [(int(batch_id),)], _PROGRESS), tag=str(batch_id))
