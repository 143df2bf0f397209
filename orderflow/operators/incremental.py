"""Incremental loads: high-water-mark filters and keyed upserts.

All loads keep bag semantics: repeated rows and several versions of one key
are kept as they arrive, unless a caller asks for :func:`latest_per_key`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import timestamp_literal


def high_water_mark(existing: DataFrame, ts_col: str = "updated_ts") -> tuple[int, dt.datetime | None]:
    """Row count and greatest non-null ``ts_col`` of a table, in one pass.

    Only two scalars reach the driver; filtering the source on the returned
    literal lets the predicate reach the Parquet scan.
    """
    row = existing.agg(F.count(F.lit(1)).alias("n"), F.max(ts_col).alias("m")).first()
    return int(row["n"]), row["m"]


def filter_newer(source: DataFrame, mark: dt.datetime | None, ts_col: str = "updated_ts",
                 lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows strictly newer than ``mark`` (less ``lookback``).  A NULL time
    never qualifies, and nothing qualifies when there is no mark."""
    if mark is None:
        return source.filter(F.lit(False))
    cut = mark - lookback if lookback else mark
    return source.filter(F.col(ts_col) > timestamp_literal(cut))


def upsert_by_key(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every existing row whose key equals a batch row's key, then add
    all batch rows.  NULL keys match nothing, so such existing rows stay.

    The batch keys are reduced to distinct values before the anti join, so the
    shuffle carries one row per key; adaptive execution broadcasts them when
    a small batch meets a large target.
    """
    cond = [F.col(k).isNotNull() for k in keys]
    batch_keys = batch.select(*keys).filter(_all(cond)).distinct()
    kept = existing.join(batch_keys, keys, "left_anti").select(*existing.columns)
    return kept.unionByName(batch.select(*existing.columns))


class DuplicateKeyError(ValueError):
    """A batch names one key on several rows where the caller forbids it."""


def upsert_with_policy(existing: DataFrame, batch: DataFrame, keys: list[str], on_duplicate: str = "keep",
                       order: list[str] | None = None) -> DataFrame:
    """Keyed upsert with a policy for keys the batch repeats.

    ``keep`` (the default) inserts every batch row, as a bag; ``error``
    raises :class:`DuplicateKeyError` when a non-NULL key occurs on two batch
    rows (found with one grouped count, stopping at the first); ``latest``
    keeps one row per non-NULL key, the greatest by ``order`` (NULL lowest,
    the remaining columns breaking ties); rows with a NULL key are all kept.
    """
    if on_duplicate == "keep":
        return upsert_by_key(existing, batch, keys)
    if on_duplicate == "error":
        cond = _all([F.col(k).isNotNull() for k in keys])
        repeated = batch.filter(cond).groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateKeyError(f"batch repeats key {tuple(repeated[0])[:-1]}")
        return upsert_by_key(existing, batch, keys)
    if on_duplicate == "latest":
        if not order:
            raise ValueError("'latest' needs an order")
        keyed = _all([F.col(k).isNotNull() for k in keys])
        latest = latest_per_key(batch.filter(keyed), keys, order).unionByName(batch.filter(~keyed))
        return upsert_by_key(existing, latest, keys)
    raise ValueError(f"unknown on_duplicate policy {on_duplicate!r}")


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


@dataclass(frozen=True)
class LoadStep:
    """Outcome of one load: the new table content and the rows it inserted."""

    table: DataFrame
    loaded: DataFrame


def incremental_load(visible: DataFrame, existing: DataFrame | None, key: str,
                     ts_col: str = "updated_ts", lookback: dt.timedelta | None = None) -> LoadStep:
    """Time-filtered keyed load.

    An absent or empty target takes every visible row.  Otherwise the
    candidates are visible rows strictly newer than the target's greatest
    non-null ``ts_col`` (less ``lookback``); existing rows with a candidate's
    key are replaced by all candidates.
    """
    cols = existing.columns if existing is not None else visible.columns
    visible = visible.select(*cols)
    if existing is None:
        return LoadStep(visible, visible)
    n, mark = high_water_mark(existing, ts_col)
    if n == 0:
        return LoadStep(visible, visible)
    candidates = filter_newer(visible, mark, ts_col, lookback)
    return LoadStep(upsert_by_key(existing, candidates, [key]), candidates)


def full_load(visible: DataFrame, existing: DataFrame | None, key: str) -> LoadStep:
    """Keyed load with no time filter: every visible row replaces the stored
    rows of its key, so changes that keep their old update time still load."""
    cols = existing.columns if existing is not None else visible.columns
    visible = visible.select(*cols)
    if existing is None:
        return LoadStep(visible, visible)
    return LoadStep(upsert_by_key(existing, visible, [key]), visible)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key`` (a column or several): the greatest by ``order`` compared left to right,
    NULL lowest.  ``order`` should name every other column, so that two rows
    tie only when they are exact repeats, which then count once.

    This is a grouped ``max`` over a struct, so it aggregates partially on the
    map side before the shuffle; no window sorts a whole key group.
    """
    keys = [key] if isinstance(key, str) else key
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + others]).select(*df.columns)


def latest_load(visible: DataFrame, existing: DataFrame | None, key: str, order: list[str],
                ts_col: str = "updated_ts") -> LoadStep:
    """Time-filtered load that keeps only the latest version of each key:
    the stored row and the run's candidates compete by ``order``."""
    cols = existing.columns if existing is not None else visible.columns
    visible = visible.select(*cols)
    if existing is None:
        return LoadStep(latest_per_key(visible, key, order), visible)
    n, mark = high_water_mark(existing, ts_col)
    candidates = visible if n == 0 else filter_newer(visible, mark, ts_col)
    return LoadStep(latest_per_key(existing.unionByName(candidates), key, order), candidates)
