"""Scalar expressions of the order fact and the audits.

Everything here returns a :class:`~pyspark.sql.Column` made of built-in
functions, so it stays inside whole-stage code generation.  Money is exact
decimal throughout: a Python float anywhere in these formulas would turn the
column into a double and change rounded cents.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so NULL parts still hash.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def datediff_days(start: str | Column, end: str | Column) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``.

    Both are zone-less timestamps, so taking their dates applies no zone.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def datediff_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    ``23:59:59`` to ``00:00:01`` the next day is one minute; seconds never
    count, and wall-clock values mean no daylight-saving jumps.
    """
    s, e = _col(start), _col(end)
    day_part = datediff_days(s, e) * F.lit(1440)
    minute_part = (F.hour(e) * 60 + F.minute(e)) - (F.hour(s) * 60 + F.minute(s))
    return (day_part + minute_part.cast("long")).cast("long")


def round_money(x: str | Column, scale: int = 2) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(_col(x), scale)


def rate(value: str) -> Column:
    """An exact decimal literal such as ``rate("1.10")``."""
    return F.lit(Decimal(value))


def value_segment(amount: str | Column, lo: str = "50", hi: str = "200") -> Column:
    """``HIGH_VALUE`` above ``hi``, ``MID_VALUE`` from ``lo`` to ``hi``
    inclusive, else (NULL included) ``LOW_VALUE``."""
    a = _col(amount)
    return (
        F.when(a > F.lit(Decimal(hi)), F.lit("HIGH_VALUE"))
        .when(a.between(F.lit(Decimal(lo)), F.lit(Decimal(hi))), F.lit("MID_VALUE"))
        .otherwise(F.lit("LOW_VALUE"))
    )


def revenue_impact(order_status: str | Column, payment_status: str | Column) -> Column:
    """Lost when the order is cancelled or the payment failed, realized when
    the payment completed, pending otherwise.  NULLs fall through."""
    o, p = _col(order_status), _col(payment_status)
    return (
        F.when((o == "CANCELLED") | (p == "FAILED"), F.lit("REVENUE_LOST"))
        .when(p == "COMPLETED", F.lit("REVENUE_REALIZED"))
        .otherwise(F.lit("REVENUE_PENDING"))
    )


def concat_key(*parts: str | Column) -> Column:
    """Parts as text joined with no separator; any NULL part gives NULL."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def concat_labelled(*pairs: tuple[str, str | Column]) -> Column:
    """``LABEL1=v1|LABEL2=v2``; any NULL value gives NULL."""
    pieces: list[Column] = []
    for i, (label, value) in enumerate(pairs):
        prefix = ("|" if i else "") + label + "="
        pieces += [F.lit(prefix), _col(value).cast("string")]
    return F.concat(*pieces)


def surrogate_key_text(*parts: str | Column) -> Column:
    """Parts as text, NULL replaced by :data:`NULL_MARKER`, joined by ``-``."""
    return F.concat_ws("-", *[F.coalesce(_col(p).cast("string"), F.lit(NULL_MARKER)) for p in parts])


def numeric_key(digest: str | Column) -> Column:
    """The first 15 hex digits of a hex digest as a non-negative bigint below 2**60."""
    return F.conv(F.substring(_col(digest), 1, 15), 16, 10).cast("long")


def surrogate_key(*parts: str | Column) -> Column:
    """60-bit integer key of the MD5 of :func:`surrogate_key_text`."""
    return numeric_key(F.md5(surrogate_key_text(*parts)))


def decimal_text(x: str | Column) -> Column:
    """A decimal as plain text keeping its scale (``115.00``)."""
    return _col(x).cast("string")


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
