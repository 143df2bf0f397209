"""Column expressions shared by the jobs; all are built-in Spark functions."""

from orderflow.functions.expressions import (
    NULL_MARKER,
    concat_key,
    concat_labelled,
    datediff_days,
    datediff_minutes,
    decimal_text,
    numeric_key,
    revenue_impact,
    round_money,
    surrogate_key,
    surrogate_key_text,
    value_segment,
)

__all__ = [
    "NULL_MARKER",
    "concat_key",
    "concat_labelled",
    "datediff_days",
    "datediff_minutes",
    "decimal_text",
    "numeric_key",
    "revenue_impact",
    "round_money",
    "surrogate_key",
    "surrogate_key_text",
    "value_segment",
]
