"""Spark-native order analytics and data-quality jobs.

The package stages raw change rows incrementally, builds an enriched order-line
fact and a per-order sales rollup, publishes both, audits them with
batch-stamped pass/fail headers and row-level failure records, and reconciles
the published fact against an independent recomputation.  Every job is a
function from DataFrames to a DataFrame; reads and writes sit at the edges in
:mod:`orderflow.sources`.
"""

__all__ = []
