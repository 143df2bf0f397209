"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` is a query over the raw tables registered as views under
their own names; :func:`reference_sql` prefixes it with the shared
definitions in ``prelude.sql`` (the staged tables after both runs, the
published fact and the published sales).  Statements about the marts expect
these as tables; the tests build them row by row in plain Python.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()
