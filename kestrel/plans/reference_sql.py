"""DuckDB statements that state the result of the jobs whose output is exact.

Each job ``name`` with a fixed result has ``sql/<name>.sql`` beside the job
code, written over views named after the input tables. The tests run both
and compare the rows as multisets.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The statement stating the result of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    """Every job name with a reference statement, mapped to it."""
    return {f[:-4]: reference_sql(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
