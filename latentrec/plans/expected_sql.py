"""DuckDB SQL that states the expected result of a job over the same tables, registered
as views under their table names. Each statement lives in ``sql/<job>.sql`` beside the
jobs; tests compare the Spark job with it."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
