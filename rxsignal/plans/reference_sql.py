"""Reference SQL for column rules, in DuckDB's dialect, used to check the jobs in tests.

Each ``sql/<query>.sql`` file states what one job returns over the input tables
(registered as views under their names).
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "rxsignal.plans.sql"


def reference_sql() -> dict[str, str]:
    files = [f for f in resources.files(SQL_PACKAGE).iterdir() if f.name.endswith(".sql")]
    return {f.name[:-4]: f.read_text(encoding="utf-8").strip().rstrip(";") for f in sorted(files, key=lambda f: f.name)}
