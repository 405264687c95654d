"""Jobs: whole-snapshot runs of the operators, each taking a session and a snapshot folder.

Beside each job module lie ``<name>.sql`` files: DuckDB SQL that states what a job
returns over the same tables, used by the tests to check the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
