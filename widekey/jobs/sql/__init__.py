"""Reference SQL for the jobs, one ``.sql`` file per job result.

Each file states in plain SQL, over the four inputs registered as views
named ``legacy_users``, ``profile_fields``, ``work_profiles`` and
``field_catalog``, what the job of the same name returns.  The tests run
these statements in DuckDB and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
