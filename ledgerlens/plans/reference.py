"""Reference SQL: what each job returns, stated in plain SQL.

Each ``sql/<name>.sql`` file states the result of the job of the same name
(with the job's default parameters) over views named after the tables:
``operations``, ``chain_blocks``, ``properties_log``, ``watchlist`` and
``linked_operations``.  It is written for an embedded SQL engine (DuckDB dialect) and used to check
the Spark jobs against an independent formulation.  Jobs whose output is
not fixed (exports of files, catalog publication) have no file.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "ledgerlens.plans"


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(_PACKAGE) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (resources.files(_PACKAGE) / "sql" / f"{name}.sql").read_text()
