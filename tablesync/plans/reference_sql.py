"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/{name}.sql`` file (beside the jobs in ``plans`` and ``streaming``) computes the result of the job of that name over
the input tables registered as views under their table names. The files are
independent statements of the jobs' rules, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job with a reference statement."""
    statements = {}
    for package in ("tablesync.plans", "tablesync.streaming"):
        folder = resources.files(package) / "sql"
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                statements[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return statements
