"""Independent reference queries in DuckDB SQL. The tests compare each job's output with its query.

Queries refer to input tables by name. A ``$name`` placeholder expands to ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query with shared subqueries expanded."""
    return expand_subqueries((files(__name__) / f"{job_name}.sql").read_text())


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its shared subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"({get_job_sql(f'shared/{match[1]}')})", sql
    )
