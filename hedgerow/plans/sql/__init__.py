"""Slow but independent reference implementations of the jobs in plain DuckDB SQL, used to test their results.

Each file is a single SELECT over the input tables and the other files listed in its ``-- uses:`` directive.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_definitions(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name and in dependency order."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                dependencies |= load_definitions(dependency.strip())
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a single query for a file, with its dependencies as CTEs so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in load_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
