"""Helpers for embedding literal values in SQL strings.

Large expressions are written as SQL because PySpark makes about a dozen JVM calls for every
Column operation, which adds up to seconds per job.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(text: str) -> str:
    """Return an escaped SQL string literal. Dollar signs are escaped to prevent Spark's ``${name}`` variable substitution."""
    escapes = {"\\": r"\\", "'": r"\'", "$": r"\u0024"}
    return f"'{text.translate(str.maketrans(escapes))}'"


def is_in_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(quoted, values))
    return f"{column} IN ({literals})" if literals else "false"
