"""Parse, round and format numbers in published tables. Inputs are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_count(text: str) -> Column:
    """Parse an integer of 1 to 18 digits, ignoring thousands separators and surrounding spaces; null if invalid."""
    return F.expr(
        rf"try_cast(regexp_extract(replace({text}, ','), r'^ *([0-9]{{1,18}}) *\z') AS BIGINT)"
    )


def round_half_even(value: str, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places, scaling in double precision.

    ``bround`` rounds the decimal representation instead, so it differs on values such as 1.015.
    """
    return F.expr(f"rint(({value}) * 1e{digits}D) / 1e{digits}D")


def format_percent(fraction: str) -> Column:
    """Format a fraction as a whole percentage such as ``74%``, rounding half to even."""
    return F.expr(f"string(bigint(rint(({fraction}) * 100))) || '%'")
