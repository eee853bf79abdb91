"""Normalize, validate and build sort keys for postcodes. Inputs are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the byte order mark.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x{FEFF}]"
# An outward code (A9, A99, A9A, AA9, AA99 or AA9A) followed by 9AA.
POSTCODE_PATTERN = r"^[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}\z"
KEY_PATTERN = r"^[A-Z0-9]{1,7}\z"
# Northern Ireland postcodes are excluded from lookups and the converter.
EXCLUDED_PREFIX = "BT"

# A key is a postcode parsed as a base-36 integer of up to seven digits; the last three are the inward code.
KEY_LIMIT = 36**7
KEYS_PER_OUTWARD_CODE = 36**3


def _normalize_sql(text: str) -> str:
    return f"upper(regexp_replace({text}, r'{WHITESPACE_PATTERN}+', ''))"


def clean(text: str) -> Column:
    """Normalize a postcode by removing all whitespace and converting to upper case."""
    return F.expr(_normalize_sql(text))


def is_well_formed(normalized: str) -> Column:
    """Check that normalized text matches the postcode format, whether or not the postcode exists; false for null."""
    return F.expr(f"({normalized} RLIKE r'{POSTCODE_PATTERN}') IS TRUE")


def is_excluded(normalized: str) -> Column:
    """Check whether normalized text has the Northern Ireland prefix; false for null."""
    return F.expr(f"startswith({normalized}, '{EXCLUDED_PREFIX}') IS TRUE")


def is_publishable(text: str) -> Column:
    """Check that raw text is not excluded once normalized. A cheap pre-check skips normalization for most postcodes."""
    first_letter = EXCLUDED_PREFIX[0]
    may_be_excluded = f"contains({text}, '{first_letter}') OR contains({text}, '{first_letter.lower()}')"
    return F.expr(
        f"IF({may_be_excluded}, NOT startswith({_normalize_sql(text)}, '{EXCLUDED_PREFIX}'), true)"
    )


def key(normalized: str, validate_format: bool = True) -> Column:
    """Encode a postcode as a sortable integer key; null if it is malformed or excluded.

    If ``validate_format`` is false, any one to seven alphanumeric characters count as well-formed.
    """
    pattern = POSTCODE_PATTERN if validate_format else KEY_PATTERN
    is_valid = f"{normalized} RLIKE r'{pattern}' AND NOT startswith({normalized}, '{EXCLUDED_PREFIX}')"
    return F.expr(f"IF({is_valid}, bigint(conv({normalized}, 36, 10)), NULL)")


def outward_code(normalized: str) -> Column:
    """Extract the outward code, e.g. ``KT13`` from ``KT135PM``."""
    return F.expr(f"left({normalized}, length({normalized}) - 3)")


def sector(normalized: str) -> Column:
    """Extract the postcode sector, e.g. ``KT13 5`` from ``KT135PM``."""
    return F.concat(
        outward_code(normalized), F.expr(f"' ' || substring({normalized}, -3, 1)")
    )
