"""Column expressions that type raw text without ever raising.

Spark 4 runs with ANSI casts, where a bad value fails the whole job; the raw
zone is full of bad values, so every parse here yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: 4-digit year, 1- or 2-digit month and day, optional
# surrounding white space. Everything else (other forms, impossible dates,
# blanks) parses to NULL.
ISO_DATE_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$"

# Surrounding white space of exported id text.
_EDGE_SPACE = r"^\s+|\s+$"


def parse_iso_date(text: Column) -> Column:
    """Parse ``YYYY-M-D`` text into a date; NULL for anything else."""
    core = F.regexp_extract(text, ISO_DATE_PATTERN, 1)
    return F.when(core != "", F.try_to_date(core, "yyyy-M-d"))


def parse_decimal_id(text: Column) -> Column:
    """Read exported id text such as ``'7100012345.0'`` as a 64-bit integer.

    Surrounding white space is removed, the text is read as a decimal number
    and truncated to its integer part; blanks and non-numbers give NULL.
    """
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    as_decimal = F.when(
        trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), trimmed.try_cast("decimal(38,10)")
    )
    return as_decimal.try_cast("bigint")


def is_numeric_text(text: Column) -> Column:
    """True when trimmed text is a plain decimal number."""
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))


def utc_midnight(date: Column) -> Column:
    """The instant at which a date begins in UTC, whatever time zone the session shows times in."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86_400)
