"""Display formats for report columns, as Spark built-in string expressions.

All run inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LABEL = 18


def whole_dollars(amount: Column) -> Column:
    """``$12,346``: rounded half up to whole dollars, comma separators, sign before ``$``; NULL is ``$0``."""
    dollars = F.round(amount.cast("decimal(38,2)"), 0)
    return F.when(amount.isNull(), F.lit("$0")).otherwise(
        F.concat(F.when(dollars < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), F.format_number(F.abs(dollars), 0))
    )


def thousands(count: Column) -> Column:
    """``1,234,567`` with comma separators; NULL is ``0``."""
    return F.coalesce(F.format_number(count, 0), F.lit("0"))


def strip_trailing_zeros(text: Column) -> Column:
    """``12.50`` -> ``12.5``, ``12.00`` -> ``12``; text without a point is unchanged."""
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def percent_text(value: Column) -> Column:
    """A percentage with 2 places and no trailing zeros, then ``%``; NULL is ``0%``."""
    return F.when(value.isNull(), F.lit("0%")).otherwise(
        F.concat(strip_trailing_zeros(value.cast("decimal(38,2)").cast("string")), F.lit("%"))
    )


def short_label(text: Column, width: int = MAX_LABEL) -> Column:
    """The text if it has at most ``width`` characters, else its first ``width`` and ``...``; NULL is empty."""
    return (
        F.when(text.isNull(), F.lit(""))
        .when(F.char_length(text) <= width, text)
        .otherwise(F.concat(F.substring(text, 1, width), F.lit("...")))
    )


def medium_datetime(ts: Column) -> Column:
    """``Jan 1, 2027, 12:00 AM`` in the session time zone; ``N/A`` when missing."""
    return F.coalesce(F.date_format(ts, "MMM d, y, h:mm a"), F.lit("N/A"))
