"""Building blocks for the DuckDB reference SQL that the tests compare queries with.

Rounding half up is done with integers in these fragments, so a reference
result never depends on how a SQL engine rounds a binary fraction.
"""

from __future__ import annotations

# Recognized revenue summed exactly in cents.
REV = "sum(CAST(recognized_revenue AS DECIMAL(38,2)))"


def money(expr: str) -> str:
    """A decimal money expression rounded half up to cents, as DOUBLE."""
    return f"CAST(round({expr}, 2) AS DOUBLE)"


def pct(n: str, d: str, places: int = 2, multiplier: int = 100) -> str:
    """``multiplier * n / d`` rounded half up to ``places`` for integers with ``d > 0``; NULL if ``d`` is 0."""
    scale = 10**places
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CASE WHEN ({n}) >= 0 "
        f"THEN (2 * {multiplier * scale} * CAST({n} AS HUGEINT) + CAST({d} AS HUGEINT)) // (2 * CAST({d} AS HUGEINT)) "
        f"ELSE -((2 * {multiplier * scale} * CAST(-({n}) AS HUGEINT) + CAST({d} AS HUGEINT)) // (2 * CAST({d} AS HUGEINT))) END "
        f"AS DOUBLE) / {scale} END"
    )


def cents_ratio(cents: str, d: str, places: int = 2) -> str:
    """``(cents / 100) / d`` rounded half up to ``places``; NULL if ``d`` is 0."""
    scale = 10**places
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CASE WHEN ({cents}) >= 0 "
        f"THEN (2 * {scale} * CAST({cents} AS HUGEINT) + 100 * CAST({d} AS HUGEINT)) // (2 * 100 * CAST({d} AS HUGEINT)) "
        f"ELSE -((2 * {scale} * CAST(-({cents}) AS HUGEINT) + 100 * CAST({d} AS HUGEINT)) // (2 * 100 * CAST({d} AS HUGEINT))) END "
        f"AS DOUBLE) / {scale} END"
    )


def cents(expr: str) -> str:
    """A DECIMAL(38,2) amount as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"
