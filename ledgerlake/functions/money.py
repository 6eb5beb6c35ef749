"""Exact money arithmetic and exactly rounded ratios.

Money columns are doubles, as in the raw export. Summing doubles gives results
that depend on row order, so totals are accumulated as decimals (exact and
order-independent) and only the final figure is turned back into a double.

Ratios are rounded half up (away from zero) with integer arithmetic on
counts and cents, so a value that lies exactly on a rounding boundary is
never first rounded at some intermediate decimal scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money with cents, summed exactly; 38 digits leave room for any total.
CENTS = "decimal(38,2)"
# Amounts whose cents are not guaranteed (raw payment and refund amounts).
FINE = "decimal(38,6)"
_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str, scale_type: str = CENTS) -> Column:
    """Exact sum of a double money column as a decimal (NULL if all NULL)."""
    return F.sum(_col(c).cast(scale_type))


def to_double(c: Column, places: int | None = 2) -> Column:
    """Round a decimal half up and return it as a double."""
    if places is not None:
        c = F.round(c, places)
    return c.cast("double")


def to_cents(money: Column) -> Column:
    """A decimal money amount with at most 2 places as an integer number of cents."""
    return (money.cast(CENTS) * F.lit(100)).cast(_INT)


def _half_up_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for integers with ``den > 0``; NULL if ``den`` is 0."""
    den = F.nullif(den.cast(_INT), F.lit(0).cast(_INT))
    num = num.cast(_INT)
    q = F.call_function("div", F.abs(num) * F.lit(2) + den, den * F.lit(2))
    return F.when(num < 0, -q).otherwise(q)


def exact_ratio(num: Column, den: Column, multiplier: int = 1, places: int = 2) -> Column:
    """``multiplier * num / den`` for integer ``num`` and ``den``, rounded half up, as a double."""
    scale = 10**places
    units = _half_up_div(num.cast(_INT) * F.lit(multiplier * scale), den)
    return (units.cast(_INT) / F.lit(scale)).cast("double")


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * n / d`` for counts, rounded half up; NULL when ``d`` is 0 or NULL."""
    return exact_ratio(numerator, denominator, 100, places)


def money_percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * a / b`` for cent amounts (decimals with 2 places), rounded half up."""
    return exact_ratio(to_cents(numerator), to_cents(denominator), 100, places)


def ratio(money: Column, count: Column, places: int = 2) -> Column:
    """A cent amount divided by a count, rounded half up; NULL when the count is 0."""
    scale = 10**places
    units = _half_up_div(to_cents(money) * F.lit(scale), count.cast(_INT) * F.lit(100))
    return (units.cast(_INT) / F.lit(scale)).cast("double")
