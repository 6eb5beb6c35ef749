"""Dated version histories (slowly changing dimensions) from raw landings.

Exact repeats are dropped, versions of a key are ordered by landing time (ties
by the remaining columns ascending, NULLs last), consecutive versions whose
tracked attributes are equal (NULLs equal) are merged into the earlier one,
and each remaining version is valid from its landing time until the next
version's. The window is partitioned by key and sees one row per distinct
version of that key, never the raw repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_iso_date
from ledgerlake.operators.cleaning import parse_date_sql


def version_history(
    df: DataFrame, key: str, tracked: list[str], order_columns: list[str], ts: str = "landed_at"
) -> DataFrame:
    """Versions of ``key`` with ``valid_from``, ``valid_to`` and ``is_current``.

    ``df`` holds the key, the landing time, the tracked attributes and the
    raw columns ``order_columns`` that order versions landed at the same time.
    """
    distinct = df.distinct()
    order: list[Column] = [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order_columns]
    by_key = Window.partitionBy(key).orderBy(*order)
    same_as_previous = F.lit(True)
    for c in tracked:
        same_as_previous = same_as_previous & F.col(c).eqNullSafe(F.lag(c).over(by_key))
    first = F.row_number().over(by_key) == 1
    changed = distinct.withColumn("_keep", first | ~same_as_previous).where("_keep")
    kept_order = Window.partitionBy(key).orderBy(*order)
    return changed.select(
        key,
        *tracked,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(kept_order).alias("valid_to"),
        F.lead(ts).over(kept_order).isNull().alias("is_current"),
    )


def in_force(raw: DataFrame, key: str) -> DataFrame:
    """Raw versions with ``valid_from`` and ``valid_to``, the times between which each is the current one of its key.

    At any time exactly those rows hold that a table of current versions would
    have held: ``valid_from`` (included) is when the version landed, and
    ``valid_to`` (excluded, NULL if none) when the next one did. Of versions
    that land together only the current one is returned.
    """
    others = [F.col(c).desc_nulls_first() for c in raw.columns if c not in (key, "landed_at")]
    following = F.lead("landed_at").over(Window.partitionBy(key).orderBy("landed_at", *others))
    versions = raw.withColumn("valid_from", F.col("landed_at")).withColumn("valid_to", following)
    return versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def customer_profile_history(raw_customers: DataFrame) -> DataFrame:
    """One row per customer profile version with its validity interval; versions that differ only in a date's text count."""
    typed = raw_customers.select(
        "customer_id",
        "customer_name",
        "email",
        "state",
        parse_iso_date(F.col("signup_date")).alias("signup_date_typed"),
        "signup_date",
        "landed_at",
    )
    hist = version_history(
        typed,
        "customer_id",
        ["customer_name", "email", "state", "signup_date", "signup_date_typed"],
        ["customer_name", "email", "state", "signup_date"],
    )
    return hist.select(
        "customer_id",
        "customer_name",
        "email",
        "state",
        F.col("signup_date_typed").alias("signup_date"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """One row per catalog price in force; name or category changes alone start no row."""
    return version_history(
        raw_products, "product_id", ["price"], ["product_name", "category", "price"]
    ).select(
        "product_id", "price", "valid_from", "valid_to", "is_current"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------


def _history_sql(table: str, key: str, tracked: dict[str, str], order_columns: list[str], out: list[str]) -> str:
    order = ", ".join(["landed_at"] + [f"{c} ASC NULLS LAST" for c in order_columns])
    lags = ", ".join(f"lag({expr}) OVER w AS p_{name}" for name, expr in tracked.items())
    same = " AND ".join(f"({expr}) IS NOT DISTINCT FROM p_{name}" for name, expr in tracked.items())
    exprs = ", ".join(f"{expr} AS {name}" for name, expr in tracked.items())
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
o AS (SELECT *, {exprs}, {lags}, row_number() OVER w AS rn FROM d WINDOW w AS (PARTITION BY {key} ORDER BY {order})),
k AS (SELECT * FROM o WHERE rn = 1 OR NOT ({same}))
SELECT {key}, {", ".join(out)}, landed_at AS valid_from, lead(landed_at) OVER w2 AS valid_to,
       lead(landed_at) OVER w2 IS NULL AS is_current
FROM k WINDOW w2 AS (PARTITION BY {key} ORDER BY {order})
"""


CUSTOMER_PROFILE_HISTORY_SQL = _history_sql(
    "raw_customers",
    "customer_id",
    {"t_name": "customer_name", "t_email": "email", "t_state": "state", "t_signup": "signup_date"},
    ["customer_name", "email", "state", "signup_date"],
    ["t_name AS customer_name", "t_email AS email", "t_state AS state", f"{parse_date_sql('t_signup')} AS signup_date"],
)

PRODUCT_PRICE_HISTORY_SQL = _history_sql(
    "raw_products", "product_id", {"t_price": "price"}, ["product_name", "category", "price"], ["t_price AS price"]
)
