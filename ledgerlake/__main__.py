"""Command-line entry for scheduled runs (``spark-submit -m ledgerlake ...`` or ``python -m ledgerlake``).

Commands:

* ``build-fact --source S --target T``: clean the raw tables under S and
  replace the partitioned fact at T.
* ``refresh-metrics --fact T --store P [--refreshed-at ISO]``: compute all
  seven metric groups from the written fact at T into the store at P.
* ``nightly --source S --target T --store P [--refreshed-at ISO]``: both, in
  order; the store is refreshed only after the fact write has finished.
* ``catch-up --source S --root R [--cutoff ISO] [--refreshed-at ISO]``: one run
  of the recurring job at R: take all rows landed since its last run (and
  before the cutoff), bring fact and metrics up to date, and log the run.
* ``incremental --source S --root R --cutoff ISO``: apply the raw rows landed
  up to the cutoff to the incrementally kept fact under R.
* ``upsert-orders``, ``stream-order-items``, ``stream-daily-sales`` and
  ``stream-summary``, each ``--source S --root R``: take what landed since the
  last run with R into the current orders, the bronze order lines, the sales
  per day, or the fact with its headline figures.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.operators.fact import build_fact
from ledgerlake.operators.state import key_range_widths
from ledgerlake.plans import incremental, store
from ledgerlake.schemas import RAW_KEYS, RAW_TABLES
from ledgerlake.session import buckets_for
from ledgerlake.sources.fact_store import read_fact_partitioned, write_fact_partitioned
from ledgerlake.sources.raw import raw_table_path, read_raw_tables


#: Commands that go on from what their root folder holds.
CATCH_UP = {
    "upsert-orders": jobs.upsert_latest_orders,
    "stream-order-items": jobs.stream_bronze_order_items,
    "stream-daily-sales": jobs.stream_daily_sales_late_aware,
    "stream-summary": jobs.stream_summary_metrics,
}


def _time(text: str | None) -> dt.datetime:
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _refresh(spark: SparkSession, fact_path: str, store_path: str, refreshed_at: dt.datetime) -> None:
    config = store.RefreshConfig(curated_path=fact_path, metric_store_path=store_path)
    store.refresh_metric_store(read_fact_partitioned(spark, fact_path), store_path, refreshed_at, config)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("build-fact")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p = sub.add_parser("refresh-metrics")
    p.add_argument("--fact", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--refreshed-at")
    p = sub.add_parser("nightly")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--refreshed-at")
    p = sub.add_parser("incremental")
    p.add_argument("--source", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--cutoff", required=True)
    p = sub.add_parser("catch-up")
    p.add_argument("--source", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--cutoff")
    p.add_argument("--refreshed-at")
    for command in CATCH_UP:
        p = sub.add_parser(command)
        p.add_argument("--source", required=True)
        p.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    if args.command in ("build-fact", "nightly"):
        write_fact_partitioned(build_fact(read_raw_tables(spark, args.source)), args.target)
    if args.command == "refresh-metrics":
        _refresh(spark, args.fact, args.store, _time(args.refreshed_at))
    if args.command == "nightly":
        _refresh(spark, args.target, args.store, _time(args.refreshed_at))
    if args.command == "incremental":
        raw = read_raw_tables(spark, args.source).by_name()
        buckets = buckets_for(spark, [raw_table_path(args.source, t) for t in RAW_TABLES])
        refresher = incremental.IncrementalFact(spark, args.root, buckets, range_widths=key_range_widths(raw, RAW_KEYS, buckets))
        refresher.run_until(raw, _time(args.cutoff))
    if args.command == "catch-up":
        cutoff = _time(args.cutoff) if args.cutoff else None
        jobs.catch_up_once(spark, args.source, args.root, cutoff, _time(args.refreshed_at))
    if args.command in CATCH_UP:
        CATCH_UP[args.command](spark, args.source, root=args.root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
