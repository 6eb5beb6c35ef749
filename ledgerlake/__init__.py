"""ledgerlake: a Spark-native retail sales lake.

The library cleans an online shop's six raw landing tables (customers,
products, orders, order lines, payments, refunds), joins them into one
line-level sales fact partitioned by year and month, and derives the
business metrics a dashboard serves: revenue, orders, product rankings,
regional and refund figures, stored as keyed, time-stamped items.

Every step is a DataFrame function built from Spark built-ins, so Catalyst
plans, prunes and pushes filters down, and the work scales with the cluster.
"""

__version__ = "0.1.0"
