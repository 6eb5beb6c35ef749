"""Mix sources to target weights by entropy balancing.

Targets are numbers of words: one for each source and, if wanted, for each value
of further columns such as the language. Of all document rates that meet the
targets, entropy balancing takes those nearest to 1 in relative entropy, counted
by word; they are exponentially tilted: exp(sum of the multipliers of all that a
document belongs to). The multipliers solve a convex dual by Newton steps. Each
step sums the tilted words on the cluster for every constraint and every two of
them that share documents, which gives the dual's gradient and curvature. The
documents themselves are summed once, by what they belong to.

Rates become whole copies by systematic rounding. Among documents of one rate,
documents lie on a line in order of size, each as long as its rate, and a
document is taken once for every whole number on its stretch. Every document so
gets its rate rounded down or up, and the words stay within about one large
document of their target. The line is built from per-range totals, so no task
sees more than one range of a source.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import work_root

#: Words: runs of characters other than space and ``\\t`` to ``\\r``.
WORD = r"[^\x20\x09-\x0D]+"
#: Rates are whole parts of this, so that rounding does not depend on the order of rows.
UNIT = 10**12
#: A source's line is cut into ranges of about this many documents of like size.
RANGE_DOCS = 50_000
#: Newton steps end when all words are this near to their targets, as a share of them, or when so many steps brought them no nearer.
TOLERANCE = 1e-9
IDLE = 10


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most_repeats: float) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; none gets more than ``most_repeats`` of its size, the rest reshares the excess."""
    total, open_, target = float(sum(sizes.values())), {s for s in sizes if sizes[s]}, {s: 0.0 for s in sizes}
    left = total
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most_repeats * sizes[s]}
        for s in full or open_:
            target[s] = float(most_repeats * sizes[s]) if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def _key(column: str) -> F.Column:
    """A value as text; a leading mark keeps NULL apart from every value, and last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(column).cast("string")), F.lit("1"))


def balance(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` with ``rate``: how often to take the documents of each cell so that all targets are met.

    A cell is a combination of values of the constrained columns, with the
    ``words`` of its documents. ``targets`` has the wanted words of each value
    of each column; what has no target above 0 gets the rate 0. If no rates
    meet all targets, the words come as near as the steps lead.
    """
    spark = cells.sparkSession
    columns = list(targets)
    place = {(c, v): i for i, (c, v) in enumerate((c, v) for c in columns for v, t in targets[c].items() if t > 0)}
    goal = np.array([targets[c][v] for c, v in place])
    multiplier, best, least = np.zeros(len(place)), np.zeros(len(place)), np.inf
    idle = 0

    def tilted() -> DataFrame:
        out = cells
        for c in columns:
            known = [(v, float(multiplier[i])) for (column, v), i in place.items() if column == c]
            out = out.join(F.broadcast(spark.createDataFrame(known, f"`{c}` string, `_{c}` double")), c, "left")
        return out.withColumn("rate", F.exp(sum((F.col(f"`_{c}`") for c in columns), F.lit(0.0)))).drop(*(f"_{c}" for c in columns))

    while len(place):
        now = tilted().where("rate IS NOT NULL").withColumn("words", F.col("words") * F.col("rate"))
        curvature = np.zeros((len(place), len(place)))
        for i, one in enumerate(columns):
            for other in columns[i:]:
                for *values, words in now.groupBy(*dict.fromkeys((one, other))).agg(F.sum("words")).collect():
                    a, b = place[one, values[0]], place[other, values[-1]]
                    curvature[a, b] = curvature[b, a] = words
        words = curvature.diagonal()
        error = np.abs(words - goal) / goal
        if error.max() < 0.99 * least:
            best, least, idle = multiplier, error.max(), 0
        idle += 1
        if least < TOLERANCE or idle > IDLE:
            break
        step = np.linalg.lstsq(curvature, goal - words, rcond=1e-12)[0]
        # A step this much shorter always brings the dual of an exponential nearer to its minimum.
        reach = max(len(columns) * np.abs(step).max(), 1e-12)
        multiplier = multiplier + step * (np.log1p(reach) / reach)
    multiplier = best
    return tilted() if len(place) else cells.withColumn("rate", F.lit(None).cast("double"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, shares: dict[str, dict[str | None, float]] | None = None
) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken): how often the mix takes each document.

    Sources in code point order, NULL last, weigh ``weights`` in turn, and
    their targets share the words of all documents; a target stops at
    ``most_repeats`` times its source's words and the excess is shared anew.
    ``shares`` names further columns, the values that the mix shall have there
    and their weights; documents with other values are not taken. No document
    is taken more than ``most_repeats`` times, also where that misses a target
    of ``shares``. ``taken`` is ``copies * size``. Documents without words are
    taken as often as others of their kind and add nothing. The names and
    totals of sources and shares pass through the driver, never documents.
    """
    work_root(docs.sparkSession)
    spark = docs.sparkSession
    shares = shares or {}
    constrained = ["source_key", *(f"share_{i}" for i in range(len(shares)))]
    sized = docs.select(
        F.col("doc_id"), *(_key(c).alias(k) for k, c in zip(constrained, ["source", *shares])),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).checkpoint()
    cells = sized.groupBy(*constrained).agg(F.sum("size").alias("words")).checkpoint()
    total = {r.source_key: r.words for r in cells.groupBy("source_key").agg(F.sum("words").alias("words")).collect()}
    order = sorted(total)
    goal = capped_targets(total, {s: weights[i % len(weights)] for i, s in enumerate(order)}, most_repeats)
    targets = {"source_key": goal}
    for column, weight in zip(constrained[1:], shares.values()):
        found = {r[0] for r in cells.where("words > 0").select(column).distinct().collect()}
        known = {k: w for v, w in weight.items() if (k := "1" if v is None else f"0{v}") in found}
        targets[column] = {k: sum(goal.values()) * w / sum(known.values()) for k, w in known.items()}
    rate = F.when(F.col("rate").isNull(), 0.0).otherwise(F.least(F.round(F.col("rate") * UNIT), F.lit(float(most_repeats * UNIT))))
    rates = balance(cells, targets).select(*constrained, rate.cast("decimal(16,0)").alias("rate"))

    # Documents of like size lie together; a crowded size is cut further by a hash.
    band = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    spread = F.xxhash64("doc_id", "size")
    ranked = sized.withColumn("band", band)
    crowd = ranked.groupBy(*constrained, "band").agg(F.ceil(F.count(F.lit(1)) / RANGE_DOCS).cast("bigint").alias("cuts"))
    ranked = ranked.join(F.broadcast(crowd), [*constrained, "band"]).withColumn("cut", F.pmod(spread, "cuts"))
    place = [*constrained, "band", "cut"]
    counts = ranked.groupBy(*place).agg(F.count(F.lit(1)).alias("docs"))
    before = F.coalesce(
        F.sum("docs").over(Window.partitionBy(*constrained).orderBy("band", "cut").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = counts.select(*place, before.alias("before"))
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("size", spread, "doc_id"))
    placed = ranked.withColumn("rank", rank).join(F.broadcast(offsets), place).join(F.broadcast(rates), constrained)
    # Whole numbers passed up to a document's end, less those up to its start; the line starts at one half.
    upto = lambda n: F.call_function("div", n.cast("decimal(18,0)") * F.col("rate") + F.lit(UNIT // 2), F.lit(UNIT).cast("decimal(13,0)"))
    end = F.col("before") + F.col("rank")
    copies = (upto(end) - upto(end - 1)).cast("bigint")
    wanted = spark.createDataFrame([(s, total[s], goal[s]) for s in order], "source_key string, source_size bigint, target double")
    return (
        placed.withColumn("copies", copies)
        .join(F.broadcast(wanted), "source_key")
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def balanced_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix all documents under ``source``: how many words of each the mix takes."""
    mix = mix_sources(spark.read.parquet(f"{source}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
