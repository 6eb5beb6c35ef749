"""Repair the structure of conversations with the cheapest edits.

A conversation is sound if it is empty or an optional system turn is followed
by pairs of a user and an assistant turn. Rows that say nothing or repeat an
earlier one have to go. The repair walks through the rows and either

* D: deletes the next row (cost 3),
* I: inserts an empty turn of the role that is due, user or assistant (2),
* K: keeps the next row as it is (0, or 1 if its text breaks off), or
* R: gives the next row the role that is due (2, or 3 if its text breaks off).

The letters of these edits, in order, are the audit. Of the cheapest repairs
the one with the alphabetically first audit is taken. It is found by iterative
deepening A*: a depth-first search tries the edits in alphabetical order and
turns back where the cost so far and the cost that is certain to come exceed a
bound, which grows until a path gets through. States that failed are remembered
with the budget they failed with, also for the next bound.

Long conversations are searched in stretches, the last one first. Each stretch
is searched from every role that may precede it, with the known cost of what
follows, so the work grows with the length and the result stays the cheapest
of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import arrays
from ledgerlake.session import work_root

DELETE, INSERT, RELABEL = 3, 2, 2
#: Rows searched at once.
STRETCH = 64

#: What may precede a turn. The user is due except after a user turn; the system may speak only first.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Cost of the empty turns that end a conversation properly after each of these.
CLOSING = (0, 2 * INSERT, INSERT, 0)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: One letter per row: the role's initial (``x`` for any other role), in upper case if the text breaks off; ``-`` must go.
MUST_GO = "-"


def _due(before: int) -> int:
    return ASSISTANT if before == USER else USER


@lru_cache(maxsize=100_000)
def _search(rows: str, before: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost, edits, last role) of the best way through ``rows``; ``after`` is the cost of what follows each last role."""
    certain = [min(after)]
    for row in reversed(rows):
        certain.append(certain[-1] + (DELETE if row == MUST_GO else int(row.isupper())))
    certain.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(i: int, before: int, left: int) -> tuple[str, int] | None:
        if i == len(rows):
            return ("", before) if after[before] <= left else None
        if left < certain[i] or left <= failed.get((i, before), -1):
            return None
        row = rows[i]
        steps = [("D", i + 1, before, DELETE), ("I", i, _due(before), INSERT)]
        if row != MUST_GO:
            broken = int(row.isupper())
            if (before, row.lower()) in _KEPT:
                steps.append(("K", i + 1, _KEPT[before, row.lower()], broken))
            steps.append(("R", i + 1, _due(before), RELABEL + broken))
        for edit, j, last, cost in steps:
            rest = walk(j, last, left - cost)
            if rest:
                return edit + rest[0], rest[1]
        failed[i, before] = left
        return None

    bound = certain[0]
    while not (found := walk(0, before, bound)):
        bound += 1
    return bound, *found


def cheapest_repair(rows: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as one letter per row."""
    after, base, solved = CLOSING, 0, []
    for start in reversed(range(0, len(rows), STRETCH)):
        ways = [_search(rows[start : start + STRETCH], before, after) for before in (range(4) if start else [START])]
        solved.append(ways)
        least = min(w[0] for w in ways)
        after, base = tuple(w[0] - least for w in ways), base + least
    before, audit = START, []
    for ways in reversed(solved):
        _, edits, before = ways[before]
        audit.append(edits)
    return base, "".join(audit) + "I" * (CLOSING[before] // INSERT)


def _ordered(rows: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), text("role"), text("text")
    )


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(pattern))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and the cheapest repair of every conversation, from its rows in order."""
    for table in arrays.whole_groups(batches, ["conv_id"]):
        first = arrays.group_starts(table, ["conv_id"])
        new = np.zeros(table.num_rows, bool)
        new[first] = True
        turn, known = table.column("turn").fill_null(0).to_numpy(), table.column("turn").is_valid().to_numpy()
        fault = table.column("fault").to_numpy()
        count = lambda flags: pa.array(np.add.reduceat(flags.astype(np.int64), first))
        # Turns are in order, unknown ones first.
        other = known.copy()
        other[1:] &= new[1:] | ~known[:-1] | (turn[1:] != turn[:-1])
        last = np.append(first[1:], table.num_rows) - 1
        lowest = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
        gaps = np.where(known[last], turn[last] - lowest + 1 - np.add.reduceat(other.astype(np.int64), first), 0)
        initial = np.array(table.column("initial").to_pylist())
        pair = np.char.add(initial[:-1], initial[1:])
        illegal = np.concatenate(([False], ~np.isin(pair, ["su", "ua", "au"]))) & ~new
        letters = np.where(np.isin(initial, ["s", "u", "a"]), initial, "x")
        letters = np.where(fault == 3, np.char.upper(letters), np.where(fault > 0, MUST_GO, letters))
        rows = "".join(letters.tolist())
        cost, audit = zip(*(cheapest_repair(rows[a : b + 1]) for a, b in zip(first.tolist(), last.tolist())))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(table.column("conv_id").to_numpy()[first]), pa.array(gaps), count(fault == 1), count(fault == 2), count(fault == 3),
                count(illegal), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
            ],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def plan_repairs(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Rows go by turn, unknown turns first, ties by role and text. ``gaps``
    counts the turn numbers that are missing between the first and the last.
    Each row has at most one fault: it is ``blank``, a ``duplicate`` of an
    earlier row's role and text, or ``truncated``, that is, not ended by one of
    ``.!?``. ``illegal`` counts neighbours whose roles may not follow each
    other. A NULL role or text is empty, an empty role fits nowhere, and rows
    without a conv_id are left out.
    """
    texts = _ordered(rows)
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    fault = (
        F.when(~_matches(F.col("text"), r"[^\x20\x09-\x0D]"), 1).when(F.col("again") > 1, 2)
        .when(~_matches(F.col("text"), r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0)
    )
    known = texts.withColumn("at", F.row_number().over(place)).withColumn("again", F.row_number().over(same))
    facts = known.select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    return facts.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        _plan,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string",
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """(conv_id, role, text) of the repaired conversations, from each one's audit followed by its rows."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv, audit, at, before = None, "", 0, START

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at, before
        while audit[at : at + 1] == "I":
            at, before = at + 1, _due(before)
            yield conv, names[before], ""

    for batch in batches:
        for conv_id, planned, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if planned is not None:
                yield from inserted()
                conv, audit, at, before = conv_id, planned, 0, START
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "K":
                before = _KEPT[before, role[0]]
                yield conv, role, text
            elif edit == "R":
                before = _due(before)
                yield conv, names[before], text
    yield from inserted()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    size = 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["conv_id", "place", "role", "text"])
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    for conv_id, own in groupby(_edited(batches), key=lambda t: t[0]):
        for place, (_, role, text) in enumerate(own):
            out.append((conv_id, place, role, text))
            size += len(text)
            if len(out) >= 10_000 or size > 1 << 24:
                yield pack()
                out, size = [], 0
    if out:
        yield pack()


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations; ``plans`` is what ``plan_repairs`` returns for the same rows.

    The turns of a conversation lie in one partition, in order. One without any turns left has no rows.
    """
    none = F.lit(None)
    texts = _ordered(rows).select("conv_id", none.cast("string").alias("audit"), "turn", "role", "text")
    audits = plans.select("conv_id", "audit", none.cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    # The audit comes first: it is the only row of its conversation that has one.
    return audits.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text"
    ).select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id bigint, place bigint, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (t for b in batches for t in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
    out: list[tuple[int, str]] = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["conv_id", "repaired_sha256"])
    for conv_id, own in groupby(turns, key=lambda t: t[0]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in own:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        out.append((conv_id, digest.hexdigest()))
        if len(out) >= 10_000:
            yield pack()
            out = []
    if out:
        yield pack()


def repair_report(rows: DataFrame) -> DataFrame:
    """What ``plan_repairs`` finds, and a digest of each repaired conversation's ``role:text`` lines."""
    work_root(rows.sparkSession)
    plans = plan_repairs(rows).checkpoint()
    digests = apply_repairs(rows, plans).mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    return plans.join(digests, "conv_id", "left").select(*plans.columns, F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
