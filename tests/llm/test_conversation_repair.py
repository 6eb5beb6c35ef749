"""The cheapest repair of a conversation equals that of an exhaustive search."""

from __future__ import annotations

import hashlib
import heapq
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import conversation_repair as repair


def exhaustive(rows: str) -> tuple[int, str]:
    """Cheapest edits, alphabetically first, by trying all edits in order of cost and audit."""
    sound = re.compile("(s?(ua)+)?")
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and sound.fullmatch(roles):
            return cost, audit
        for role in "ua":
            if len(roles) < 2 * len(rows) + 2:
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if rows[at] != "-":
                broken = rows[at].isupper()
                heapq.heappush(heap, (cost + broken, audit + "K", at + 1, roles + rows[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + broken, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_equals_exhaustive_search(stretch):
    old, repair.STRETCH = repair.STRETCH, stretch
    try:

        @settings(max_examples=120, deadline=None)
        @given(st.text("suaxSUAX-", max_size=5))
        def check(rows):
            assert repair.cheapest_repair(rows) == exhaustive(rows)

        check()
    finally:
        repair.STRETCH = old


def test_long_conversations_are_repaired_in_stretches():
    assert repair.cheapest_repair("ua" * 5000) == (0, "K" * 10_000)
    # One missing answer in the middle shifts all that follows.
    assert repair.cheapest_repair("ua" * 2000 + "u" + "ua" * 2000) == (2, "K" * 4001 + "I" + "K" * 4000)
    assert repair.cheapest_repair("u" * 3001)[0] == 2 * 1501


def test_report_and_repaired_turns(spark):
    # Made-up chats with every kind of fault, unknown turns, roles and texts, and a column that clashes with an inner name.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(3, "user", "Hi?"), (3, "user", "Hi?"), (7, "assistant", "Well, I")],
        3: [(None, "assistant", "Yes."), (1, "user", " \t"), (2, None, "Who?"), (4, "tool", "42!")],
        4: [(0, "user", None)],
    }
    rows = [(c, t, r, x, "z") for c, turns in chats.items() for t, r, x in turns][::-1]
    df = spark.createDataFrame([*rows, (None, 0, "user", "Lost.", "z")], "conv_id bigint, turn int, role string, text string, at string")
    got = {r.conv_id: r for r in repair.repair_report(df).collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDK"),
        3: (1, 1, 0, 0, 2, *exhaustive("a-xx")),
        4: (0, 1, 0, 0, 0, 3, "D"),
    }
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].repaired_sha256 == sha("system:Be kind.\nuser:Hi?\nassistant:Hello.")
    assert got[2].repaired_sha256 == sha("user:Hi?\nassistant:Well, I")
    assert got[4].repaired_sha256 == sha("")
    turns = repair.apply_repairs(df, repair.plan_repairs(df)).where("conv_id = 3").orderBy("place").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in turns))
    assert repair.repair_report(df.limit(0)).collect() == []
