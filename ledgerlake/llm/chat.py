"""Format conversations for training as marked turns that parse back to exactly what went in.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed. Each turn is rendered and parsed again by the grammar's own parser,
to which these marks are control strings wherever they stand. If the result is
not the source turn, as with a text that holds one, the content is escaped and
tried again, so the output has no control strings but its own marks. Escaping puts a backslash
between ``<`` and ``|``, and parsing takes one away, so it is reversible at any
depth. The loss mask is the list of ranges of the formatted text that a model
learns from: the assistant's texts.

Turns stream through their task in order, and a long conversation leaves it in
several parts, so none has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"
#: A conversation's part ends after the turn that reaches this many characters.
PART_CHARS = 1_000_000

_CONTROL = re.compile(f"({re.escape(START)}|{re.escape(END)})")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_out(role: str) -> str:
    """A role on one line."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; the range is that of the text as formatted. Raises on anything else."""
    parts, turns, at = _CONTROL.split(formatted), [], 0
    # Each turn is what stands before it, its start, its content and its end.
    for before, start, content, end in zip(parts[0:-1:4], parts[1::4], parts[2::4], [*parts[3::4], None]):
        role, line, text = content.partition("\n")
        if (before, start, end, line) != ("\n" if turns else "", START, END, "\n"):
            raise ValueError(f"no turn at character {at}")
        first = at + len(before) + len(START) + len(role) + 1
        turns.append((unescape(_role_in(role)), unescape(text), first, first + len(text)))
        at = first + len(text) + len(END)
    if parts[-1] != ("\n" if turns else ""):
        raise ValueError(f"no turn at character {at}")
    return turns


def render(role: str, text: str) -> str:
    """One formatted turn that parses back to this role and text."""
    name, content = role, text
    while True:
        turn = f"{START}{_role_out(name)}\n{content}{END}\n"
        try:
            back = [x[:2] for x in parse(turn)]
        except ValueError:
            back = []
        if back == [(role, text)]:
            return turn
        # Escaping once always suffices: no control string is left, and parsing undoes it.
        name, content = escape(role), escape(text)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of conversations, from turns in order."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), pa.string(), span]
    pack = lambda out: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["conv_id", "part", "formatted", "loss"])
    conv, part, size, turns, loss, out = None, 0, 0, [], [], []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and (conv_id != conv or size >= PART_CHARS):
                out.append((conv, part, "".join(turns), loss))
                part, size, turns, loss = part + 1, 0, [], []
            if conv_id != conv:
                conv, part = conv_id, 0
            turn = render(role, text)
            if role == LEARNED:
                (_, _, start, end), = parse(turn)
                loss.append({"start": size + start, "end": size + end})
            turns.append(turn)
            size += len(turn)
        if out:
            yield pack(out)
            out = []
    if turns:
        yield pack([(conv, part, "".join(turns), loss)])


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, part, formatted, loss) from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss`` holds the ranges of ``formatted``, in characters, under the loss
    mask. Turns are in order of ``turn``, NULL first, ties by role and text. A
    NULL role or text is empty; rows without a conv_id are left out. The parts
    of a conversation lie in one partition, in order.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = rows.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), "turn", text("role"), text("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _format, "conv_id bigint, part bigint, formatted string, loss array<struct<start:bigint,end:bigint>>"
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def parts() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")))

    out: list[tuple] = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
    for conv_id, own in groupby(parts(), key=lambda p: p[0]):
        turns = learned_chars = chars = 0
        everything, learned = hashlib.sha256(), hashlib.sha256()
        for _, formatted, loss in own:
            chars += len(formatted)
            for role, text, _, _ in parse(formatted):
                turns += 1
                everything.update(f"{role}\n{text}\n".encode())
            for span in loss:
                text = unescape(formatted[span["start"] : span["end"]])
                learned_chars += len(text)
                learned.update(text.encode())
        out.append((conv_id, turns, everything.hexdigest(), learned_chars, learned.hexdigest(), chars))
        if len(out) >= 10_000:
            yield pack()
            out = []
    if out:
        yield pack()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of every formatted conversation's turns and of its text under the loss mask, parsed from the output.

    Takes what ``format_conversations`` returns, as it is partitioned there.
    """
    return formatted.mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
