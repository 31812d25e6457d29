"""Turn conversations into training examples, one for each assistant turn.

An example is everything up to one assistant turn, and only that reply is trained on. Turns after
the last reply make up a last example without a trained part, so that no turn is lost.

A turn is written as ``<|role|>``, a line end, its text, ``</s>`` and a line end. Control strings
inside roles and texts get a backslash after their first character, which reading removes.

Examples repeat what comes before them, so their length grows with the square of a
conversation's. They are made one at a time, after the only shuffle, which moves each turn once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

TRAINED_ROLE = "assistant"
#: First characters of control strings, and what follows them; backslashes may stand between.
CONTROLS = {"<": r"(?:\||/?s>)", r"\[": r"/?INST\]", r"\|": ">"}
UNESCAPED = "|".join(rf"{first}(?=\\*{rest})" for first, rest in CONTROLS.items())
ESCAPED = re.compile("|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in CONTROLS.items()))
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
#: Characters of examples that are handed on together.
TOGETHER = 1 << 23


class Example(NamedTuple):
    """A conversation up to one reply, which stands from ``loss_start`` to ``loss_end``."""

    conv_id: Any
    example: int
    text: str
    loss_start: int | None
    loss_end: int | None


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


def read_turns(text: str, start: int = 0) -> Iterator[tuple[str, str]]:
    """Roles and texts of the turns written from ``start`` on."""
    for turn in TURN.finditer(text, start):
        role, said = turn.groups()
        yield unescape(role), unescape(said)


def written_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``written``, ``loss_start`` and ``loss_end`` of all turns, by conversation and in order.

    Turns are ordered by ``turn``, then by role and text; repeated rows stay. Null roles and texts
    count as empty. The marks, in characters of ``written``, are null but for replies.
    """
    escape = lambda c: F.regexp_replace(c, f"({UNESCAPED})", r"$1\\")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = rows.select(
        "conv_id",
        (F.col("role") == TRAINED_ROLE).alias("trained"),
        F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    return rows.select(
        "conv_id",
        F.concat("head", "body", F.lit("</s>\n")).alias("written"),
        F.when(F.col("trained"), F.length("head")).alias("loss_start"),
        F.when(F.col("trained"), F.length("head") + F.length("body")).alias("loss_end"),
    )


def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
    """The examples of written turns that come by conversation and in order."""
    current, number, text, open_turns = None, 0, "", False
    for batch in batches:
        for conversation, written, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conversation,):
                if open_turns:
                    yield Example(*current, number + 1, text, None, None)
                current, number, text = (conversation,), 0, ""
            before, text = len(text), text + written
            open_turns = end is None
            if not open_turns:
                number += 1
                yield Example(conversation, number, text, before + start, before + end)
    if open_turns:
        yield Example(*current, number + 1, text, None, None)


def expand(conversations: DataFrame) -> DataFrame:
    """All examples: ``conv_id``, ``example`` (from 1), ``text``, ``loss_start`` and ``loss_end``.

    Odd rows are treated as in ``written_turns``. An empty table has no examples.
    """
    kind = dict(conversations.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for example in examples(batches):
            found.append(example._asdict())
            size += len(example.text)
            if size >= TOGETHER:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    turns = written_turns(conversations)
    out = f"conv_id {kind}, example int, text string, loss_start int, loss_end int"
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], out).schema)
    return turns.mapInArrow(run, out)


def digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: what reading its examples back gives, summed up.

    ``n_turns`` and ``turns_sha256`` cover every turn once, ``loss_chars`` and ``loss_sha256`` the
    trained parts of all examples, and ``formatted_chars`` the length of all examples, of which
    there are ``n_examples``. Examples are read as they are made and never held together.
    """
    kind = dict(conversations.dtypes)["conv_id"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples"]

    def summed(read: Iterable[Example]) -> list:
        """One conversation's row. Each example is read from where the one before it ended."""
        turns, loss, n_turns, loss_chars, chars, done = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
        for found in read:
            for role, text in read_turns(found.text, done):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
            if found.loss_end is not None:
                reply = unescape(found.text[found.loss_start : found.loss_end])
                loss_chars += len(reply)
                loss.update(reply.encode())
            done = len(found.text)
            chars += done
        return [found.conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, found.example]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (summed(own) for _, own in groupby(examples(batches), key=lambda e: (e.conv_id,)))
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*some)))))

    return written_turns(conversations).mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long",
    )
