"""Find and remove benchmark passages in training documents.

The benchmark's items go into one suffix automaton over words. Document words are streamed
through it, which gives, at every word, the longest stretch ending there that some item also
holds. Stretches of at least a window's length, and whole items shorter than that, are hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

#: Consecutive words that count as a copy.
WINDOW = 13
#: A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20
#: Benchmark words in one automaton; more items are looked for in further passes.
WORDS_AT_ONCE = 500_000

#: ASCII letters lower-cased, all other ASCII but digits turned into spaces; words are what is left.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Automaton:
    """Generalised suffix automaton of the items' words.

    States are numbers; ``steps`` maps a state and a word to the next state. ``owners`` has, for
    a state that ends a window, the items that contain it, and ``short`` the items shorter than a
    window that end in a state.
    """

    def __init__(self, items: Iterable[tuple[int, list[bytes]]], window: int = WINDOW):
        self.window, self.vocabulary = window, {}
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        items = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]) for i, words in items]
        items = [(i, words) for i, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.least = min((min(len(words), window) for _, words in items), default=window)
        self.owners: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= window:
                    state = self.shortened(state, window)
                    self.owners.setdefault(state, set()).add(item)
            if len(words) < window:
                self.short.setdefault(self.shortened(state, len(words)), []).append((len(words), item))

    def shortened(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what led to ``state``."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.links) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter words that lead to ``target`` a state of their own."""
        copy = self._new(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.steps[last].get(word)
        if target is not None:
            exact = self.lengths[target] == self.lengths[last] + 1
            return target if exact else self._split(last, word, target)
        new, state = self._new(self.lengths[last] + 1, {}, 0), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            target = self.steps[state][word]
            exact = self.lengths[target] == self.lengths[state] + 1
            self.links[new] = target if exact else self._split(state, word, target)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, list[int]]]:
        """End, length and items of every hit among known words."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.links[state]
                matched = self.lengths[state]
            if word in self.steps[state]:
                state, matched = self.steps[state][word], matched + 1
            if matched >= self.window:
                yield end, self.window, self.owners[self.shortened(state, self.window)]
            at = state if self.short else 0
            while at:
                for length, item in self.short.get(at, ()):
                    if length <= matched:
                        yield end, length, (item,)
                at = self.links[at]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of a document's words are hit, and the items with hits.

        Only runs of benchmark words as long as the shortest hit are streamed.
        """
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        codes = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        for start, stop in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.least]:
            for end, length, found in self.matches(codes[start:stop].tolist()):
                hit[start + end - length] += 1
                hit[start + end] -= 1
                items.update(found)
        return np.cumsum(hit[:-1]) > 0, items


def benchmark_blocks(benchmark: DataFrame, words_at_once: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items in runs of bounded size, fetched one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of(row.text)
        block.append((row.item_id, words))
        size += len(words)
        if size >= words_at_once:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_at_once: int = WORDS_AT_ONCE
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` (word positions, end excluded) and ``hit_items``.

    Null texts have no words, items without words match nothing, and an empty benchmark leaves
    every document clean. Repeated items are all reported; items without an id mark words as hit
    but are not listed. Columns of ``documents`` with one of the three names are replaced. Texts of
    any length are read whole.

    Where the benchmark exceeds ``words_at_once``, the documents are written between its blocks,
    so that a task never holds more than one block's automaton.
    """
    added = {"n_words": "bigint", "hit_spans": "array<array<int>>", "hit_items": "array<bigint>"}
    names = [c for c in documents.columns if c not in added]
    found = documents.select(*[F.col(f"`{c}`") for c in names], *[F.lit(None).cast(t).alias(c) for c, t in added.items()])
    context = documents.sparkSession.sparkContext
    for number, block in enumerate(benchmark_blocks(benchmark, words_at_once) if benchmark.take(1) else [[]]):
        if number:
            found = staged(found, "benchmark-hits")
        automaton = context.broadcast(Automaton(block, window))

        def run(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = [], [], []
                before = zip(batch.column(len(names) + 1).to_pylist(), batch.column(len(names) + 2).to_pylist())
                for text, (old_spans, old_items) in zip(batch.column(names.index("text")), before):
                    words = words_of(text.as_py())
                    hit, new_items = automaton.value.search(words)
                    for start, stop in old_spans or ():
                        hit[start:stop] = True
                    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
                    counts.append(len(words))
                    spans.append(edges.reshape(-1, 2).tolist())
                    items.append(sorted(new_items.union(old_items or ()) - {None}))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[: len(names)],
                        pa.array(counts, pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                        pa.array(items, pa.list_(pa.int64())),
                    ],
                    names=[*names, *added],
                )

        found = found.mapInArrow(run, found.schema)
    return found


def n_hit() -> F.Column:
    """Words inside the spans that ``find_hits`` adds."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s[1] - s[0])


def contaminated(share: int = HIT_SHARE) -> F.Column:
    """Whether hits cover at least one word in ``share``."""
    return (n_hit() > 0) & (n_hit() * share >= F.col("n_words"))


def without_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    plain = np.frombuffer(b" " + data.translate(TO_WORDS) + b" ", np.uint8) != 32
    edges = np.flatnonzero(np.diff(plain)).reshape(-1, 2)
    kept, at = [], 0
    for start, stop in spans:
        kept.append(data[at : edges[start][0]])
        at = edges[stop - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, longest: int | None = None, share: int = HIT_SHARE
) -> DataFrame:
    """``documents`` with benchmark passages cut out of their texts.

    Cuts all spans of documents that hits cover beyond ``share``, and elsewhere, if ``longest``
    is given, spans of more words than that.
    """
    found = find_hits(documents, benchmark)
    over = F.filter("hit_spans", lambda s: s[1] - s[0] > F.lit(longest)) if longest else F.array().cast("array<array<int>>")
    spans = F.when(contaminated(share), F.col("hit_spans")).otherwise(over)
    cut = F.when(F.size(spans) > 0, F.udf(without_spans, "string")("text", spans)).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(*[F.col(f"`{c}`") for c in documents.columns])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    clean = find_hits(documents, benchmark).filter(~contaminated())
    return clean.select(*[F.col(f"`{c}`") for c in documents.columns])


def report_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, the words hit by benchmark passages, and the items found."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_hits(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    items = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
