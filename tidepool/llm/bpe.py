"""Byte-pair encoding that proposes tokens first and merges exactly only where it must.

A word's tokens are proposed by greedy longest match. A proposal is the exact encoding when
every token encodes to itself and every two neighbours stay apart when encoded together, so all
neighbouring pairs of a batch are checked at once against the pairs known so far. Words with a
failing pair are merged exactly, in rank order.

The vocabulary file is one of the ``tokenizers`` library whose words end in ``</w>``, with
lower-cased text and white space dropped. Results equal that library's ``encode`` (without
added special tokens) and ``decode`` (keeping special tokens).
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose encodings a worker remembers before it starts afresh, and the longest of them;
#: these bound its memory.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64
#: Characters of text whose new words are encoded together.
TOGETHER = 1_000_000
#: Stands beside a word's last token in a pair.
ALONE = (1 << 20) - 1


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Encodes words with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (*ids.items(), *self.special.items())}
        characters = byte_characters()
        as_byte = {c: b for b, c in enumerate(characters)}
        spelled = lambda t: bytes(as_byte[c] for c in t.removesuffix(WORD_END))
        #: Every token's bytes and whether it ends a word; tokens inside words and at their ends.
        self.spelling = {i: (spelled(t), t.endswith(WORD_END)) for t, i in ids.items()}
        self.inside = {text: i for i, (text, ends) in self.spelling.items() if not ends}
        self.ending = {text: i for i, (text, ends) in self.spelling.items() if ends}
        self.longest = max(map(len, (*self.inside, *self.ending)))
        self.byte_ids = np.array([[ids[c], ids[c + WORD_END]] for c in characters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        codes = np.array([(ids[left] << 20) | ids[right] for left, right in merges])
        joined = np.array([ids[left + right] for left, right in merges])
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks, self.pair_ids = codes[order], order, joined[order]
        self.ranks = {pair: (rank, i) for rank, (pair, i) in enumerate(zip(codes.tolist(), joined.tolist()))}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.apart: dict[int, bool] = {}
        self.known: dict[str, list[int]] = {}

    def split(self, text: str) -> list[str]:
        """The text's special tokens and lower-cased words, in order."""
        found = []
        for part in self.specials.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append(part)
            else:
                # Letters are lowered one at a time, so a capital sigma has one lower form.
                found += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def propose(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        inside, ending, end, at, found = self.inside, self.ending, len(word), 0, []
        while at < end:
            if end - at <= self.longest and (token := ending.get(word[at:])) is not None:
                found.append(token)
                break
            stop = min(end - 1, at + self.longest)
            while (token := inside.get(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def merge(self, words: list[bytes], ends: list[bool]) -> list[list[int]]:
        """Exact encodings: in every word, join the pair of lowest rank, leftmost first, again and again.

        ``ends`` tells which of the words carry a word end. All words take each step together;
        very long ones go alone.
        """
        found: list = [self.merge_long(w, e) if len(w) > 100 else None for w, e in zip(words, ends)]
        at = np.array([i for i, f in enumerate(found) if f is None], np.int64)
        if not len(at):
            return found
        lengths = np.array([len(words[i]) for i in at])
        text = np.frombuffer(b"".join([words[i] for i in at]), np.uint8)
        last = np.zeros(len(text), np.int64)
        last[np.cumsum(lengths) - 1] = np.array(ends)[at]
        tokens, none = self.byte_ids[text, last], len(self.pair_codes)
        owner = np.repeat(np.arange(len(at)), lengths)

        def look(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and joined token of each token and its right neighbour in the same word."""
            right = np.minimum(left + 1, len(tokens) - 1)
            codes = (tokens[left] << 20) | tokens[right]
            place = np.minimum(np.searchsorted(self.pair_codes, codes), none - 1)
            fits = (self.pair_codes[place] == codes) & (owner[left] == owner[right]) & (left != right)
            return np.where(fits, self.pair_ranks[place], none), self.pair_ids[place]

        ranks, joined = look(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks, starts)
            done = least == none
            if done.any():
                stops = np.append(starts[1:], len(tokens))
                for k in np.flatnonzero(done).tolist():
                    found[at[owner[starts[k]]]] = tokens[starts[k] : stops[k]].tolist()
                kept = np.repeat(~done, stops - starts)
                tokens, owner, ranks, joined = tokens[kept], owner[kept], ranks[kept], joined[kept]
                continue
            hits = np.flatnonzero(ranks == np.repeat(least, np.diff(np.append(starts, len(tokens)))))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            tokens[hits] = joined[hits]
            kept = np.ones(len(tokens), bool)
            kept[hits + 1] = False
            tokens, owner, ranks, joined = tokens[kept], owner[kept], ranks[kept], joined[kept]
            hits -= np.arange(len(hits))
            changed = np.unique(np.concatenate([hits, np.maximum(hits - 1, 0)]))
            ranks[changed], joined[changed] = look(changed)
        return found

    def merge_long(self, word: bytes, ends: bool) -> list[int]:
        """``merge`` for one word of any length, with the waiting pairs in a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8), 0].tolist()
        parts[-1] = int(self.byte_ids[word[-1], int(ends)])
        count, ranks = len(parts), self.ranks
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        pairs = [(left << 20) | right for left, right in zip(parts, parts[1:])]
        waiting = [(ranks[p][0], at, p) for at, p in enumerate(pairs) if p in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, at, pair = heapq.heappop(waiting)
            following = after[at]
            if following >= count or parts[at] < 0 or (parts[at] << 20) | parts[following] != pair:
                continue
            parts[at], parts[following] = ranks[pair][1], -1
            after[at] = after[following]
            if after[at] < count:
                before[after[at]] = at
            for start in (before[at], at):
                if start >= 0 and after[start] < count:
                    pair = (parts[start] << 20) | parts[after[start]]
                    if pair in ranks:
                        heapq.heappush(waiting, (ranks[pair][0], start, pair))
        return [p for p in parts if p >= 0]

    def stay_apart(self, pairs: list[int]) -> list[bool]:
        """Whether two neighbouring tokens, or one alone, are what their text encodes to."""
        tokens = [[p >> 20] if p & ALONE == ALONE else [p >> 20, p & ALONE] for p in pairs]
        texts = [b"".join([self.spelling[t][0] for t in pair]) for pair in tokens]
        return [a == b for a, b in zip(self.merge(texts, [self.spelling[p[-1]][1] for p in tokens]), tokens)]

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Exact encodings of distinct words, all their neighbouring pairs checked together."""
        if not words:
            return {}
        texts = [w.encode() for w in words]
        found = [self.propose(t) for t in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, lengths.sum())
        ends = np.cumsum(lengths)
        beside = np.append(flat[1:], 0)
        beside[ends - 1] = ALONE
        pairs, where = np.unique((flat << 20) | beside, return_inverse=True)
        pairs = pairs.tolist()
        if len(self.apart) > REMEMBERED_WORDS:
            self.apart.clear()
        new = [p for p in pairs if p not in self.apart]
        self.apart.update(zip(new, self.stay_apart(new)))
        right = np.fromiter(map(self.apart.__getitem__, pairs), bool, len(pairs))[where]
        failing = np.flatnonzero(np.logical_or.reduceat(~right, ends - lengths)).tolist()
        for i, exact in zip(failing, self.merge([texts[i] for i in failing], [True] * len(failing))):
            found[i] = exact
        return dict(zip(words, found))

    def learn(self, words: set[str], form: Callable[[list[int]], Any]) -> dict[str, Any]:
        """What ``form`` makes of the ids of each word or special token."""
        found = self.encode_words([w for w in words if w not in self.special])
        found |= {w: [self.special[w]] for w in words if w in self.special}
        return {w: form(ids) for w, ids in found.items()}


@lru_cache(maxsize=1)
def vocabulary_at(path: str) -> Vocabulary:
    """The vocabulary, kept for the worker's later tasks."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def remembered(path: str, use: str) -> dict[str, Any]:
    """Forms of known words, kept for the worker's later tasks."""
    return {}


def encoded(path: str, use: str, form: Callable[[list[int]], Any], column: pa.Array) -> Iterator[list]:
    """For each text of the column, the forms of its words' ids. Null texts have no words."""
    vocabulary, known = vocabulary_at(path), remembered(path, use)
    for texts in together(column):
        rows = [vocabulary.split(t) for t in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = vocabulary.learn({w for row in rows for w in row if w not in known}, form)
        known.update(new)
        for row in rows:
            yield list(map(known.__getitem__, row))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]


def together(column: pa.Array) -> Iterator[list[str]]:
    """The column's texts in runs of about ``TOGETHER`` characters, null ones as empty."""
    run, size = [], 0
    for value in column:
        run.append(value.as_py() or "")
        size += len(run[-1])
        if size >= TOGETHER:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its text column in an added array column.

    A null text counts as empty and gets no ids. A column already named like ``ids`` is
    replaced; all others are kept.
    """
    kept = [c for c in df.columns if c != ids]
    out = df.select(*[F.col(f"`{c}`") for c in kept])
    schema = out.withColumn(ids, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = encoded(vocabulary, "ids", tuple, batch.column(kept.index(text)))
            lists = pa.array([np.fromiter(chain.from_iterable(r), np.int32) for r in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*kept, ids])

    return out.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of its token ids, as tokens joined by spaces, in an added column.

    The vocabulary file names no decoder, so word ends stay visible. Null ids give an empty text.
    """
    kept = [c for c in df.columns if c != text]
    out = df.select(*[F.col(f"`{c}`") for c in kept])
    schema = out.withColumn(text, F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary_at(vocabulary).tokens
        for batch in batches:
            rows = batch.column(kept.index(ids)).to_pylist()
            texts = pa.array([" ".join(map(tokens.__getitem__, r or ())) for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*kept, text])

    return out.mapInArrow(run, schema)


def digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    Encodes and decodes in one pass that keeps each word's ids and tokens in printed form, so
    that no id array leaves the task. Null texts count as empty.
    """
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary_at(vocabulary).tokens
        form = lambda ids: (" ".join(map(str, ids)), " ".join(map(tokens.__getitem__, ids)))
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            found = []
            for row in encoded(vocabulary, "printed", form, batch.column(1)):
                ids, texts = map(" ".join, zip(*row)) if row else ("", "")
                found.append((ids.count(" ") + bool(ids), sha(ids), sha(texts)))
            columns = zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*found) if found else ((), (), ()))
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0)} | {n: pa.array(v, k) for (n, v), k in zip(columns, kinds)}
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def digests_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document's whole text."""
    return digests(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_path())
