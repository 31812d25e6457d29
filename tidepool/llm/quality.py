"""Score the quality of documents by their nearest labelled neighbours.

A text's terms are its words, weighted by how few documents hold them, and besides them pairs of
neighbouring character classes and repeated words. A truncated singular value decomposition of
labelled texts turns term weights into short latent vectors.
Every document is compared with all labelled vectors, block by block, and takes the mean label
of its nearest ones, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows to learn from, at most; this bounds what is broadcast.
LABELLED_ROWS = 6000
#: Latent dimensions, neighbours that vote, and documents compared at once.
DIMENSIONS, NEIGHBOURS, BLOCK = 32, 15, 512

#: Class of each byte: letters by case, digits, spaces, line ends, and each other ASCII character
#: by its code. Bytes beyond ASCII count as lower-case letters.
CLASSES = np.array(
    [
        1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if b == 10 else 4 if chr(b).isspace()
        else 0 if chr(b).isalpha() else 5 + b % 27
        for b in range(128)
    ]
    + [0] * 128,
    np.int16,
)
N_CLASSES = 32
#: Pairs of classes, then words equal to the word before, and words seen before in the text.
N_FORMS = N_CLASSES**2 + 2
#: Words are hashed to this many terms. Together they weigh half as much as the terms of form.
N_WORDS, WORD_SHARE = 1024, 0.5
#: What each byte adds to its word's hash: ASCII letters in lower case, nothing for what parts words.
LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) * chr(b).isalpha() for b in range(256)], np.uint64)
#: Factors for a byte's place in its word, repeated after 64 places.
PLACES = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, 65, dtype=np.uint64)
#: Bytes of a text whose words are hashed at once.
PIECE = 1 << 20


def pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces of bounded length, cut at spaces where there are any."""
    start = 0
    while start < len(data):
        stop = start + PIECE
        if stop < len(data) and (space := data.rfind(b" ", start + 1, stop)) > 0:
            stop = space
        yield data[start:stop]
        start = stop


def word_counts(texts: list[str | None]) -> np.ndarray:
    """How often words of each hash stand in each text."""
    out = np.zeros((len(texts), N_WORDS), np.float32)
    for row, text in zip(out, texts):
        for piece in pieces((text or "").encode()):
            letters = LETTERS[np.frombuffer(piece, np.uint8)]
            inside = letters > 0
            starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
            if len(starts):
                letters, first = letters[starts[0] :], starts - starts[0]
                place = np.arange(len(letters)) - np.repeat(first, np.diff(np.append(first, len(letters))))
                sums = np.add.reduceat(letters * PLACES[place % 64], first)
                mixed = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                row += np.bincount((mixed >> np.uint64(40)).astype(np.int64) % N_WORDS, minlength=N_WORDS)
    return out


def word_weights(texts: list[str | None], rarity: np.ndarray) -> np.ndarray:
    """Square roots of the words' shares in each text times their rarity, as vectors of one length."""
    counts = word_counts(texts)
    weights = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * rarity
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def word_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hash of words, counted over all documents.

    Each task sends one count per hash, so what is gathered doesn't grow with the documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(N_WORDS + 1, np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                texts = whole.column(0).slice(start, BLOCK).to_pylist()
                holders += np.append((word_counts(texts) > 0).sum(axis=0), len(texts))
        yield pa.RecordBatch.from_pydict({"word": np.arange(N_WORDS + 1), "holders": holders})

    counts = documents.select("text").mapInArrow(run, "word long, holders long").groupBy("word").agg(F.sum("holders")).collect()
    holders = np.zeros(N_WORDS + 1)
    for word, count in counts:
        holders[word] = count
    return np.log((1 + holders[-1]) / (1 + holders[:-1])).astype(np.float32)


def form_weights(texts: list[str | None]) -> np.ndarray:
    """Square roots of the shares of each text's terms of form; an empty text has none."""
    out = np.zeros((len(texts), N_FORMS), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode()
        if not data:
            continue
        classes = CLASSES[np.frombuffer(data, np.uint8)]
        pairs = np.bincount(classes[:-1] * N_CLASSES + classes[1:], minlength=N_CLASSES**2)
        words = data.split()
        row[:-2] = pairs / len(data)
        row[-2] = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
        row[-1] = 1 - len(set(words)) / max(1, len(words))
    return np.sqrt(out)


def term_weights(texts: list[str | None], rarity: np.ndarray) -> np.ndarray:
    """Weights of all terms of each text."""
    return np.hstack([form_weights(texts), np.float32(WORD_SHARE) * word_weights(texts, rarity)])


@dataclass
class Neighbours:
    """Labelled latent vectors and the projection that made them."""

    rarity: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, texts: list[str | None]) -> np.ndarray:
        latent = (term_weights(texts, self.rarity) - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighted by similarity.

        Vectors as near as the last of them vote too.
        """
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        near = self.project(texts) @ self.vectors.T
        last = max(0, near.shape[1] - NEIGHBOURS)
        least = np.partition(near, last, axis=1)[:, last, None] - 1e-5
        weights = np.where(near >= least, np.maximum(near, 1e-6), 0)
        return np.clip(weights @ self.labels / weights.sum(axis=1), 0, 1)


def learn(texts: list[str | None], labels: list[int], rarity: np.ndarray) -> Neighbours:
    """Fit on labelled texts; with none, every score is one half."""
    if not texts:
        empty = np.zeros((0, 0), np.float32)
        return Neighbours(rarity, np.zeros(0, np.float32), empty, empty, np.zeros(0), 0.5)
    weights = term_weights(texts, rarity)
    mean = weights.mean(axis=0)
    values, axes = np.linalg.eigh((weights - mean).T @ (weights - mean))
    found = Neighbours(rarity, mean, axes[:, -DIMENSIONS:].astype(np.float32), weights, np.array(labels, float), 0.5)
    found.vectors = found.project(texts)
    return found


def learn_from(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Neighbours:
    """Fit on labelled documents that are not held out, at most ``rows``, chosen by a hash of their id.

    Rows without an id or a label are no examples; repeated labels of a document count once.
    """
    chosen = (
        labels.filter(F.col("quality").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = found.orderBy("doc_id", "text").limit(2 * rows).collect()
    return learn([r.text for r in found], [r.quality for r in found], word_rarity(documents))


def held_out() -> F.Column:
    """Whether a document is kept for measuring, never for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def score(documents: DataFrame, neighbours: Neighbours, name: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1 in an added column; higher means label 1 is likelier.

    Null and empty texts are scored like any other, by their lack of terms. Repeated rows stay and
    get one score. An empty table stays empty. Very long texts are taken whole, piece by piece.
    """
    names = [c for c in documents.columns if c != name]
    kept = documents.select(*[F.col(f"`{c}`") for c in names])
    model = documents.sparkSession.sparkContext.broadcast(neighbours)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                scores = model.value.scores(batch.column(names.index("text")).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, name])

    return kept.mapInArrow(run, kept.withColumn(name, F.lit(0.0)).schema)


def scores_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, with whether it was held out from learning."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    neighbours = learn_from(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score(documents, neighbours).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
