"""Write token ids to binary shards in a random order that needs no sorting by random numbers.

Texts are encoded once and packed into sequences of one length. A keyed Feistel network permutes
the numbers of all sequences: each gets its global slot from its own number alone, and numbers
that leave the range walk on until they are back in it. Ranges of slots are written as shards
whose records have a fixed stride, so a reader finds slot *n* by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.llm.staging import staged
from tidepool.session import run_dir

ROUNDS = 4
#: Ids in a sequence, sequences in a shard, and sequences handed on together.
LENGTH, SHARD_SEQUENCES, TOGETHER = 2048, 16384, 1024
#: Ids are little-endian numbers of two bytes. These two stand for no text.
ID = np.dtype("<u2")
END_OF_TEXT, PADDING = 50256, 65535
#: Sequences are stored and moved compressed. Beyond this level of zstd they hardly get smaller.
LEVEL = 6

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's words are split: contractions, then letters, digits and other characters,
#: each with a space before them, then white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for that pattern's look ahead.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@lru_cache(maxsize=2)
def vocabulary_at(path: str, words: str = WORDS) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file of ranks, kept for the worker's later tasks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=words, mergeable_ranks=ranks, special_tokens={})


def encoded(text: str, vocabulary: str) -> Iterator[np.ndarray]:
    """The text's ids, part by part; strings of special tokens are ordinary text."""
    encoding, at = vocabulary_at(vocabulary), 0
    ids = lambda encoding, part: encoding.encode_to_numpy(part, disallowed_special=()).astype(ID)
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        yield ids(encoding, text[at : run.start()])
        # A run is one word, but its last character belongs to what follows.
        at = run.end() - (run.end() < len(text))
        yield ids(vocabulary_at(vocabulary, r"(?s).+"), text[run.start() : at])
    yield ids(encoding, text[at:] if at else text)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``count`` - 1 puts the given numbers."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, np.uint64)

    def step(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = step(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= count)):
        out[outside] = step(out[outside])
    return out.astype(np.int64)


def pack(texts: Iterable[tuple[int | None, np.ndarray]], length: int) -> Iterator[tuple[list, np.ndarray]]:
    """Document ids and token ids of sequences that hold one text after the other; the last is padded."""
    documents, waiting, room = [], [], length
    for document, ids in texts:
        while len(ids):
            if not documents or documents[-1] != document:
                documents.append(document)
            waiting.append(ids[:room])
            ids, room = ids[room:], room - len(waiting[-1])
            if not room:
                yield documents, np.concatenate(waiting)
                documents, waiting, room = [], [], length
    if waiting:
        yield documents, np.concatenate([*waiting, np.full(room, PADDING, ID)])


def sequences(documents: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Packed texts: ``part``, ``number`` in it, ``doc_ids`` and the ``record`` of ids."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        end = np.array([END_OF_TEXT], ID)
        for batch in batches:
            for document, text in zip(*batch.columns):
                document = document.as_py()
                for ids in (*encoded(text.as_py() or "", vocabulary), end):
                    yield document, ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, packed = TaskContext.get().partitionId(), 0, pack(texts(batches), length)
        while some := list(islice(packed, TOGETHER)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(some), pa.int32()),
                    pa.array(range(done, done + len(some)), pa.int64()),
                    pa.array([documents for documents, _ in some], pa.list_(pa.int64())),
                    pa.array([ids.tobytes() for _, ids in some], pa.binary()),
                ],
                names=["part", "number", "doc_ids", "record"],
            )
            done += len(some)

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "part int, number long, doc_ids array<long>, record binary")


def compressed(records: DataFrame) -> DataFrame:
    """``records`` (``shard``, ``slot``, ``record``) with each record compressed by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", LEVEL)
        for batch in batches:
            small = [codec.compress(record.as_buffer(), asbytes=True) for record in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(small, pa.binary())], names=batch.schema.names)

    return records.select("shard", "slot", "record").mapInArrow(run, "shard int, slot long, record binary")


def decompressed(records: DataFrame, length: int) -> DataFrame:
    """``records`` as they were before ``compressed``; each has ``length`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            whole = [codec.decompress(record.as_buffer(), length * ID.itemsize, asbytes=True) for record in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(whole, pa.binary())], names=batch.schema.names)

    return records.mapInArrow(run, "shard int, slot long, record binary")


def with_slots(packed: DataFrame, key: int) -> DataFrame:
    """``packed`` with each sequence's global ``slot`` in place of its part and number.

    One count for each part is gathered, which are as many as the tasks that packed.
    """
    counts = dict(packed.groupBy("part").count().collect())
    starts, total = {}, 0
    for part in sorted(counts):
        starts[part], total = total, total + counts[part]
    known = packed.sparkSession.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([known.value[p] for p in batch.column(0).to_pylist()], np.int64)
            own = pa.array(slots(first + batch.column(1).to_numpy(), total, key))
            yield pa.RecordBatch.from_arrays([own, *batch.columns[2:]], names=["slot", *batch.schema.names[2:]])

    others = [f for f in packed.schema.fields if f.name not in ("part", "number")]
    rows = packed.select("part", "number", *[f.name for f in others])
    return rows.mapInArrow(run, StructType([StructField("slot", LongType()), *others]))


def write_shards(
    documents: DataFrame,
    path: str,
    key: int,
    vocabulary: str,
    length: int = LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write the texts' token ids under ``path`` and return where each sequence went.

    Each text is followed by ``END_OF_TEXT``, and the last sequence of each task is filled up with
    ``PADDING``. Shard *s* is the only file in the folder ``shard=s``. Its records have ``length``
    ids of two bytes and a line end. The result has ``slot``, ``shard``, ``byte_offset`` and the
    sequence's ``doc_ids``.

    Null and empty texts leave their end mark only. Repeated rows are written as often as they
    stand there, very long texts run over many sequences, and an empty table writes no shard.
    """
    small = {"compression": "zstd", "parquet.compression.codec.zstd.level": str(LEVEL)}
    packed = staged(sequences(documents, vocabulary, length), "sequences", small)
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    records = with_slots(packed.select("part", "number", "record"), key).withColumn("shard", shard)
    shards = -(-packed.count() // shard_sequences)
    if shards:
        # Each range of slots is one task's. The text writer puts out a string's bytes as they are.
        dealt = compressed(records).repartitionById(shards, F.col("shard"))
        ranges = decompressed(dealt, length).sortWithinPartitions("shard", "slot")
        ranges.select("shard", F.col("record").cast("string").alias("value")).write.partitionBy("shard").text(path)
    places = with_slots(packed.select("part", "number", "doc_ids"), key)
    offset = F.col("slot") % shard_sequences * (length * ID.itemsize + 1)
    return places.select("slot", shard.alias("shard"), offset.alias("byte_offset"), "doc_ids")


def order_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents in training order and return each sequence's place."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return write_shards(documents, run_dir(spark, "training-shards"), 20240501, vocabulary_path())
