"""Near-duplicate documents by minhashes, confirmed on their full sets of shingles.

Two small collections of minhash groups are computed for each document. A table key joins one
group of the first collection with one of the second, so 2 x 10 groups give 100 tables. In every
bucket of a table, all documents are compared with its first one. Where that leaves documents
unlinked, they are compared with those of the bucket's others that share rare enough shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import staged

#: Minhash groups in each of the two collections.
COLLECTION = 10
#: Least share of pairs at the threshold that must meet in a bucket.
RECALL = 0.998
#: Odd multipliers that mix the hashes of neighbouring words.
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def group_size(percent: int) -> int:
    """Minhashes in a group: as many as the recall allows at this similarity."""
    recall = lambda size: (1 - (1 - (percent / 100) ** size) ** COLLECTION) ** 2
    return max([1, *(size for size in range(1, 9) if recall(size) >= RECALL)])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of so many words; fewer words make one run.

    Words are what white space separates, ASCII letters lower-cased.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = max(len(hashes) - words + 1, min(1, len(hashes)))
    out = np.zeros(count, np.uint64)
    for at in range(min(words, len(hashes))):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(MIX[0]) + hashes[at : at + count] * np.uint64(MIX[1])
    return np.unique(out ^ (out >> np.uint64(32)))


def signatures(documents: DataFrame, words: int, size: int) -> DataFrame:
    """Set size, a digest of the set, and the minhash groups of both collections, per document."""
    factors = np.random.default_rng(7).integers(1, 2**63, 2 * COLLECTION * size, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, groups = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if not len(found):
                    groups.append(None)
                    continue
                least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(found), 4096):  # so that long texts need no more memory
                    part = found[start : start + 4096, None] * factors
                    np.minimum(least, part.min(axis=0), out=least)
                least ^= least >> np.uint64(31)
                odd = factors[:size] | np.uint64(1)
                groups.append((least.reshape(-1, size) * odd).sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(groups, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "groups"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, groups array<bigint>"
    )


def confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``similar``: whether the full sets are similar enough."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(texts, "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(64)(lambda text: shingles(text, words))
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = known(left.as_py()), known(right.as_py())
                common = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * common >= percent * (len(left) + len(right) - common))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(similar, pa.bool_())], names=["a", "b", "similar"])

    return both.mapInArrow(run, "a bigint, b bigint, similar boolean")


def sharing_rare_shingles(members: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` in different groups that can still be similar enough; at least one is ``apart``.

    With every set ordered from its rarest shingle to its commonest, the first shingle that two
    sets share bounds their intersection by what follows it. No similar pair is left out. Near
    copies differ in rare shingles, so few others remain, however many documents resemble each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text.as_py(), words).view(np.int64) for text in batch.column(3)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets], names=["doc_id", "group", "apart", "shingles"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    held = members.join(texts, "doc_id").select("doc_id", "group", "apart", "text")
    held = held.mapInArrow(run, "doc_id bigint, group bigint, apart boolean, shingles array<bigint>")
    held = held.select("doc_id", "group", "apart", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = staged(held, "shingles")
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = held.join(shared, "shingle").groupBy("doc_id", "group", "apart", "n")
    ordered = ordered.agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("shared"))
    # Shingles that no other document has come first; ``rest`` counts a shingle and those after it.
    ordered = ordered.select("doc_id", "group", "apart", "n", F.size("shared").alias("m"), F.posexplode("shared").alias("at", "item"))
    ordered = ordered.select("doc_id", "group", "apart", "n", (F.col("m") - F.col("at")).alias("rest"), "item.shingle")
    ordered = staged(ordered.filter(f"100 * rest >= {percent} * n"), "rare-shingles")

    other = ordered.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "group", "n", "rest")])
    pairs = ordered.filter("apart").join(other, "shingle").filter("group <> other_group")
    pairs = pairs.filter(f"(100 + {percent}) * least(rest, other_rest) >= {percent} * (n + other_n)")
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept`` (the component's smallest id).

    Documents are linked when their sets' intersection is at least ``percent`` of the union.
    Null, empty and blank texts are linked with nothing. Equal sets are linked by their digests
    and only one of them is compared with others. Rows without an id stand alone and are kept.
    """
    found = staged(signatures(documents, words, group_size(percent)), "signatures")
    alike = found.filter("digest is not null").groupBy("digest")
    first = alike.agg(F.min("doc_id").alias("first"), F.min_by("groups", "doc_id").alias("groups"), F.first("n_shingles").alias("n"))
    distinct = staged(first.filter("first is not null"), "distinct-sets")

    halves = F.slice("groups", 1, COLLECTION), F.slice("groups", COLLECTION + 1, COLLECTION)
    keys = F.flatten(
        F.transform(halves[0], lambda x, i: F.transform(halves[1], lambda y, j: F.xxhash64(x, y, i * COLLECTION + j)))
    )
    keyed = distinct.select(F.explode(keys).alias("key"), F.col("first").alias("b"), "n")
    leaders = keyed.groupBy("key").agg(F.min_by(F.struct("b", "n"), "b").alias("leader"), F.count("*").alias("members"))
    leaders = leaders.filter("members > 1").select("key", F.col("leader.b").alias("a"), F.col("leader.n").alias("n_a"))
    buckets = staged(keyed.join(leaders, "key").filter("a <> b"), "buckets")

    sizes_fit = f"100 * least(n, n_a) >= {percent} * greatest(n, n_a)"
    pairs = buckets.filter(sizes_fit).select("a", "b").distinct()
    compared = staged(confirmed(pairs, documents, words, percent), "compared")
    links = compared.filter("similar").select("a", "b")
    groups = staged(connected_components(links), "components")

    # What a bucket's first document doesn't reach may be linked with the bucket's other documents.
    group_of = lambda side: groups.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}"))
    grouped = buckets.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    grouped = grouped.select("key", "b", F.coalesce("group_a", "a").alias("group_a"), F.coalesce("group_b", "b").alias("group"))
    open_keys = grouped.filter("group_a <> group").select("key").distinct()
    members = grouped.join(open_keys, "key", "left_semi").groupBy("b")
    members = members.agg(F.min("group").alias("group"), F.max(F.expr("group_a <> group")).alias("apart"))
    members = staged(members.withColumnRenamed("b", "doc_id"), "open-buckets")
    if members.take(1):
        more = sharing_rare_shingles(members, documents, words, percent).join(compared, ["a", "b"], "left_anti")
        further = staged(confirmed(more, documents, words, percent).filter("similar").select("a", "b"), "further-links")
        if further.take(1):
            groups = connected_components(links.union(further))

    members = distinct.select("digest", "first").join(groups, F.col("first") == F.col("id"), "left")
    members = members.select("digest", F.coalesce("component", "first").alias("component_id"))
    out = found.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those linked to one of a smaller id."""
    dropped = near_duplicates(documents, words, percent).filter("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def components_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents, words=3, percent=85)
