"""Shards of near equal size by splitting documents like a k-d tree.

Starting with all documents, each node is split at the median of its bytes along its widest
metadata dimension, until the leaves reach the target. Medians come from sums over ever finer
ranges of the dimension, so no node is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

#: Each pass narrows a median's range to one of 2^12 parts; five passes cover 60 bits.
PART_BITS, RANGE_BITS = 12, 60
#: Documents of a shard are numbered in so many independent buckets.
SLOT_BUCKETS = 1024


def dimensions(documents: DataFrame) -> dict[str, Column]:
    """Each document's place along every dimension, from 0 to 2^16 - 1.

    Language, source and length; nulls come first. Names are placed by their hash.
    """
    named = lambda c: F.coalesce(F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(1 << 16)), F.lit(0))
    found = {f"by_{c}": named(c) for c in ("lang", "source") if c in documents.columns}
    length = F.least(F.log2(F.col("size").cast("double")) / 40 * (1 << 16), F.lit((1 << 16) - 1)).cast("bigint")
    return found | {"by_length": length}


def split_points(rows: DataFrame, targets: dict[int, float]) -> dict[int, int]:
    """For every node, the smallest key at which its rows' bytes pass the target.

    ``rows`` has ``node``, ``key`` and ``size``. Only one sum per range comes to the driver.
    """
    found, left = dict.fromkeys(targets, 0), dict(targets)
    for low in range(RANGE_BITS - PART_BITS, -1, -PART_BITS):
        inside = F.lit(False)
        for node, prefix in found.items():
            inside = inside | ((F.col("node") == node) & (F.shiftright("key", low + PART_BITS) == prefix))
        part = F.shiftright("key", low).alias("part")
        sums = rows.filter(inside).groupBy("node", part).agg(F.sum("size").alias("size")).collect()
        for node in found:
            parts = sorted((r.part, r.size) for r in sums if r.node == node)
            for number, size in parts:
                if left[node] <= size or number == parts[-1][0]:
                    # The last row goes to the side that it unbalances less.
                    found[node] = number - int(low == 0 and 2 * left[node] < size)
                    break
                left[node] -= size
    return found


def shards(documents: DataFrame, target_bytes: int | None = None, count: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Give the leaves' target bytes, or their count, a power of two. A document's size is that of
    its text in UTF-8 plus one; null texts have none. Rows with equal places along a dimension are
    ordered by the checksum of their text, so copies stay together in splits along it; splits
    along a dimension in which copies differ can part them. Slots number each shard's documents without gaps; repeated rows get one each.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    rows = documents.withColumn("size", size).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    axes = dimensions(rows)
    # 24 bits of the text's checksum, then 20 of the document's hash.
    tie = F.shiftleft(F.shiftright("text_crc32", 8), 20) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    rows = rows.select("doc_id", "size", "text_crc32", tie.alias("tie"), *[c.alias(n) for n, c in axes.items()])
    rows = staged(rows, "shard-metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    levels = (count - 1).bit_length() if count else max(0, (max(1, -(-total // target_bytes)) - 1).bit_length())

    node = F.lit(0)
    for _ in range(levels):
        placed = rows.withColumn("node", node)
        spreads = placed.groupBy("node").agg(F.sum("size").alias("size"), *[F.stddev_pop(n).alias(n) for n in axes]).collect()
        if not spreads:
            break
        widest = {r.node: max(axes, key=lambda n: r[n] or 0) for r in spreads}
        key = F.lit(0).cast("bigint")
        for number, name in widest.items():
            key = F.when(F.col("node") == number, F.shiftleft(F.col(name), 44) + F.col("tie")).otherwise(key)
        points = split_points(placed.withColumn("key", key), {r.node: r.size / 2 for r in spreads})
        after = node * 2
        for number, name in widest.items():
            beyond = F.shiftleft(F.col(name), 44) + F.col("tie") > points[number]
            after = F.when(node == number, F.lit(2 * number) + beyond.cast("int")).otherwise(after)
        node = after
    return numbered(rows.withColumn("shard", node.cast("int")))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: each shard's rows numbered from 0 without gaps.

    Buckets are numbered side by side and then moved behind the buckets before them.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)))
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")) - 1
    out = rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "bucket"])
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def shards_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    found = shards(spark.read.parquet(f"{tables}/documents.parquet"), count=8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
