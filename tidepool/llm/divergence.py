"""How far the sources of a language differ in their words, and which words set each one apart.

Arrow's own functions count the terms of each batch. The merged counts form columnar shards, each
holding some terms of a language with the counts of all sources, from which divergences are summed.
All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

#: What separates terms: ASCII characters other than letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A language keeps the terms found in at least so many of its documents.
LEAST_DOCUMENTS = 10
#: Shares are whole parts of this number.
WHOLE = 1_000_000_000
#: Terms listed per source.
TOP_TERMS = 10
#: Counts held by one shard, whatever the number of terms and sources.
SHARD_CELLS = 100_000
#: Characters of text counted at a time.
PART_CHARS = 1 << 24

GROUP = ["lang", "source"]


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents per language, source and term; an empty term counts the documents."""
    terms = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), BETWEEN)
    # Terms are encoded to small numbers first, so that grouping compares no text.
    encoded = terms.flatten().dictionary_encode()
    groups = pa.table([part.column(c).dictionary_encode().indices for c in GROUP], names=GROUP)
    table = pa.table({"row": pc.list_parent_indices(terms), "term": encoded.indices, "n": pa.repeat(pa.scalar(1, pa.int64()), len(encoded))})
    table = table.group_by(["row", "term"], use_threads=False).aggregate([("n", "sum")])
    rows = table.column("row")
    for name in GROUP:
        table = table.append_column(name, groups.column(name).take(rows))
    table = table.group_by([*GROUP, "term"], use_threads=False).aggregate([("n_sum", "sum"), ("n_sum", "count")])
    named = {name: part.column(name).dictionary_encode().dictionary.take(table.column(name)) for name in GROUP}
    found = encoded.dictionary.take(table.column("term"))
    return pa.table({**named, "term": found, "n": table.column("n_sum_sum"), "docs": table.column("n_sum_count")})


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a bounded length of text; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_CHARS, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            # Every text starts with a separator, so that each one has the empty term.
            text = pc.binary_join_element_wise("", part.column("text"), " ")
            part = pa.RecordBatch.from_arrays([part.column("lang"), part.column("source"), text], names=["lang", "source", "text"])
            yield from count_terms(part).combine_chunks().to_batches()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs``; the empty term has every group's documents."""
    filled = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = filled.mapInArrow(partial_counts, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """A term's share of all counts in its group, each raised by 2, in parts of ``WHOLE``; 1 where there are no terms."""
    counts = f"nullif(cast({total} as decimal(20, 0)) + 2 * terms, 0)"
    return F.expr(f"coalesce(1 + {WHOLE} * cast({count} + 2 as decimal(20, 0)) div {counts}, 1)")


def pair_sums(shard: pa.Table) -> pa.Table:
    """Each pair of the shard's sources with the sum of their terms' divergences."""
    sources, terms = (shard.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
    row, column = (np.asarray(c.indices) for c in (sources, terms))
    p = shard.column("p").to_numpy()
    # The row without a term holds what the source's missing terms have.
    blank = pc.equal(shard.column("term"), "").to_numpy()
    base = np.zeros(len(sources.dictionary), np.int64)
    base[row[blank]] = p[blank]
    shares = np.repeat(base[:, None], len(terms.dictionary), axis=1)
    shares[row[~blank], column[~blank]] = p[~blank]
    shares = np.delete(shares, column[blank][:1], axis=1)
    a, b, values = [], [], []
    for first in range(len(base) - 1):
        x, y = shares[first], shares[first + 1 :]
        values.append(((x - y) ** 2 // (x + y)).sum(axis=1))
        a.append(np.full(len(y), first))
        b.append(np.arange(first + 1, len(base)))
    joined = lambda arrays: pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64))
    langs = pc.take(shard.column("lang"), pa.array(np.zeros(sum(map(len, a)), np.int64)))
    named = [sources.dictionary.take(joined(side)) for side in (a, b)]
    return pa.table([langs, *named, joined(values)], names=["lang", "a", "b", "value"])


def audit(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of a language.

    Part ``pair`` has the divergence from each other source of the language, part ``term`` the terms
    that are most over-represented against the whole language, ten at most. Ties go by the item.
    Null languages, sources and texts count as empty ones. Every row counts as a document, repeated
    ones too. Texts of any length are counted whole. No documents give no rows. Other columns are ignored.
    """
    counts = staged(term_counts(documents), "term-counts")
    groups = counts.filter("term = ''").select(*GROUP)
    by_lang = counts.filter("term <> ''").groupBy("lang", "term")
    kept = by_lang.agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= LEAST_DOCUMENTS)
    kept = staged(kept.select("lang", "term", "lang_n"), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.col("lang_n").cast("decimal(20,0)")).alias("lang_total"))
    held = staged(counts.join(kept, ["lang", "term"]).select(*GROUP, "term", "n", "lang_n"), "kept-counts")
    totals = held.groupBy(*GROUP).agg(F.sum(F.col("n").cast("decimal(20,0)")).alias("total"))
    zero = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind)).alias(c)
    groups = groups.join(totals, GROUP, "left").join(sizes, "lang", "left")
    groups = staged(groups.select(*GROUP, zero("total", "decimal(20,0)"), zero("terms", "bigint"), zero("lang_total", "decimal(20,0)")), "term-groups")

    shares = held.join(groups, GROUP)
    shares = shares.select(*GROUP, "term", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    top = shares.filter("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    widest = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = 1 + widest // SHARD_CELLS
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    blanks = groups.select(*GROUP, F.lit("").alias("term"), share("0", "total").alias("p"), every)
    placed = shares.select(*GROUP, "term", "p", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    sums = placed.union(blanks).groupBy("lang", "shard")
    sums = sums.applyInArrow(pair_sums, "lang string, a string, b string, value bigint")
    # A pair may be named in either order, as its sources come in each shard.
    sums = sums.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    sums = staged(sums, "source-pairs")
    pairs = [sums.select("lang", F.col(x).alias("source"), F.lit("pair").alias("part"), F.col(y).alias("item"), "value") for x, y in ("ab", "ba")]

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs[0].union(pairs[1])).union(ranked(top).filter(F.col("rank") <= TOP_TERMS))


def audit_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Divergences between all sources of each language."""
    return audit(spark.read.parquet(f"{tables}/documents.parquet"))
