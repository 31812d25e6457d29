"""Remove lines that repeat across or within documents, near copies included.

Equal lines fall together by their hashes. Other lines are similar if few of their words were edited.
Such lines share at least one of their rarest runs of words, in nearly the same place, so only lines
that do are compared, by the edit distance over words. Each linked group keeps its first occurrence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import staged

#: Shorter lines, in characters, are left alone: they repeat in any language without being copies.
LEAST_CHARS = 12
#: Least edit similarity over units, in percent. No pair of lines that reaches it is left apart.
SIMILAR = 90
#: Lines with more characters a word than the second number are counted in pairs of characters. Lines with more
#: than the first may be similar to one of those: a tenth of its pairs edited adds a space for every 20 at most.
MANY, LONG = 9, 20
#: Shorter lines, in units, are similar only if they are equal.
LEAST_UNITS = SIMILAR // (100 - SIMILAR)
#: Runs of so many neighbouring units are what similar lines are found by.
RUN = 3
#: One of so many lines tells how common the runs are. That decides how many lines are compared, not what is found.
SAMPLED = 16
#: Counters of runs; runs that share one count as equally common.
COUNTERS = 1 << 20
#: Bits of a run's hash in its key, and of its place in the line.
HASH_BITS, PLACE_BITS = 37, 20
#: Every line is first compared with so many lines of like length that share a run with it.
NEAREST = 8


def place(doc_id: Column, line_no: Column) -> Column:
    return (doc_id.cast("decimal(20,0)") * (1 << 31) + line_no).cast("decimal(31,0)")


def long_lines(documents: DataFrame) -> DataFrame:
    """``place`` and text of every long enough line. Places are ordered by ``doc_id``, then by line number.

    The text is lower-cased and without anything but letters, digits and single spaces.
    """
    text = F.lower("text")
    for space in "\t\r\u00a0":
        text = F.replace(text, F.lit(space), F.lit(" "))
    text = F.regexp_replace(text, r"[^a-z \n\p{L}\p{N}]+| (?= )", "")
    lines = documents.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.select(place(F.col("doc_id"), F.col("line_no")).alias("place"), F.trim("line").alias("line"))
    return lines.filter(F.length("line") >= LEAST_CHARS)


def identity() -> list[Column]:
    """Two hashes, as one would take a few different lines among billions for equal."""
    return [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]


def spelled(units: Column) -> Column:
    """One UTF-16 character for each unit, so that the edit distance counts units."""
    character = lambda unit: F.hex(F.pmod(F.xxhash64(unit), F.lit(20000)) + 0x4E00)
    return F.unhex(F.array_join(F.transform(units, character), ""))


def spellings(line: Column) -> list[Column]:
    """The line spelled by its words and by its pairs of neighbouring characters; null where it is not compared so."""
    n_words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    chars = F.split(line, "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.length(line)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    by_words = F.when(F.length(line) <= LONG * n_words, spelled(F.split(line, " ")))
    return [by_words.alias("words"), F.when(F.length(line) > MANY * n_words, spelled(pairs)).alias("pairs")]


def different_lines(documents: DataFrame) -> DataFrame:
    """Every different line once: ``id``, both hashes, its ``earliest`` place, how often it occurs, and its spellings."""
    lines = long_lines(documents).select("place", *identity(), *spellings(F.col("line")))
    once = lines.groupBy("h1", "h2").agg(
        F.min("place").alias("earliest"), F.count("*").alias("n"), F.first("words").alias("words"), F.first("pairs").alias("pairs")
    )
    return staged(once.select(F.monotonically_increasing_id().alias("id"), "*"), "different-lines")


def counted_lines(different: DataFrame) -> DataFrame:
    """``id``, spelling and number of ``units`` of the lines that may be similar to others.

    Lines with long words have a second row, marked as ``also``, in which they are counted in pairs of
    characters. By it they meet lines that have hardly any spaces.
    """
    first = different.select("id", F.lit(False).alias("also"), F.coalesce("words", "pairs").alias("spelling"))
    second = different.filter("words is not null and pairs is not null").select("id", F.lit(True), "pairs")
    rows = first.union(second).withColumn("units", (F.octet_length("spelling") / 2).cast("int"))
    return rows.filter(F.col("units") >= LEAST_UNITS)


def run_hashes() -> Column:
    """A hash of every run of units in a line, in their order."""
    starts = F.sequence(F.lit(0), F.col("units") - RUN)
    return F.transform(starts, lambda at: F.xxhash64(F.substring("spelling", 2 * at + 1, F.lit(2 * RUN))))


def run_levels(lines: DataFrame) -> bytes:
    """How common the runs of each counter are in ``lines``, one byte from 0 to 63 for each."""
    some = lines.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select(F.explode(run_hashes()).alias("run"))
    counts = some.groupBy(F.pmod("run", F.lit(COUNTERS)).cast("int").alias("counter")).agg(F.count("*").alias("n")).filter("n > 1")
    counts = counts.select("counter", F.least(F.lit(63), F.floor(2 * F.log2("n"))).cast("int").alias("level")).toArrow()
    levels = np.zeros(COUNTERS, np.uint8)
    levels[counts["counter"].to_numpy()] = counts["level"].to_numpy()
    return levels.tobytes()


def run_keys(lines: DataFrame) -> DataFrame:
    """The rarest runs of every line: ``key`` and where it ``starts``, with the line's ``id``, ``also`` and ``units``.

    An edit changes at most ``RUN`` runs. So of the rarest ones, similar lines share at least one
    if each gives one more than the edits allowed can change. No similar pair is left out.
    """
    levels = F.lit(run_levels(lines))

    def ranked(run: Column, at: Column) -> Column:
        level = F.ascii(F.substring(levels, F.pmod(run, F.lit(COUNTERS)).cast("int") + 1, F.lit(1)).cast("string"))
        key = F.shiftleft(level.cast("bigint"), HASH_BITS) + F.shiftrightunsigned(run, 64 - HASH_BITS)
        return F.shiftleft(key, PLACE_BITS) + F.least(at, F.lit((1 << PLACE_BITS) - 1))

    # A line of n units is similar to none that is more than n // LEAST_UNITS edits away.
    wanted = RUN * F.floor(F.col("units") / LEAST_UNITS).cast("int") + 1
    rarest = F.slice(F.sort_array(F.transform(run_hashes(), ranked)), F.lit(1), wanted)
    runs = lines.select("id", "also", "units", F.explode(rarest).alias("run"))
    starts = F.col("run").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("starts")
    return runs.select(F.shiftright("run", PLACE_BITS).alias("key"), starts, "id", "also", "units")


def may_be_similar(other: str) -> str:
    """Condition that similar lines with a run in common meet: neither their lengths nor the run's places are far apart.

    Two lines that both have words are compared by these only.
    """
    longer = f"greatest(units, {other}units)"
    near = f"abs(starts - {other}starts) <= (100 - {SIMILAR}) * {longer} div 100"
    return f"id <> {other}id and not (also and {other}also) and 100 * least(units, {other}units) >= {SIMILAR} * {longer} and {near}"


def confirmed(pairs: DataFrame, different: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose edit distance is small enough."""
    text = lambda side: different.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("words", "pairs")])
    both = pairs.join(text("a"), "a").join(text("b"), "b")
    by_words = F.expr("words_a is not null and words_b is not null")
    spelling = lambda side: F.when(by_words, F.col(f"words_{side}")).otherwise(F.col(f"pairs_{side}"))
    both = both.select("a", "b", *[F.decode(spelling(side), "UTF-16BE").alias(f"text_{side}") for side in "ab"])
    longer = "greatest(length(text_a), length(text_b))"
    # Beyond the allowed distance the function gives up and returns -1.
    allowed = f"cast((100 - {SIMILAR}) * {longer} div 100 as int)"
    return both.filter(f"levenshtein(text_a, text_b, {allowed}) >= 0").select("a", "b")


def similar_lines(different: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the ``different`` lines that are similar to others.

    The lines that share a run are compared with those next to them in length. Where more lines share it,
    they are also compared with the one that shares most of its runs, as it has the fewest edits of its own.
    Then those that are still in different components are compared with each other, so that no link
    between components is left out.
    """
    holders = Window.partitionBy("key")
    by_length = holders.orderBy("units", "id")
    held = run_keys(counted_lines(different))
    held = held.withColumn("shared", F.lag("id").over(by_length).isNotNull() | F.lead("id").over(by_length).isNotNull())
    held = held.filter("shared").drop("shared")
    line = F.struct("id", "also", "units", "starts")
    for k in range(1, NEAREST + 1):
        held = held.withColumn(f"before{k}", F.lag(line, k).over(by_length))
    near = F.array(*[F.when(F.expr(may_be_similar(f"before{k}.")), F.col(f"before{k}.id")) for k in range(1, NEAREST + 1)])
    held = held.select("key", "starts", "id", "also", "units", F.array_compact(near).alias("near"))
    held = held.withColumn("many", F.count("*").over(holders) > NEAREST + 1)
    held = staged(held.filter("many or size(near) > 0"), "line-keys")

    def other(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "also", "units", "starts", *columns)])

    ends = F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")
    many = held.filter("many").drop("near", "many")
    shared = many.join(many.groupBy("id").agg(F.count("*").alias("shared")), "id")
    centres = shared.groupBy("key").agg(F.max(F.struct("shared", "id", "also", "units", "starts")).alias("centre")).select("key", "centre.*")
    pairs = many.join(other(centres), "key").filter(may_be_similar("other_")).select(*ends)
    pairs = staged(pairs.union(held.select("id", F.explode("near").alias("other_id")).select(*ends)).distinct(), "line-pairs")
    links = staged(confirmed(pairs, different), "line-links")
    groups = staged(connected_components(links), "line-groups")

    many = many.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parted = many.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    many = staged(many.join(parted.select("key"), "key"), "line-members")
    meet = many.join(other(many, "component"), "key").filter(f"id < other_id and component <> other_component and {may_be_similar('other_')}")
    meet = staged(meet.select(*ends).distinct().join(pairs, ["a", "b"], "left_anti"), "line-pairs")
    further = staged(confirmed(meet, different), "line-links")
    return connected_components(links.union(further)) if further.take(1) else groups


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line whose group has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by place in the text. Documents without an id or
    a text have no lines here. Texts of any length are read whole.
    """
    documents = documents.select("doc_id", "text").filter("doc_id is not null")
    different = different_lines(documents)
    groups = similar_lines(different)
    repeated = different.select("id", "h1", "h2", "earliest", "n").join(groups, "id", "left").filter("n > 1 or component is not null")
    repeated = staged(repeated.select("h1", "h2", "earliest", "component"), "repeated-lines")
    firsts = repeated.filter("component is not null").groupBy("component").agg(F.min("earliest").alias("first"))
    keepers = repeated.join(firsts, "component", "left").select("h1", "h2", F.coalesce("first", "earliest").alias("keeper"))
    found = long_lines(documents).select("place", *identity()).join(keepers, ["h1", "h2"]).filter("place <> keeper")
    doc_id = F.floor(F.col("place") / (1 << 31))
    return found.select(doc_id.cast("bigint").alias("doc_id"), (F.col("place") - doc_id * (1 << 31)).cast("int").alias("line_no"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines, and without documents that held nothing else.

    Null and empty texts, and documents without an id, stay as they are. ``n_chars``, where there
    is such a column, follows the text. Rows that share an id lose the lines of all of them.
    """
    removed = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line_no").alias("__removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__removed", i))
    changed = F.col("__removed").isNotNull()
    out = documents.join(removed, "doc_id", "left").withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")))
    out = out.filter(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])


def cleaned_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without their repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
