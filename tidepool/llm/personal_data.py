r"""Find personal data and the terms that reveal it, and take both out of texts.

Emails, IP addresses, card and phone numbers are found by their form. Each distinct value is a
protected entity. A term t tells log2(N n(e,t) / (n(e) n(t))) bits about entity e, given the numbers of
documents that hold either or both nearby. The entity holds log2(N / n(e)) bits, so log2(n(t) / n(e,t))
bits stay hidden from who reads t. Terms that leave too few bits hidden are generalised, and those that
leave almost none are removed, wherever they stand. Everything runs as built-in functions of the engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

#: Java patterns. Possessive repeats and the tests before a match keep the search linear in long runs
#: of one kind of character; neither changes what is found.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Four numbers up to 255, leading zeros allowed.
ADDRESS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
#: What a term becomes if it is generalised, by the kind of entity it reveals.
GENERAL = {"email": "[person]", "ip": "[host]", "card": "[person]", "phone": "[person]"}

WORD = r"[\p{L}\p{N}]+"
#: Words on either side of a value that count as nearby, looked for within so many characters.
NEAR_WORDS, NEAR_CHARS = 8, 160
#: Fewest different surroundings in which a term must come with a value. Copies of one text share them.
SURROUNDINGS = 3
#: Terms that leave at most so many bits hidden are generalised; up to the second figure they are removed.
HIDDEN_BITS, REMOVED_BITS = 1.0, 0.2
#: Lengths are summed in blocks of so many.
BLOCK = 256


def let(value: Column, of: Callable[[Column], Column]) -> Column:
    """The array ``of(value)``, with ``value`` computed once."""
    return F.flatten(F.transform(F.array(value), of))


def running_sums(values: Column) -> Column:
    """Sum of each value and those before it; summing within blocks keeps this quick for many thousand values."""
    total = lambda part, start: F.aggregate(part, start, lambda a, v: a + v)
    count = F.floor((F.size(values) + BLOCK - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.slice(values, b * BLOCK + 1, BLOCK))

    def summed(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: total(block, F.lit(0).cast("bigint")))
        before = let(sums, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, 1, b), F.lit(0).cast("bigint"))))
        within = lambda block, start: F.transform(block, lambda _, i: total(F.slice(block, 1, i + 1), start))
        return F.flatten(F.zip_with(blocks, before, within))

    return let(blocks, summed)


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches as structs: ``kind``, ``start`` and ``end`` in code points, ``value``, and the text on both sides."""
    pattern = pattern if isinstance(pattern, Column) else F.lit(pattern)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,before:string,after:string>>")

    def located(found: Column) -> Column:
        def placed(between: Column) -> Column:
            lengths = F.transform(found, lambda value, i: (F.length(F.get(between, i)) + F.length(value)).cast("bigint"))
            one = lambda value, i, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                F.substring(F.get(between, i), -NEAR_CHARS, NEAR_CHARS).alias("before"),
                F.substring(F.get(between, i + 1), 1, NEAR_CHARS).alias("after"),
            )
            ends = let(lengths, running_sums)
            return let(ends, lambda ends: F.transform(found, lambda value, i: one(value, i, F.get(ends, i))))

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), placed)).otherwise(none)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def fits(kind: str, value: Column) -> Column:
    """Whether a match of this kind's pattern is a value."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(ADDRESS)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def values(text: Column) -> Column:
    """All personal data of a text, by kind and then by place."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[F.filter(matches(text, p, kind), lambda m: fits(kind, m["value"])) for kind, p in PATTERNS.items()])


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """``term``, the ``kind`` of entity it reveals, the ``hidden`` bits that it leaves, and its ``replacement``.

    Terms are lower-cased runs of letters and digits. A removed term's replacement is empty.
    """
    found = documents.select(F.monotonically_increasing_id().alias("row"), F.explode(values(F.col("text"))).alias("m"))
    sides = F.slice(F.reverse(words(F.col("m.before"))), 1, NEAR_WORDS), F.slice(words(F.col("m.after")), 1, NEAR_WORDS)
    found = found.select("row", "m.kind", F.xxhash64("m.kind", F.lower("m.value")).alias("entity"), sides[0].alias("left"), sides[1].alias("right"))
    # The words farthest from the value tell whether two places are copies of one.
    apart = F.xxhash64(F.slice("left", NEAR_WORDS - 1, 2), F.slice("right", NEAR_WORDS - 1, 2))
    near = found.select("row", "entity", "kind", apart.alias("place"), F.explode(F.array_union("left", "right")).alias("term"))
    near = near.groupBy("row", "entity", "kind", "term").agg(F.min("place").alias("place"))
    pairs = near.groupBy("entity", "kind", "term", "place").agg(F.count("*").alias("n"))
    # The square of the sum over the sum of squares is the number of places, if they are equally common.
    n = F.col("n").cast("double")
    pairs = pairs.groupBy("entity", "kind", "term").agg(F.sum("n").alias("together"), (F.sum(n) * F.sum(n) / F.sum(n * n)).alias("places"))
    pairs = staged(pairs.filter(F.col("places") >= SURROUNDINGS), "terms-near-values")

    everywhere = documents.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    hidden = F.log2(F.col("n") / F.col("together"))
    known = pairs.join(everywhere, "term").select("term", "kind", hidden.alias("hidden")).filter(F.col("hidden") <= HIDDEN_BITS)
    known = known.groupBy("term").agg(F.min(F.struct("hidden", "kind")).alias("most"))
    general = F.element_at(F.create_map(*[F.lit(x) for item in GENERAL.items() for x in item]), F.col("most.kind"))
    replacement = F.when(F.col("most.hidden") <= REMOVED_BITS, "").otherwise(general)
    return staged(known.select("term", "most.kind", "most.hidden", replacement.alias("replacement")), "revealing-terms")


def located(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``documents`` with ``__values`` and, for ``terms`` found by ``revealing_terms``, ``__terms`` and ``__replacements``.

    Terms inside a value are left to it.
    """
    held = documents.select("doc_id", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(terms, "term")
    held = held.groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set("term").alias("__held"), F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias("__replacements")
    )
    out = documents.join(held, F.col("doc_id").eqNullSafe(F.col("__id")), "left").withColumn("__values", values(F.col("text")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("__held", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    free = lambda t: ~F.exists("__values", lambda v: (v["start"] < t["end"]) & (v["end"] > t["start"]))
    found = F.filter(matches(F.col("text"), pattern, "term"), free)
    return out.withColumn("__terms", F.when(F.col("__held").isNotNull(), found).otherwise(F.slice("__values", 1, 0)))


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with values replaced by their kind, and revealing terms generalised or removed.

    Null and empty texts stay as they are. Rows that share an id are each handled by their own text.
    ``n_chars``, where there is such a column, follows the text.
    """
    rows = located(documents, revealing_terms(documents))
    label = lambda s: F.when(s["kind"] != "term", F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(
        F.coalesce(F.element_at("__replacements", F.lower(s["value"])), F.lit(""))
    )
    spans = F.array_sort(F.transform(F.concat("__values", "__terms"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label(s).alias("label"))))
    state = lambda at, text: F.struct(at.cast("bigint").alias("at"), text.alias("text"))

    def replaced(done: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.when(s["end"] <= done["at"], done).otherwise(state(s["end"], F.concat(done["text"], kept, s["label"])))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.lit((1 << 31) - 1)))
    text = F.when(F.size(spans) > 0, F.aggregate(spans, state(F.lit(0), F.lit("")), replaced, rest)).otherwise(F.col("text"))
    out = rows.withColumn("__text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.size(F.concat("__values", "__terms")) > 0, F.length("__text")).otherwise(F.col("n_chars")))
    return out.select(*[F.col("__text").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def report(documents: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the values' places, and the places of values and terms.

    A place reads ``kind:start:end``, in code points, the end exclusive. Null and empty texts have none.
    Repeated rows and rows without an id are each reported; no documents give no rows. Texts of any
    length are read whole, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    documents = documents.select("doc_id", "text")
    rows = located(documents, revealing_terms(documents))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("__values", lambda v: v["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    spans = places(F.concat("__values", "__terms")).alias("spans")
    return rows.select("doc_id", *counts, F.sha2(places(F.col("__values")), 256).alias("base_sha256"), spans)


def report_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and revealing terms in all documents."""
    return report(spark.read.parquet(f"{tables}/documents.parquet"))
