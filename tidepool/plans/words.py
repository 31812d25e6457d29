"""Words: tokenise text lines, count word patterns, rewrite words and count word frequencies.

Tokens come from splitting each line on runs of space, tab, line feed, vertical tab, form feed
and carriage return; edge whitespace and empty lines give empty tokens, which the pattern
counts see (and never match) and the frequency counts leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import char_at_ci, rewrite_if_suffix, starts_with_ci
from tidepool.operators.quality import observe
from tidepool.operators.relational import count_where, top_rows
from tidepool.operators.text import tokenize, word_frequencies
from tidepool.session import logger, run_dir
from tidepool.sources.files import read_text_lines, write_parquet
from tidepool.sources.tables import read_table

log = logger("words")

LINES = "word_lines"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def words(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_no``, 0-based ``pos`` and the token text unchanged."""
    return tokenize(lines, text="value", line_id="line_no")


# DuckDB: the same tokens; its \s lacks the vertical tab, so the class is spelled out.
TOKENS_SQL = r"""
WITH t AS (SELECT line_no, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS toks FROM word_lines)
SELECT line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS word
FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS pos)
"""


def prefix_count(tokens: DataFrame, prefix: str = "abs") -> DataFrame:
    """Tokens whose lower case starts with the lower-cased ``prefix``, every occurrence counted."""
    return count_where(tokens, starts_with_ci(F.col("word"), prefix), "word_count")


PREFIX_COUNT_SQL = f"""
SELECT count(*) AS word_count FROM ({TOKENS_SQL.strip()}) WHERE starts_with(lower(word), 'abs')
"""


def letter_count(tokens: DataFrame, letter: str = "o", position: int = 3) -> DataFrame:
    """Tokens whose character at 1-based ``position``, lower-cased, is the lower-cased ``letter``."""
    return count_where(tokens, char_at_ci(F.col("word"), position, letter), "word_count")


LETTER_COUNT_SQL = f"""
SELECT count(*) AS word_count FROM ({TOKENS_SQL.strip()}) WHERE lower(substring(word, 3, 1)) = 'o'
"""


def rewrite(tokens: DataFrame) -> DataFrame:
    """Adds ``new_word``: in words ending in ``s`` or ``S``, every ``ou`` in any case becomes
    ``uou``; other words are unchanged."""
    return tokens.withColumn("new_word", rewrite_if_suffix(F.col("word")))


REWRITE_SQL = f"""
SELECT line_no, pos, word,
       CASE WHEN suffix(word, 's') OR suffix(word, 'S') THEN regexp_replace(word, 'ou', 'uou', 'gi') ELSE word END
           AS new_word
FROM ({TOKENS_SQL.strip()})
"""


def rewrite_changes(tokens: DataFrame) -> DataFrame:
    """Tokens the rewrite changes, as one ``changed_count`` row."""
    return count_where(rewrite(tokens), F.col("new_word") != F.col("word"), "changed_count")


REWRITE_CHANGES_SQL = f"""
SELECT count(*) AS changed_count FROM ({REWRITE_SQL.strip()}) WHERE new_word <> word
"""


def frequency(tokens: DataFrame) -> DataFrame:
    """Occurrences of every non-empty word, ignoring case."""
    return word_frequencies(tokens)


FREQUENCY_SQL = f"""
SELECT lower(word) AS word, count(*) AS occurrences FROM ({TOKENS_SQL.strip()}) WHERE word <> '' GROUP BY 1
"""


def top_k(tokens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (ties to the smaller word), ranked 1 to k."""
    return top_rows(frequency(tokens), [F.desc("occurrences"), F.asc("word")], k).select("rank", "word", "occurrences")


TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM ({FREQUENCY_SQL.strip()}) QUALIFY rank <= 20
"""


def cluster_job(spark: SparkSession, lines: DataFrame, out_dir: str, prefix: str = "abs", letter: str = "o") -> DataFrame:
    """The word job: writes the rewritten words and counts both patterns in the same pass.

    The counts are observed while the rewritten words are written, so the text is read once.
    Returns one row (``abs_count``, ``third_o_count``).
    """
    rewritten = rewrite(words(lines))
    watched, seen = observe(
        rewritten,
        "word_patterns",
        {
            "abs_count": F.count_if(starts_with_ci(F.col("word"), prefix)),
            "third_o_count": F.count_if(char_at_ci(F.col("word"), 3, letter)),
        },
    )
    write_parquet(watched, out_dir)
    counts = seen.get
    log.info("words starting with '%s': %s", prefix, counts["abs_count"])
    log.info("words whose third letter is '%s': %s", letter, counts["third_o_count"])
    return spark.createDataFrame(
        [(int(counts["abs_count"]), int(counts["third_o_count"]))], "abs_count bigint, third_o_count bigint"
    )


CLUSTER_JOB_SQL = f"""
SELECT ({PREFIX_COUNT_SQL.strip()}) AS abs_count, ({LETTER_COUNT_SQL.strip()}) AS third_o_count
"""


def read_text_source(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of plain text files as (``line_no``, ``value``); line numbers follow file order.

    ``line_no`` is unique but not contiguous: it comes from each row's partition and position,
    so numbering needs no shuffle.
    """
    return read_text_lines(spark, path).select(F.monotonically_increasing_id().alias("line_no"), "value")


def tokenize_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return words(read_lines(spark, folder))


def prefix_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_count(words(read_lines(spark, folder)))


def letter_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return letter_count(words(read_lines(spark, folder)))


def rewrite_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite(words(read_lines(spark, folder)))


def rewrite_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rewrite_changes(words(read_lines(spark, folder)))


def frequency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return frequency(words(read_lines(spark, folder)))


def top_k_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_k(words(read_lines(spark, folder)))


def cluster_job_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "words-cluster-job")
    return cluster_job(spark, read_lines(spark, folder), out_dir)


def cluster_job_from_text(spark: SparkSession, path: str | list[str], out_dir: str) -> DataFrame:
    """Runs the word job over plain text files, reading them once."""
    return cluster_job(spark, read_text_source(spark, path), out_dir)
