"""Text operators: lines to tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import tokens


def tokenize(
    lines: DataFrame, text: str = "value", line_id: str | None = "line_no", drop_empty: bool = False
) -> DataFrame:
    """One row per token (``line_id``, ``pos``, ``word``) with ``pos`` 0-based in the line.

    Tokens are split on whitespace runs; blank lines and edge whitespace give empty tokens,
    which ``drop_empty`` leaves out (positions still count them).
    """
    keep = [F.col(line_id)] if line_id else []
    words = lines.select(*keep, F.posexplode(tokens(F.col(text))).alias("pos", "word"))
    return words.filter(F.col("word") != F.lit("")) if drop_empty else words


def word_frequencies(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of every non-empty word, ignoring case (full Unicode lower case).

    Counted partially on each partition first, so even the commonest word ships one counter
    per partition.
    """
    lowered = words.filter(F.col(word) != F.lit("")).select(F.lower(F.col(word)).alias("word"))
    return lowered.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
