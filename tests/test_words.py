"""Word jobs on small hand-built lines (made up for the tests)."""

import os

from tidepool.plans import words
from tidepool.sources.files import read_text_lines


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")


def test_tokens_keep_edge_empties_and_no_break_spaces(spark):
    df = lines(spark, [" a b ", "", "x y\tz\u000bq"])
    got = [(r["line_no"], r["pos"], r["word"]) for r in words.words(df).orderBy("line_no", "pos").collect()]
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, "b"), (0, 3, ""), (1, 0, ""), (2, 0, "x y"), (2, 1, "z"), (2, 2, "q")]


TABLE = [
    ("Absent", True, False, "Absent"),
    ("abstemious", True, False, "abstemiuous"),
    ("ab", False, False, "ab"),
    ("clouds", False, True, "cluouds"),
    ("cloud", False, True, "cloud"),
    ("CLOUDS", False, True, "CLuouDS"),
    ("OUtrageous", False, False, "uoutrageuous"),
    ("hours.", False, False, "hours."),
    ("ᵃbsurd", False, False, "ᵃbsurd"),
    ("ABSURD", True, False, "ABSURD"),
]


def test_patterns_and_rewrite_per_token(spark):
    df = words.words(lines(spark, [t[0] for t in TABLE]))
    assert words.prefix_count(df).first()["word_count"] == sum(t[1] for t in TABLE)
    assert words.letter_count(df).first()["word_count"] == sum(t[2] for t in TABLE)
    got = {r["word"]: r["new_word"] for r in words.rewrite(df).collect()}
    assert got == {t[0]: t[3] for t in TABLE}
    assert words.rewrite_changes(df).first()["changed_count"] == 4


def test_frequency_ignores_case_and_empty_tokens(spark):
    df = words.words(lines(spark, ["The the THE", " hours. hours ", ""]))
    got = {r["word"]: r["occurrences"] for r in words.frequency(df).collect()}
    assert got == {"the": 3, "hours.": 1, "hours": 1}
    top = [tuple(r) for r in words.top_k(df, k=2).collect()]
    assert top == [(1, "the", 3), (2, "hours", 1)]


def test_job_counts_in_one_pass_and_writes_rewrites(spark, scratch):
    row = words.cluster_job(spark, lines(spark, ["Absent clouds", "abs"]), os.path.join(scratch, "rewritten"))
    assert tuple(row.first()) == (2, 1)
    written = {r["word"]: r["new_word"] for r in spark.read.parquet(os.path.join(scratch, "rewritten")).collect()}
    assert written["clouds"] == "cluouds"


def test_text_round_trip_keeps_lines_whole(spark, scratch):
    # Made-up lines for the test: blanks, edge spaces, tabs, a no-break space and a long line.
    values = ["", "  padded  ", "tab\there", "no break", "x" * 5000, "carriage\rreturn"]
    path = os.path.join(scratch, "words.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + "\n" for v in values))
    got = sorted(r["value"] for r in read_text_lines(spark, path).collect())
    assert got == sorted(values)


def test_job_from_text_files(spark, scratch):
    path = os.path.join(scratch, "words.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Absurd clouds\nabsent\n\n")
    row = words.cluster_job_from_text(spark, path, os.path.join(scratch, "out")).first()
    assert tuple(row) == (2, 1)
    numbered = words.read_text_source(spark, path)
    assert numbered.select("line_no").distinct().count() == 3


def test_tokenize_can_drop_empty_tokens(spark):
    from tidepool.operators.text import tokenize

    df = lines(spark, [" a  b ", ""])
    got = [(r["line_no"], r["pos"], r["word"]) for r in tokenize(df, drop_empty=True).orderBy("line_no", "pos").collect()]
    assert got == [(0, 1, "a"), (0, 2, "b")]
