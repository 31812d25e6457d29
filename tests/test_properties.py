"""Property tests: text operators agree with plain Python on random lines, window counts add up,
and results do not depend on how the input is partitioned."""

import datetime
import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.plans import feed, flights, words

# Characters the random lines are built from: every whitespace kind Java's \s knows, a no-break
# space, letters in both cases (including the ones the patterns look for) and punctuation.
ALPHABET = " \t\n\x0b\f\r aAbBsSoOuUcC.é"
SPLIT = re.compile("[ \t\n\x0b\f\r]+")

lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=15)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(values):
    return [t for v in values for t in SPLIT.split(v)]


def python_rewrite(word):
    return re.sub("(?i)ou", "uou", word) if word.endswith(("s", "S")) else word


@SETTINGS
@given(values=lines_strategy)
def test_tokens_counts_and_rewrites_match_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    tokens = words.words(df)
    got = tokens.select(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.lower("word").startswith("abs")).alias("abs"),
    ).first()
    expected = python_tokens(values)
    assert got["n"] == len(expected)
    rewritten = Counter((r["word"], r["new_word"]) for r in words.rewrite(tokens).collect())
    assert rewritten == Counter((t, python_rewrite(t)) for t in expected)
    freq = {r["word"]: r["occurrences"] for r in words.frequency(tokens).collect()}
    assert freq == dict(Counter(t.lower() for t in expected if t))


@SETTINGS
@given(minutes=st.lists(st.integers(min_value=0, max_value=600), min_size=1, max_size=40))
def test_sliding_event_counts_sum_to_five_times_the_rows(spark, minutes):
    start = datetime.datetime(2024, 3, 1)
    rows = [(i, i % 4, "F", start + datetime.timedelta(seconds=37 * m), start.date(), "active", 1, start)
            for i, m in enumerate(minutes)]
    events = spark.createDataFrame(rows, schemas.FLIGHT_EVENTS)
    total = flights.sliding_counts(events).agg(F.sum("event_count")).first()[0]
    assert total == 5 * len(minutes)


def test_results_do_not_depend_on_partitioning(spark):
    values = ["Absent clouds", "  the THE the ", "", "hours. OUtrageous", "abs abs"] * 7
    df = spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    results = []
    for parts in (1, 3, 8):
        tokens = words.words(df.repartition(parts))
        results.append((
            sorted(map(tuple, words.frequency(tokens).collect())),
            tuple(words.top_k(tokens, 3).collect()),
            words.prefix_count(tokens).first()[0],
        ))
    assert results[0] == results[1] == results[2]


# Values a message field may hold; made-up payloads for the test.
json_values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**62), max_value=2**62),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8),
    st.lists(st.integers(), max_size=2),
)
messages_strategy = st.lists(
    st.one_of(
        st.dictionaries(st.sampled_from(["id", "title", "upvote", "comment", "extra"]), json_values, max_size=5).map(
            lambda d: json.dumps(d, ensure_ascii=False).encode("utf-8")
        ),
        st.binary(max_size=12),
        st.none(),
    ),
    min_size=1,
    max_size=25,
)


def python_route(value):
    """The routing rules, written directly in Python."""
    try:
        doc = json.loads(value.decode("utf-8"))
    except Exception:
        return ("invalid", None, None, None, None)
    if not isinstance(doc, dict):
        return ("invalid", None, None, None, None)

    def text(key):
        return doc[key] is None or isinstance(doc[key], str)

    if "id" in doc and "comment" in doc:
        return ("comment", doc["id"], None, None, doc["comment"]) if text("id") and text("comment") else ("invalid", None, None, None, None)
    if "id" in doc and "title" in doc and "upvote" in doc:
        up = doc["upvote"]
        ok = text("id") and text("title") and (up is None or (isinstance(up, int) and not isinstance(up, bool)))
        return ("post", doc["id"], doc["title"], up, None) if ok else ("invalid", None, None, None, None)
    return ("invalid", None, None, None, None)


@SETTINGS
@given(values=messages_strategy)
def test_routing_matches_the_rules(spark, values):
    rows = [("t", 0, i, datetime.datetime(2024, 4, 1), None, v) for i, v in enumerate(values)]
    envelopes = spark.createDataFrame(
        rows, "topic string, part_no int, msg_offset bigint, publish_time timestamp, msg_key binary, msg_value binary"
    )
    got = {r["msg_offset"]: (r["kind"], r["id"], r["title"], r["upvote"], r["comment"]) for r in feed.route(envelopes).collect()}
    expected = {i: (python_route(v) if v is not None else ("invalid", None, None, None, None)) for i, v in enumerate(values)}
    assert got == expected


date_texts = st.one_of(
    st.builds(lambda y, m, d, pm, pd: f"{y:04d}-{m:0{pm}d}-{d:0{pd}d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(1, 2), st.integers(1, 2)),
    st.text(alphabet="0123456789-/ an", max_size=11),
)


def python_lenient_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    year, month, day = (int(p) for p in text.split("-"))
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


@SETTINGS
@given(texts=st.lists(date_texts, min_size=1, max_size=30))
def test_lenient_dates_match_python(spark, texts):
    from tidepool.functions.dates import lenient_date

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date(F.col("t"))).collect()]
    assert got == [python_lenient_date(t) for t in texts]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=40),
       k=st.integers(1, 4))
def test_top_per_group_matches_sorting(spark, rows, k):
    from tidepool.operators.relational import top_per_group

    rows = [(g, v, i) for i, (g, v, _) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, v bigint, i bigint")
    got = sorted((r["g"] or "", r["rank"], r["i"]) for r in top_per_group(df, ["g"], [F.desc("v"), F.asc("i")], k).collect())
    expected = []
    for group in {g for g, _, _ in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))[:k]
        expected += [(group or "", rank, r[2]) for rank, r in enumerate(members, start=1)]
    assert got == sorted(expected)
