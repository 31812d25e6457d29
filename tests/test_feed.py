"""Feed producer and consumer on hand-built posts and messages (made up for the tests)."""

import datetime
import json
import os

from pyspark.sql import functions as F

from tidepool.plans import feed
from tidepool.sources import topics


def posts(spark, rows):
    return spark.createDataFrame(
        rows,
        "id string, community string, title string, score bigint, num_comments bigint, created_at timestamp, fetched_at timestamp",
    )


T0 = datetime.datetime(2024, 2, 1)


def post(pid, community, minutes, title="t", score=1, fetched=0):
    return (pid, community, title, score, 0, T0 + datetime.timedelta(minutes=minutes), T0 + datetime.timedelta(days=1, minutes=fetched))


def envelopes(spark, values):
    rows = [("post-feed", 0, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, publish_time timestamp, msg_key binary, msg_value binary")


MESSAGES = [
    b'{"id":"a","title":"\\u00e9t\xc3\xa9","upvote":1}',
    b'{"id":"a","comment":"x"}',
    b'{"id":"a","comment":null}',
    b'{"id":"a","title":null,"upvote":null,"extra":[1]}',
    b'{"id":"a"}',
    b"[1]",
    b"{bad",
    None,
    b'"just text"',
    b"\xff\xfe{}",
    b'{"id":7,"comment":"x"}',
    b'{"id":"a","title":"t","upvote":1.5}',
    b'{"id":"a","title":"t","upvote":"1"}',
]
KINDS = ["post", "comment", "comment", "post"] + ["invalid"] * 9


def test_route_classifies_by_keys_and_types(spark):
    got = sorted((r["msg_offset"], r["kind"], r["id"], r["title"], r["upvote"], r["comment"])
                 for r in feed.route(envelopes(spark, MESSAGES)).collect())
    assert [g[1] for g in got] == KINDS
    assert got[0][2:] == ("a", "été", 1, None)
    assert got[2][2:] == ("a", None, None, None)
    assert all(g[2:] == (None, None, None, None) for g in got[4:])


def test_display_lines_and_quarantine(spark, scratch):
    lines = dict(tuple(r) for r in feed.display_lines(envelopes(spark, MESSAGES)).collect())
    assert lines[0] == "Received post: ID=a, Title=été, Upvote=1"
    assert lines[2] == "Received comment for post a: None"
    assert lines[3] == "Received post: ID=a, Title=None, Upvote=None"
    assert lines[6] == "Invalid message at offset 6"
    out = os.path.join(scratch, "split")
    counts = feed.quarantine(envelopes(spark, MESSAGES), out)
    assert counts == {"valid": 4, "invalid": 9}
    raw = {r["msg_offset"]: r["msg_value"] for r in feed.quarantined(spark, out).collect()}
    assert raw[9] == bytearray(b"\xff\xfe{}") and raw[7] is None and len(raw) == 9
    good = feed.accepted(spark, out)
    assert sorted(r["msg_offset"] for r in good.collect()) == [0, 1, 2, 3]
    assert {r["kind"] for r in good.collect()} == {"post", "comment"}


def test_fanout_doubles_rows_and_decodes_back(spark):
    df = posts(spark, [post("p1", "c", 1, title="Zoë"), post("p2", "c", 2, title=None), post("p2", "c", 2, title=None)])
    out = feed.feed_fanout(df)
    assert out.count() == 6
    decoded = {(r["id"], r["kind"]): json.loads(bytes(r["msg_value"]).decode("utf-8")) for r in out.collect()}
    assert decoded[("p1", "post")] == {"id": "p1", "title": "Zoë", "upvote": 1}
    assert decoded[("p1", "comment")] == {"id": "p1", "comment": "Interesting post about Zoë"}
    assert decoded[("p2", "comment")] == {"id": "p2", "comment": None}


def test_latest_posts_dedupes_copies_and_ranks(spark):
    df = posts(spark, [
        post("a", "c", 1, score=1, fetched=0), post("a", "c", 1, score=9, fetched=5),
        post("b", "c", 3), post("c", "c", 3), post("d", "d", 0),
    ])
    got = [(r["community"], r["rank"], r["id"], r["score"]) for r in feed.latest_posts(df, n=2).orderBy("community", "rank").collect()]
    assert got == [("c", 1, "b", 1), ("c", 2, "c", 1), ("d", 1, "d", 1)]
    assert [r["score"] for r in feed.latest_posts(df, n=5).filter("id = 'a'").collect()] == [9]


def test_producer_orders_messages_newest_first(spark):
    df = posts(spark, [post("a", "programming", 1), post("b", "programming", 5), post("c", "other", 9)])
    got = [(r["seq"], r["id"], r["kind"]) for r in feed.producer_messages(df, n=10).orderBy("seq").collect()]
    assert got == [(1, "b", "post"), (2, "b", "comment"), (3, "a", "post"), (4, "a", "comment")]


def test_round_trip_through_a_topic_folder(spark, scratch):
    df = posts(spark, [post(f"p{i}", "programming", i, title=f"título {i}", score=i) for i in range(12)])
    topic = topics.Topic(name="post-feed", folder=os.path.join(scratch, "topic"))
    back = feed.round_trip(spark, df, topic, os.path.join(scratch, "out"))
    rows = back.collect()
    assert len(rows) == 20 and len({(r["id"], r["kind"]) for r in rows}) == 20
    first = [r for r in rows if r["id"] == "p11"]
    assert {r["kind"]: (r["title"], r["upvote"], r["comment"]) for r in first} == {
        "post": ("título 11", 11, None), "comment": (None, None, "Interesting post about título 11")}


def test_consumer_resumes_without_repeating_lines(spark, scratch):
    folder = os.path.join(scratch, "topic")
    topic = topics.Topic(name="post-feed", folder=folder)
    out, checkpoint = os.path.join(scratch, "lines"), os.path.join(scratch, "checkpoint")
    envelopes(spark, MESSAGES[:5]).write.mode("append").parquet(folder)
    first = feed.consume(spark, topic, out, checkpoint).count()
    envelopes(spark, MESSAGES[5:]).withColumn("msg_offset", F.col("msg_offset") + 5).write.mode("append").parquet(folder)
    again = feed.consume(spark, topic, out, checkpoint)
    assert first == 5
    assert again.count() == len(MESSAGES)
    assert again.select("msg_offset").distinct().count() == len(MESSAGES)
    replay = feed.consume(spark, topic, os.path.join(scratch, "lines2"), os.path.join(scratch, "checkpoint2"))
    assert replay.count() == len(MESSAGES)


def test_consumer_can_show_lines_as_they_arrive(spark, scratch):
    folder = os.path.join(scratch, "topic")
    envelopes(spark, MESSAGES).write.parquet(folder)
    topic = topics.Topic(name="post-feed", folder=folder)
    lines = feed.consume(spark, topic, os.path.join(scratch, "lines"), os.path.join(scratch, "checkpoint"), show=True)
    assert lines.count() == len(MESSAGES)


def test_keyed_publishing_uses_the_post_id(spark, scratch):
    df = posts(spark, [post("p1", "programming", 1), post("p2", "programming", 2)])
    topic = topics.Topic(name="post-feed", folder=os.path.join(scratch, "topic"))
    feed.publish_latest(df, topic, keyed=True)
    keys = sorted(bytes(r["msg_key"]).decode("utf-8") for r in topics.read_all(spark, topic).collect())
    assert keys == ["p1", "p1", "p2", "p2"]


def test_two_producer_runs_and_equal_offsets_keep_every_line(spark, scratch):
    topic = topics.Topic(name="post-feed", folder=os.path.join(scratch, "topic"))
    df = posts(spark, [post(f"p{i}", "programming", i) for i in range(12)])
    runs = [feed.publish_latest(df, topic).collect() for _ in range(2)]
    assert [sorted(r["seq"] for r in run) for run in runs] == [list(range(1, 21))] * 2
    assert sorted(r["msg_offset"] for r in topics.read_all(spark, topic).collect()) == list(range(1, 41))
    topics.read_all(spark, topic).withColumn("part_no", F.lit(1)).write.mode("append").parquet(topic.folder)
    lines = feed.consume(spark, topic, os.path.join(scratch, "lines"), os.path.join(scratch, "checkpoint"), show=True)
    assert lines.count() == 80


def test_a_message_is_one_json_value_and_clean_topics_have_an_empty_quarantine(spark, scratch):
    values = [b'{"id":"a","comment":"x"}', b'{"id":"a","comment":"x"} more', b'{"id":"a","comment":"x"}{}', b'1],[2', b"", b' {"id":"a","comment":"x"} ']
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    found = spark.createDataFrame(rows, topics.ENVELOPE)
    kinds = {r["msg_offset"]: r["kind"] for r in feed.route(found).collect()}
    assert kinds == {0: "comment", 1: "invalid", 2: "invalid", 3: "invalid", 4: "invalid", 5: "comment"}
    feed.quarantine(found.filter("msg_offset = 0"), os.path.join(scratch, "clean"))
    assert feed.quarantined(spark, os.path.join(scratch, "clean")).count() == 0
