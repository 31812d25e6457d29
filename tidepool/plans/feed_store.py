"""What the topic's messages add up to: the present state of every post, and messages that came repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import messages as msg
from tidepool.plans import feed
from tidepool.session import run_dir
from tidepool.sources import topics
from tidepool.streaming import keyed

FIELDS = ["title", "upvote", "comment"]


def post_partials(envelopes: DataFrame) -> DataFrame:
    """Per post id: its latest post and comment message among ``envelopes``, and how many came of each.

    Invalid messages and those without an id are left out.
    """
    kinds = feed.classified(envelopes, ["publish_time", "msg_offset"])
    fields = msg.decoded_fields(F.col("_doc"), F.col("kind"))
    rows = kinds.select("publish_time", "msg_offset", "kind", *[column.alias(name) for name, column in fields.items()])
    rows = rows.filter(F.col("id").isNotNull())
    is_post = F.col("kind") == msg.POST
    return rows.groupBy("id").agg(
        F.max(F.when(is_post, F.struct("publish_time", "msg_offset", "title", "upvote"))).alias("post"),
        F.max(F.when(~is_post, F.struct("publish_time", "msg_offset", "comment"))).alias("remark"),
        F.count_if(is_post).alias("post_messages"),
        F.count_if(~is_post).alias("comment_messages"),
    )


def merge_posts(partials: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("post_messages", "comment_messages")]
    return partials.groupBy("id").agg(F.max("post").alias("post"), F.max("remark").alias("remark"), *sums)


def store(spark: SparkSession, topic: topics.Topic, out_dir: str, available_now: bool = True, merge_every: int = 100) -> DataFrame:
    """Keeps a table of all posts on the topic up to date from its earliest message on; returns it.

    Values come from the latest message of their kind by publish time, then offset. The same
    ``out_dir`` resumes after a stop and counts no message twice.
    """
    stream = topics.subscribe(spark, topic)
    keyed.keep(stream, out_dir, post_partials, merge_posts, available_now, merge_every=merge_every)
    rows = keyed.merged(spark, out_dir, post_partials(stream).schema, merge_posts)
    return rows.select("id", "post.title", "post.upvote", "remark.comment", "post_messages", "comment_messages")


STORE_SQL = f"""
WITH m AS (SELECT r.*, f.publish_time FROM ({feed.ROUTE_SQL}) r JOIN feed_messages f USING (msg_offset) WHERE r.kind <> 'invalid' AND r.id IS NOT NULL),
ids AS (SELECT id, count(*) FILTER (WHERE kind = 'post') AS post_messages, count(*) FILTER (WHERE kind = 'comment') AS comment_messages FROM m GROUP BY id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY publish_time DESC, msg_offset DESC) AS place FROM m)
SELECT ids.id, p.title, p.upvote, c.comment, post_messages, comment_messages FROM ids
LEFT JOIN ranked p ON p.id = ids.id AND p.kind = 'post' AND p.place = 1
LEFT JOIN ranked c ON c.id = ids.id AND c.kind = 'comment' AND c.place = 1
"""


def duplicate_messages(envelopes: DataFrame) -> DataFrame:
    """Valid messages with the same decoded content that came more than once, and between which offsets."""
    content = ["kind", "id", *FIELDS]
    found = feed.route(envelopes).filter(F.col("kind") != msg.INVALID).groupBy(*content)
    found = found.agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count("*").alias("copies"))
    return found.filter("copies > 1").select("first_offset", "last_offset", "copies", *content)


DUPLICATES_SQL = f"""
SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies, kind, id, title, upvote, comment
FROM ({feed.ROUTE_SQL}) WHERE kind <> 'invalid' GROUP BY kind, id, title, upvote, comment HAVING count(*) > 1
"""


def store_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The state of every post after all recorded messages."""
    return store(spark, feed.recorded_topic(spark, folder), out_dir or run_dir(spark, "feed-store"))


def duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_messages(feed.read_messages(spark, folder))
