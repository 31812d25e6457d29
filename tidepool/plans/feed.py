"""Post feed: publish community posts as JSON messages and consume, classify and show them.

A post becomes two messages on one topic: the post (``{"id", "title", "upvote"}``) and a
generated comment (``{"id", "comment"}``). The consumer decodes each message, classifies it by
its keys as a post, a comment or invalid, and prints one line per message. Invalid messages
never stop the stream; they go to a quarantine with their raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import messages as msg
from tidepool.operators.quality import observe
from tidepool.operators.relational import latest_copy, top_per_group
from tidepool.session import logger, run_dir
from tidepool.sources import topics
from tidepool.sources.files import write_parquet
from tidepool.sources.tables import read_table
from tidepool.streaming import runner

log = logger("feed")

POSTS = "posts"
MESSAGES = "feed_messages"


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS)


def recorded_topic(spark: SparkSession, folder: str) -> topics.Topic:
    """The topic messages recorded as the ``feed_messages`` table of ``folder``."""
    path, pattern = runner.table_files(spark, folder, MESSAGES)
    return topics.Topic(name="post-feed", folder=path, glob=pattern)


# --- producer -----------------------------------------------------------------------------


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy fetched last."""
    return latest_copy(posts, ["id"], "fetched_at")


def latest_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` posts of every community (created_at descending, then id), ranked."""
    ranked = top_per_group(current_posts(posts), ["community"], [F.desc("created_at"), F.asc("id")], n)
    return ranked.select("community", "rank", "id", "title", "score", "created_at")


LATEST_POSTS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY created_at DESC, id) AS INTEGER) AS rank,
       id, title, score, created_at
FROM p QUALIFY rank <= 10
"""


def fanout(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two messages per post row: the post, then its generated comment.

    Columns: ``keep``, ``id``, ``order`` (0 for the post, 1 for the comment), ``kind`` and
    ``msg_value`` (UTF-8 JSON with nulls written out).
    """
    keep = keep or []
    both = F.array(
        F.struct(
            F.lit(0).alias("order"),
            F.lit(msg.POST).alias("kind"),
            msg.json_bytes({"id": F.col("id"), "title": F.col("title"), "upvote": F.col("score")}).alias("msg_value"),
        ),
        F.struct(
            F.lit(1).alias("order"),
            F.lit(msg.COMMENT).alias("kind"),
            msg.json_bytes({"id": F.col("id"), "comment": msg.comment_text(F.col("title"))}).alias("msg_value"),
        ),
    )
    exploded = posts.select(*keep, "id", F.explode(both).alias("m"))
    return exploded.select(*keep, "id", "m.order", "m.kind", "m.msg_value")


def feed_fanout(posts: DataFrame) -> DataFrame:
    """Every post row as a post message and a comment message (``id, kind, msg_value``)."""
    return fanout(posts).select("id", "kind", "msg_value")


def producer_messages(posts: DataFrame, community: str = "programming", n: int = 10) -> DataFrame:
    """The messages a producer publishes, numbered ``seq`` 1 to 2n in publishing order.

    The ``n`` newest posts of ``community`` (ties by id), newest first, each as a post message
    followed by its comment. Selecting them is a top-n, so only n rows leave each partition.
    """
    order = [F.desc("created_at"), F.asc("id")]
    posts = posts.select("id", "community", "title", "score", "created_at", "fetched_at")
    newest = current_posts(posts).filter(F.col("community") == F.lit(community)).orderBy(*order).limit(n)
    ranked = newest.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    messages = fanout(ranked, keep=["_rank"])
    seq = ((F.col("_rank") - 1) * 2 + F.col("order") + 1).cast("int")
    return messages.select(seq.alias("seq"), "id", "kind", "msg_value")


def publish_latest(
    posts: DataFrame, topic: topics.Topic, community: str = "programming", n: int = 10, keyed: bool = False
) -> DataFrame:
    """Publishes the producer's messages and returns them, as read back from a folder topic.

    Messages are unkeyed by default; with ``keyed`` the post id is the key, so a post and its
    comment land in the same partition and keep their order there. The write returns only
    after every task has flushed its messages.
    """
    messages = producer_messages(posts, community, n)
    payload = messages.select("seq", "msg_value")
    if keyed:
        payload = messages.select("seq", F.encode(F.col("id"), "UTF-8").alias("msg_key"), "msg_value")
    first = topics.publish(payload, topic, seq=F.col("seq"))
    log.info("published the newest %d posts of %s to %s", n, community, topic.name)
    if first is None:
        return messages
    sent = topics.read_all(posts.sparkSession, topic).filter(F.col("msg_offset") >= first)
    read = classified(sent, ["msg_offset", "msg_value"])
    seq = (F.col("msg_offset") - first + 1).cast("int").alias("seq")
    return read.select(seq, msg.decoded_fields(F.col("_doc"), F.col("kind"))["id"].alias("id"), "kind", "msg_value")


def community_activity(posts: DataFrame) -> DataFrame:
    """Per community, over the latest copy of each post: posts, mean score and total comments."""
    needed = posts.select("id", "community", "score", "num_comments", "fetched_at")
    return current_posts(needed).groupBy("community").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.round(F.avg("score"), 4).alias("mean_score"),
        F.sum("num_comments").cast("bigint").alias("comment_count"),
    )


COMMUNITY_ACTIVITY_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT community, count(*) AS post_count, round(avg(score), 4) AS mean_score,
       CAST(sum(num_comments) AS BIGINT) AS comment_count
FROM p GROUP BY community
"""


# --- consumer -----------------------------------------------------------------------------


def classified(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus each message's parsed document (``_doc``) and ``kind``.

    Both are produced by a one-row generator, so every message is decoded exactly once: a
    later filter on ``kind`` stays above the generator instead of being pushed down with the
    decoding inlined into it (which would parse every message again).
    """
    # A repeated key is no fault: its last value counts. The session keeps the setting, as it must
    # hold whenever the result runs.
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = msg.parse_object(F.col("msg_value"))
    parsed = envelopes.select(*keep, doc.alias("_doc"))
    kind = msg.message_kind(F.col("_doc"))
    return parsed.select(*keep, F.inline(F.array(F.struct(F.col("_doc").alias("_doc"), kind.alias("kind")))))


def route(envelopes: DataFrame) -> DataFrame:
    """Decodes and classifies every message: ``msg_offset, kind, id, title, upvote, comment``."""
    kinds = classified(envelopes, ["msg_offset"])
    fields = msg.decoded_fields(F.col("_doc"), F.col("kind"))
    return kinds.select("msg_offset", "kind", *[col.alias(name) for name, col in fields.items()])


def comments(envelopes: DataFrame) -> DataFrame:
    """Only the comment messages: ``msg_offset, id, comment``."""
    return route(envelopes).filter(F.col("kind") == F.lit(msg.COMMENT)).select("msg_offset", "id", "comment")


def invalid_messages(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot be decoded or classified, with their raw bytes unchanged."""
    kinds = classified(envelopes, ["msg_offset", "part_no", "msg_value"])
    return kinds.filter(F.col("kind") == F.lit(msg.INVALID)).select("msg_offset", "part_no", "msg_value")


def display_lines(envelopes: DataFrame) -> DataFrame:
    """One console line per message: ``msg_offset, line``."""
    routed = route(envelopes)
    fields = {name: F.col(name) for name in ("id", "title", "upvote", "comment")}
    return routed.select("msg_offset", msg.display_line(F.col("kind"), F.col("msg_offset"), fields).alias("line"))


def consume(
    spark: SparkSession,
    topic: topics.Topic,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    show: bool = False,
    interval: str = "5 seconds",
) -> DataFrame:
    """Subscribes from the earliest message and lands one display line per message.

    A new checkpoint replays the whole topic; a reused one resumes without repeating lines.
    With ``show`` each micro-batch's lines are also printed as they arrive.
    """
    lines = display_lines(topics.subscribe(spark, topic))
    if show:
        runner.run_batches(lines, out_dir, checkpoint, available_now=available_now, interval=interval, show=True)
        return runner.batch_rows(spark, out_dir, lines.schema)
    runner.run_append(lines, out_dir, checkpoint, available_now=available_now, interval=interval)
    return spark.read.schema(lines.schema).parquet(out_dir)


CHECKED_SCHEMA = (
    "msg_offset bigint, part_no int, msg_value binary, kind string, id string, title string, upvote bigint, "
    "comment string, valid boolean"
)


def quarantine(envelopes: DataFrame, out_dir: str) -> dict:
    """Splits messages into decoded valid ones and a quarantine of invalid ones, in one pass.

    One table is written under ``out_dir``, partitioned by ``valid``: ``valid=true`` holds the
    decoded messages, ``valid=false`` the quarantine with the raw bytes unchanged (null stays
    null); both keep ``msg_offset``, ``part_no`` and ``msg_value``. Returns both counts,
    observed during the write.
    """
    kinds = classified(envelopes, ["msg_offset", "part_no", "msg_value"])
    fields = msg.decoded_fields(F.col("_doc"), F.col("kind"))
    valid = F.col("kind") != F.lit(msg.INVALID)
    rows = kinds.select(
        "msg_offset", "part_no", "msg_value", "kind", *[col.alias(name) for name, col in fields.items()], valid.alias("valid")
    )
    watched, seen = observe(
        rows, "feed_quarantine", {"valid": F.count_if(F.col("valid")), "invalid": F.count_if(~F.col("valid"))}
    )
    write_parquet(watched, out_dir, partition_by=["valid"])
    counts = {name: int(value) for name, value in seen.get.items()}
    if counts["invalid"]:
        log.warning("%d messages quarantined as invalid", counts["invalid"])
    return counts


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by ``quarantine``: ``msg_offset, part_no, msg_value``."""
    rows = spark.read.schema(CHECKED_SCHEMA).parquet(out_dir)
    return rows.filter("not valid").select("msg_offset", "part_no", "msg_value")


def accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decoded valid messages written by ``quarantine``."""
    return spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).filter("valid").drop("valid")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def route_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return route(read_messages(spark, folder))


def comments_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return comments(read_messages(spark, folder))


def latest_posts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return latest_posts(read_posts(spark, folder))


def community_activity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return community_activity(read_posts(spark, folder))


def fanout_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return feed_fanout(read_posts(spark, folder))


def quarantine_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Splits the recorded messages into good and quarantined folders; returns the quarantine."""
    out_dir = out_dir or run_dir(spark, "feed-quarantine")
    quarantine(read_messages(spark, folder), out_dir)
    return quarantined(spark, out_dir)


def consumer_job_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consumes the recorded topic as a stream from the earliest message; returns the lines."""
    out_dir = out_dir or run_dir(spark, "feed-consumer-job")
    return consume(spark, recorded_topic(spark, folder), f"{out_dir}/lines", f"{out_dir}/checkpoint")


def producer_job_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the newest ten ``programming`` posts to a topic folder under ``out_dir``."""
    out_dir = out_dir or run_dir(spark, "feed-producer-job")
    topic = topics.Topic(name="post-feed", folder=f"{out_dir}/topic")
    return publish_latest(read_posts(spark, folder), topic)


def round_trip(spark: SparkSession, posts: DataFrame, topic: topics.Topic, out_dir: str) -> DataFrame:
    """Publishes the producer's messages, consumes the topic from the start and classifies them.

    Returns ``id, kind, title, upvote, comment`` per message read back.
    """
    publish_latest(posts, topic)
    routed = route(topics.subscribe(spark, topic))
    runner.run_append(routed, f"{out_dir}/routed", f"{out_dir}/checkpoint")
    back = spark.read.schema(routed.schema).parquet(f"{out_dir}/routed")
    return back.select("id", "kind", "title", "upvote", "comment")


def round_trip_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "feed-round-trip")
    topic = topics.Topic(name="post-feed", folder=f"{out_dir}/topic")
    return round_trip(spark, read_posts(spark, folder), topic, out_dir)


# --- DuckDB statements of the results --------------------------------------------------------

ROUTE_SQL = """
WITH m AS (SELECT msg_offset, try(CAST(decode(msg_value) AS JSON)) AS j FROM feed_messages),
t AS (SELECT msg_offset, j, json_type(j) = 'OBJECT' AS is_obj,
             json_type(j, '$.id') AS t_id, json_type(j, '$.title') AS t_title,
             json_type(j, '$.upvote') AS t_up, json_type(j, '$.comment') AS t_comment FROM m),
k AS (SELECT *, CASE
        WHEN NOT coalesce(is_obj, false) THEN 'invalid'
        WHEN t_id IS NOT NULL AND t_comment IS NOT NULL THEN
             CASE WHEN t_id IN ('VARCHAR', 'NULL') AND t_comment IN ('VARCHAR', 'NULL') THEN 'comment' ELSE 'invalid' END
        WHEN t_id IS NOT NULL AND t_title IS NOT NULL AND t_up IS NOT NULL THEN
             CASE WHEN t_id IN ('VARCHAR', 'NULL') AND t_title IN ('VARCHAR', 'NULL')
                       AND t_up IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'post' ELSE 'invalid' END
        ELSE 'invalid' END AS kind FROM t)
SELECT msg_offset, kind,
       CASE WHEN kind <> 'invalid' THEN j ->> '$.id' END AS id,
       CASE WHEN kind = 'post' THEN j ->> '$.title' END AS title,
       CASE WHEN kind = 'post' THEN CAST(j ->> '$.upvote' AS BIGINT) END AS upvote,
       CASE WHEN kind = 'comment' THEN j ->> '$.comment' END AS comment
FROM k
"""

COMMENTS_SQL = f"""
SELECT msg_offset, id, comment FROM ({ROUTE_SQL.strip()}) WHERE kind = 'comment'
"""

QUARANTINE_SQL = f"""
SELECT f.msg_offset, f.part_no, f.msg_value FROM feed_messages f
JOIN ({ROUTE_SQL.strip()}) r ON f.msg_offset = r.msg_offset WHERE r.kind = 'invalid'
"""

CONSUMER_SQL = f"""
SELECT msg_offset, CASE kind
    WHEN 'comment' THEN 'Received comment for post ' || coalesce(id, 'None') || ': ' || coalesce(comment, 'None')
    WHEN 'post' THEN 'Received post: ID=' || coalesce(id, 'None') || ', Title=' || coalesce(title, 'None')
                     || ', Upvote=' || coalesce(CAST(upvote AS VARCHAR), 'None')
    ELSE 'Invalid message at offset ' || CAST(msg_offset AS VARCHAR) END AS line
FROM ({ROUTE_SQL.strip()})
"""

PRODUCER_POSTS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, title, score FROM p WHERE community = 'programming' ORDER BY created_at DESC, id LIMIT 10
"""

ROUND_TRIP_SQL = f"""
WITH p AS ({PRODUCER_POSTS_SQL.strip()})
SELECT id, 'post' AS kind, title, score AS upvote, CAST(NULL AS VARCHAR) AS comment FROM p
UNION ALL
SELECT id, 'comment', NULL, NULL, 'Interesting post about ' || title FROM p
"""
