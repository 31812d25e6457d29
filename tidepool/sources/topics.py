"""Message topics: publish rows as messages and subscribe to them as a stream.

A topic is either a Kafka topic (when bootstrap servers are given and the Kafka connector is on
the classpath) or a folder of Parquet message files, which stands in for a broker where none is
reachable. Both sides use one envelope, the columns of a Kafka record under stable names:

``topic, part_no, msg_offset, publish_time, msg_key, msg_value``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import FEED_MESSAGES

ENVELOPE = FEED_MESSAGES
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


@dataclass(frozen=True)
class Topic:
    """Where messages go. ``servers`` selects Kafka; otherwise ``folder`` holds the messages.

    ``glob`` narrows a folder to matching file names, so a recorded topic can share a folder
    with other files.
    """

    name: str
    servers: str | None = None
    folder: str | None = None
    glob: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def next_offset(spark: SparkSession, topic: Topic) -> int:
    """The offset after the last message of a folder topic; 1 for a new one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(topic.folder)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return 1
    return (read_all(spark, topic).agg(F.max("msg_offset")).first()[0] or 0) + 1


def publish(messages: DataFrame, topic: Topic, seq: Column | None = None) -> int | None:
    """Publishes rows holding ``msg_value`` (binary) and optionally ``msg_key`` (binary).

    Messages are unkeyed unless ``msg_key`` is given. Kafka's sink flushes each task's producer
    before the task ends, so when this returns every message has been sent (at least once).
    A folder topic appends one Parquet file per task. Offsets go on from the last message there:
    ``seq`` numbers the new messages from 1 in publishing order; without it, numbers only grow.
    Returns the first new offset of a folder topic. One producer writes to a folder at a time.
    """
    key = messages["msg_key"] if "msg_key" in messages.columns else F.lit(None).cast("binary")
    if topic.is_kafka:
        (
            messages.select(key.alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .save()
        )
        return None
    if topic.folder is None:
        raise ValueError("a topic needs either Kafka servers or a folder")
    first = next_offset(messages.sparkSession, topic)
    offset = F.lit(first) + (seq.cast("bigint") - 1 if seq is not None else F.monotonically_increasing_id())
    envelope = messages.select(
        F.lit(topic.name).alias("topic"),
        F.lit(0).alias("part_no"),
        offset.alias("msg_offset"),
        F.current_timestamp().alias("publish_time"),
        key.alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
    )
    envelope.write.mode("append").parquet(topic.folder)
    return first


def publish_stream(
    messages: DataFrame, topic: Topic, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"
):
    """Publishes a stream of rows holding ``msg_value`` (and optionally ``msg_key``) continuously.

    The checkpoint records which input has been published; delivery is at least once.
    """
    key = messages["msg_key"] if "msg_key" in messages.columns else F.lit(None).cast("binary")
    if topic.is_kafka:
        writer = (
            messages.select(key.alias("key"), F.col("msg_value").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        query = writer.start()
    else:
        writer = messages.writeStream.option("checkpointLocation", checkpoint)
        writer = writer.foreachBatch(lambda batch, _: publish(batch, topic) and None)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def subscribe(
    spark: SparkSession,
    topic: Topic,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of envelopes, starting from the earliest message.

    Offsets are tracked by the streaming query's checkpoint: a new checkpoint replays the whole
    topic, a reused one resumes where it stopped. No order is promised across partitions. The
    two limits bound the size of one micro-batch (Kafka offsets, or files of a folder topic),
    so replaying a long topic does not build one huge first batch.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.load()
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("part_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("publish_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
    reader = spark.readStream.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.folder)


def read_all(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently in the topic, as a batch DataFrame of envelopes."""
    if topic.is_kafka:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("part_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("publish_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
    reader = spark.read.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.folder)
