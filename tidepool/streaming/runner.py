"""Running streaming queries: sources, sinks and reading back their final results.

Sinks are exactly-once across restarts: the Parquet file sink commits files through its
metadata log, and the batch sink overwrites the folder of a micro-batch when the batch is
replayed. Checkpoints belong on shared storage; a new checkpoint replays the source from the
start and a reused one resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Partition column of a batch sink's folder (names starting with "_" would be hidden from readers).
BATCH_COLUMN = "micro_batch"


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds ``<folder>/<name>.parquet``: a path, and a file pattern in it if needed.

    Streams read folders. A table stored as a folder of part files is that folder; a table in a
    single file is found by its name in the folder around it. A missing table is an error.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        raise FileNotFoundError(f"no table at {path}")
    return (path, None) if files.getFileStatus(place).isDirectory() else (folder, f"{name}.parquet")


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet`` as a stream with an explicit schema.

    Files are picked up oldest first; those that arrive later are read as they come.
    """
    path, pattern = table_files(spark, folder, name)
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every file arriving in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer, spark: SparkSession, state_partitions: int | None, path: str | None = None) -> StreamingQuery:
    """Starts a query, with ``state_partitions`` shuffle (and state store) partitions if given.

    A new checkpoint records the partition count of its stateful operators for good, so give one
    that suits the cluster the stream will grow into. The session's setting is the default and is
    changed only while the query starts.
    """
    current = spark.conf.get(SHUFFLE_PARTITIONS)
    if state_partitions:
        spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        if state_partitions:
            spark.conf.set(SHUFFLE_PARTITIONS, current)


def finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_append(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Appends every row of ``stream`` to a Parquet folder, exactly once across restarts.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running on a ``interval`` trigger and the caller owns the returned query.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = _start(trigger(writer, available_now, interval), stream.sparkSession, state_partitions, out_dir)
    return finish(query, available_now)


def print_rows(rows: DataFrame) -> None:
    """Prints every row; they come to the driver one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep=" | ")


def run_batches(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    available_now: bool = True,
    interval: str = "10 seconds",
    show: bool = False,
) -> StreamingQuery:
    """Writes what ``transform`` makes of every micro-batch, exactly once across restarts.

    Each micro-batch goes to its own folder under ``out_dir``; a batch replayed after a failure
    replaces what its own earlier attempt wrote. ``transform`` may aggregate: it sees a batch
    table, so no row is ever too late and no operator state is kept. ``batch_rows`` reads all
    micro-batches back. With ``show`` their rows are printed as well.
    """
    spark, schema = stream.sparkSession, transform(stream).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/{BATCH_COLUMN}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/{BATCH_COLUMN}={batch_id}"
        transform(batch).write.mode("overwrite").parquet(folder)
        if show:
            print_rows(batch.sparkSession.read.schema(schema).parquet(folder))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return finish(trigger(writer, available_now, interval).start(), available_now)


def batch_rows(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All rows that ``run_batches`` wrote."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(with_batch).parquet(out_dir).drop(BATCH_COLUMN)


def run_console(
    stream: DataFrame, checkpoint: str, mode: str = "append", available_now: bool = True, interval: str = "5 seconds"
) -> StreamingQuery:
    """Prints every micro-batch's rows as they arrive."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: print_rows(batch))
    return finish(trigger(writer, available_now, interval).start(), available_now)
