"""A table with one row per key that every micro-batch of a stream brings up to date.

Each micro-batch adds its own partial rows, and the table is what all partial rows merge to. Now and
then they are merged into a new version, so that reading the table doesn't slow down as the stream
goes on. A replayed micro-batch replaces its earlier attempt, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources import versions
from tidepool.streaming import runner


def merged(
    spark: SparkSession, out_dir: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], before: int | None = None
) -> DataFrame:
    """The table's present rows; with ``before``, those after the micro-batches below it."""
    start = versions.latest(spark, f"{out_dir}/merged", before)
    placed = T.StructType([*schema.fields, T.StructField(runner.BATCH_COLUMN, T.LongType())])
    rows = spark.read.schema(placed).parquet(f"{out_dir}/partials").filter(F.col(runner.BATCH_COLUMN) > (-1 if start is None else start))
    if before is not None:
        rows = rows.filter(F.col(runner.BATCH_COLUMN) < before)
    rows = rows.drop(runner.BATCH_COLUMN)
    return merge(rows if start is None else rows.unionByName(versions.read(spark, f"{out_dir}/merged", start)))


def keep(
    stream: DataFrame,
    out_dir: str,
    partial: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    interval: str = "10 seconds",
    merge_every: int = 100,
):
    """Runs ``stream`` into the table at ``out_dir``; starting again there resumes it.

    ``partial`` turns a micro-batch into rows that ``merge`` can combine, in any order and grouping.
    """
    spark, schema = stream.sparkSession, partial(stream).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/partials/{runner.BATCH_COLUMN}=-1")

    def update(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/{runner.BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            # Versions are numbered by the last micro-batch in them.
            rows = merged(batch.sparkSession, out_dir, schema, merge, before=batch_id + 1)
            if versions.latest(batch.sparkSession, f"{out_dir}/merged") != batch_id:
                versions.publish(rows, f"{out_dir}/merged", batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(update)
    return runner.finish(runner.trigger(writer, available_now, interval).start(), available_now)
