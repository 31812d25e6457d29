"""Rows of micro-batches in folders by spans of time, so that later batches find them without reading the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.streaming.runner import BATCH_COLUMN

SPAN_COLUMN = "span"
SPAN_SECONDS = 6 * 3600


def store(rows: DataFrame, time: str, out_dir: str, batch_id: int, reach: int) -> list[int]:
    """Adds a micro-batch's ``rows`` to their spans' folders; returns the spans within ``reach`` seconds of any row.

    A replayed micro-batch replaces what it wrote before.
    """
    span = lambda shift: F.floor((F.unix_micros(F.col(time)) / 1_000_000 + shift) / SPAN_SECONDS)
    placed = rows.withColumn(SPAN_COLUMN, span(0)).withColumn(BATCH_COLUMN, F.lit(batch_id))
    writer = placed.hint("rebalance", SPAN_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(SPAN_COLUMN, BATCH_COLUMN).parquet(out_dir)
    near = rows.select(F.explode(F.sequence(span(-reach), span(reach)))).distinct()
    return sorted(row[0] for row in near.collect())


def read(
    spark: SparkSession, out_dir: str, schema: T.StructType, spans: list[int], before: int | None = None, only: int | None = None
) -> DataFrame:
    """Stored rows of ``spans``, from micro-batches ``before`` the given one or from ``only`` one."""
    root = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [f"{out_dir}/{SPAN_COLUMN}={span}" for span in spans]
    paths = [path for path in paths if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path))]
    if not paths:
        return spark.createDataFrame([], schema)
    placed = T.StructType([*schema.fields, *[T.StructField(c, T.LongType()) for c in (SPAN_COLUMN, BATCH_COLUMN)]])
    rows = spark.read.schema(placed).option("basePath", out_dir).parquet(*paths)
    wanted = F.col(BATCH_COLUMN) == only if only is not None else F.col(BATCH_COLUMN) < before
    return rows.filter(wanted).select(*schema.names)


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty where nothing has been written yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
