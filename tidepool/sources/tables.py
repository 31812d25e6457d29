"""Named Parquet tables kept side by side in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scans one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Loads related tables as one named set; nothing is read until an action runs."""
    return {name: read_table(spark, folder, name) for name in names}
