"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.session import run_dir


def staged(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written to the cluster's shared folder, with the Parquet writer's ``options``, and read back.

    Later steps start from the files, so a lost executor never repeats the steps before them.
    """
    path = run_dir(df.sparkSession, label)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
