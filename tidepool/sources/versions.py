"""Tables that change in one step: every change writes a new version, and readers take the last complete one.

A run that fails leaves the table as it was. Earlier versions stay until somebody removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"version=(\d+)")


def versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions at ``path`` and whether each was written to its end."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return {}
    found = [status.getPath() for status in files.listStatus(place)]
    done = lambda folder: files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    return {int(match.group(1)): done(folder) for folder in found if (match := VERSION.fullmatch(folder.getName()))}


def latest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the last complete version, if any; with ``before``, of those below it."""
    return max((n for n, done in versions(spark, path).items() if done and (before is None or n < before)), default=None)


def read(spark: SparkSession, path: str, number: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={number}")


def publish(df: DataFrame, path: str, number: int | None = None) -> int:
    """Writes ``df`` as the next version of the table at ``path`` and returns its number.

    ``df`` may come from the table itself. A caller that repeats a step after a failure passes its own
    ``number``, which then replaces what the step wrote before.
    """
    given = number is not None
    number = number if given else max(versions(df.sparkSession, path), default=-1) + 1
    df.write.mode("overwrite" if given else "errorifexists").parquet(f"{path}/version={number}")
    return number
