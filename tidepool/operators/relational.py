"""Filters, counts, joins and top-k selections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_as(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Selects columns under new names (``{new_name: existing_column}``), in that order."""
    return df.select(*[F.col(old).alias(new) for new, old in columns.items()])


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows where every column equals its value exactly; a null never matches."""
    cond = F.lit(True)
    for column, value in conditions.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def filter_threshold(df: DataFrame, column: str, bound: Any, above: bool = True) -> DataFrame:
    """Strictly greater than ``bound`` (or strictly less when ``above`` is false); null fails."""
    col = F.col(column)
    return df.filter(col > F.lit(bound) if above else col < F.lit(bound))


def filter_between(df: DataFrame, column: str, low: Any, high: Any) -> DataFrame:
    """``low <= column <= high``, both ends included; null fails."""
    return df.filter(F.col(column).between(F.lit(low), F.lit(high)))


def exclude_keys(df: DataFrame, column: str, keys: Iterable[Any]) -> DataFrame:
    """Drops rows whose key is one of ``keys``; rows with a null key stay."""
    keys = list(keys)
    if not keys:
        return df
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(keys))


def exclude_key_table(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drops rows whose key appears in the ``keys`` table (an anti join on distinct keys).

    Rows with a null key stay, as a null never matches.
    """
    distinct_keys = keys.select(F.col(column)).filter(F.col(column).isNotNull()).distinct()
    return df.join(distinct_keys, column, "left_anti")


def derive_when(df: DataFrame, name: str, condition: Column, value: Column, otherwise: Column | None = None) -> DataFrame:
    """Adds (or replaces) ``name``: ``value`` where ``condition`` holds, else ``otherwise``.

    ``otherwise`` defaults to the existing column ``name``, so rows not meeting the condition
    keep their value.
    """
    fallback = otherwise if otherwise is not None else (F.col(name) if name in df.columns else F.lit(None))
    return df.withColumn(name, F.when(condition, value).otherwise(fallback))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drops rows where any of ``columns`` is null."""
    return df.na.drop(how="any", subset=columns)


def dataset_stats(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of top-level columns (nested fields not counted)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def count_where(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """One row with the number of rows meeting ``predicate`` (0 when none do)."""
    return df.filter(predicate).agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key; a null key is its own group. Counted partially before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def latest_copy(df: DataFrame, keys: list[str], version: str | Column) -> DataFrame:
    """One row per key: the copy with the largest ``version``.

    ``max_by`` is aggregated partially on each input partition, so a key with many copies
    never gathers all of them in one task.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in others]).select(*df.columns)


def top_rows(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most k rows
    per partition, so the input is never fully sorted.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *df.columns)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1 to k.

    A ``row_number() <= k`` filter lets Spark keep only k rows per group on each partition
    before the shuffle, so a very large group ships at most k rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def first_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row in a total ``order``; no row for empty input."""
    return df.orderBy(*order).limit(1)
