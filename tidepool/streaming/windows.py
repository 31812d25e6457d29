"""Event-time windows with watermarks: sliding and tumbling counts of events and flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def watermarked(df: DataFrame, time_column: str, delay: str | None) -> DataFrame:
    """Bounds streaming state: rows more than ``delay`` behind the latest event time are late.

    A no-op on batch DataFrames and when ``delay`` is None.
    """
    return df.withWatermark(time_column, delay) if delay and df.isStreaming else df


def window_counts(
    events: DataFrame,
    time_column: str,
    size: str,
    slide: str | None = None,
    distinct_of: str | None = None,
    sketch_lg_k: int | None = None,
    watermark: str | None = "10 minutes",
    distinct_name: str = "flight_count",
) -> DataFrame:
    """Events per epoch-aligned window ``[window_start, window_end)`` of ``size``.

    With ``slide`` the windows overlap (each event falls in size/slide windows). Only windows
    holding at least one event give a row. ``event_count`` counts every row; with
    ``distinct_of``, ``distinct_name`` counts distinct values of that column, exactly (a set
    per open window) or, with ``sketch_lg_k``, by an HLL sketch of at most 2^lg_k registers.
    The sketch keeps exact hash lists while a window holds few values, so small windows are
    counted exactly, and its size never grows past the bound however many values arrive.
    """
    df = watermarked(events, time_column, watermark)
    window = F.window(F.col(time_column), size, slide) if slide else F.window(F.col(time_column), size)
    names = ["event_count"] + ([distinct_name] if distinct_of else [])
    if distinct_of and not sketch_lg_k and not df.isStreaming:
        # Exact distinct counts on a batch: count (window, value) pairs first, then windows.
        # Both stages aggregate partially, so a window holding a large share of the rows never
        # gathers its values in one task.
        pairs = df.groupBy(window.alias("window"), F.col(distinct_of).alias("_value")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        counted = pairs.groupBy("window").agg(
            F.sum("_rows").cast("bigint").alias("event_count"),
            F.count("_value").cast("bigint").alias(distinct_name),
        )
    else:
        aggs: list[Column] = [F.count(F.lit(1)).alias("event_count")]
        if distinct_of:
            if sketch_lg_k:
                distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(distinct_of), sketch_lg_k))
            else:
                # A stream allows one aggregation in update mode: keep each open window's set.
                distinct = F.size(F.collect_set(F.col(distinct_of)))
            aggs.append(distinct.cast("bigint").alias(distinct_name))
        counted = df.groupBy(window.alias("window")).agg(*aggs)
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *names
    )
