"""Partial aggregates of micro-batches that add up to exact results.

Every micro-batch is aggregated on its own and its partials are stored; a batch aggregation
merges them. No row can be too late, no operator state is kept, and a restart repeats nothing.
This is exact because every partial here is mergeable: counts add, maxima take the maximum,
distinct keys are counted after grouping, and HLL sketches union.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def seconds(interval: str) -> int:
    """Seconds in an interval written like ``5 minutes`` or ``1 hour``."""
    match = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", interval)
    if not match:
        raise ValueError(f"unsupported interval: {interval!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def event_window_starts(time: Column, size: str, slide: str | None = None) -> Column:
    """Starts of every epoch-aligned window ``[start, start + size)`` containing ``time``.

    Windows start at every multiple of ``slide`` (``size`` when tumbling), so a time falls in
    size/slide windows.
    """
    size_us = seconds(size) * 1_000_000
    slide_us = seconds(slide or size) * 1_000_000
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    micros = F.unix_micros(time)
    base = micros - F.pmod(micros, F.lit(slide_us))
    return F.array(*[F.timestamp_micros(base - F.lit(k * slide_us)) for k in range(size_us // slide_us)])


def pane_key_partials(events: DataFrame, time: str, key: str, pane: str) -> DataFrame:
    """Rows per pane and key: ``pane_start, key, rows``.

    A pane is a tumbling slice of event time as wide as the windows' slide. Sliding windows are
    unions of consecutive panes, so one partial is kept per pane instead of one per window
    (size/slide times fewer), and the merge expands panes into windows.
    """
    panes = events.select(event_window_starts(F.col(time), pane)[0].alias("pane_start"), F.col(key).alias("key"))
    return panes.groupBy("pane_start", "key").agg(F.count(F.lit(1)).alias("rows"))


def _windows_of_panes(partials: DataFrame, size: str, slide: str, columns: list[str]) -> DataFrame:
    """Each pane partial once per window that contains the pane; ``place`` numbers these from 0."""
    starts = event_window_starts(F.col("pane_start"), size, slide)
    return partials.select(F.posexplode(starts).alias("place", "window_start"), *columns)


def _with_end(df: DataFrame, size: str, names: list[str]) -> DataFrame:
    return df.select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {seconds(size)} SECONDS")).alias("window_end"), *names
    )


def merge_pane_keys(partials: DataFrame, size: str, slide: str | None, distinct_name: str) -> DataFrame:
    """Final windows from ``pane_key_partials``: all rows and distinct non-null keys per window.

    In overlapping windows a key counts where it is new: in the windows of a pane that its previous pane
    isn't in. So partials meet those of their key once, not once per window, and a key has few of them
    however busy it is. The last aggregation is partial before its shuffle, so a busy window never
    gathers its keys in one task.
    """
    if slide in (None, size):
        keys = _windows_of_panes(partials, size, size, ["key", "rows"]).groupBy("window_start", "key").agg(F.sum("rows").alias("rows"))
        new = F.lit(True)
    else:
        of_key = Window.partitionBy("key").orderBy("pane_start")
        previous = partials.select("*", F.lag("pane_start").over(of_key).alias("previous"), F.row_number().over(of_key).alias("nth"))
        keys = _windows_of_panes(previous, size, slide, ["key", "rows", "previous", "nth"])
        # Rows without a time are in one window without a start, as often as others are in different ones.
        new = F.when(F.col("window_start").isNull(), (F.col("nth") == 1) & (F.col("place") == 0))
        new = new.otherwise(F.col("previous").isNull() | (F.col("previous") < F.col("window_start")))
    per_window = keys.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("event_count"), F.count_if(F.col("key").isNotNull() & new).alias(distinct_name)
    )
    return _with_end(per_window, size, ["event_count", distinct_name])


def pane_sketch_partials(events: DataFrame, time: str, key: str, pane: str, lg_k: int = 12) -> DataFrame:
    """Rows and an HLL sketch of ``key`` per pane."""
    panes = events.select(event_window_starts(F.col(time), pane)[0].alias("pane_start"), F.col(key))
    return panes.groupBy("pane_start").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(F.col(key), lg_k).alias("sketch")
    )


def merge_pane_sketches(partials: DataFrame, size: str, slide: str | None, estimate_name: str) -> DataFrame:
    """Final windows from ``pane_sketch_partials``: summed rows and the sketches' union estimate."""
    spread = _windows_of_panes(partials, size, slide or size, ["rows", "sketch"])
    per_window = spread.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias(estimate_name),
    )
    return _with_end(per_window, size, ["event_count", estimate_name])
