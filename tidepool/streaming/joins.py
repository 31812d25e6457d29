"""Stream joins: enrichment from a static table and time-bounded pairing of two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.streaming.partials import seconds
from tidepool.streaming.windows import watermarked


def enrich(events: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join of events to a static table on ``key``; unmatched events get nulls.

    Spark broadcasts the static side when it is small; this join keeps no state.
    """
    return events.join(dimension, key, "left")


def pair_all_within(
    left: DataFrame, right: DataFrame, key_left: str, key_right: str, time_left: str, time_right: str, within: str
) -> DataFrame:
    """``pair_within`` for batch tables, complete however late rows arrived.

    Time is cut into slots as wide as ``within``, and each right row is also offered to the slot
    before its own, so the join's keys hold a slot's rows and not a key's whole history.
    """
    slot = lambda time: F.floor(F.unix_micros(F.col(time)) / (seconds(within) * 1_000_000))
    left = left.withColumn("_slot", slot(time_left))
    right = right.withColumn("_offered", F.explode(F.array(slot(time_right), slot(time_right) - 1)))
    times = F.col(time_right).between(F.col(time_left), F.col(time_left) + F.expr(f"INTERVAL {within}"))
    same = (F.col(key_left) == F.col(key_right)) & (F.col("_slot") == F.col("_offered"))
    return left.join(right, same & times, "inner").drop("_slot", "_offered")


def pair_within(
    left: DataFrame,
    right: DataFrame,
    key_left: str,
    key_right: str,
    time_left: str,
    time_right: str,
    within: str,
    watermark: str | None = "10 minutes",
) -> DataFrame:
    """Inner join pairing rows with equal keys where ``time_left <= time_right <= time_left + within``.

    On streams both sides carry a watermark, so the join state for a row is dropped once no
    partner can arrive for it any more.
    """
    left = watermarked(left, time_left, watermark)
    right = watermarked(right, time_right, watermark)
    cond = (
        (F.col(key_left) == F.col(key_right))
        & (F.col(time_right) >= F.col(time_left))
        & (F.col(time_right) <= F.col(time_left) + F.expr(f"INTERVAL {within}"))
    )
    return left.join(right, cond, "inner")


def pair_arriving_within(
    left: DataFrame,
    right: DataFrame,
    key_left: str,
    key_right: str,
    time_left: str,
    time_right: str,
    within: str,
    arrival_left: str,
    arrival_right: str,
    wait: str,
) -> DataFrame:
    """``pair_within`` for streams with rows of any age: both sides wait up to ``wait`` for a partner to arrive.

    The watermarks are on arrival times, which advance with the stream, so no row is too old when it
    comes and each one is dropped from the state once ``wait`` has passed.
    """
    left = watermarked(left, arrival_left, "1 second")
    right = watermarked(right, arrival_right, "1 second")
    interval = F.expr(f"INTERVAL {wait}")
    times = F.col(time_right).between(F.col(time_left), F.col(time_left) + F.expr(f"INTERVAL {within}"))
    arrivals = F.col(arrival_right).between(F.col(arrival_left) - interval, F.col(arrival_left) + interval)
    return left.join(right, (F.col(key_left) == F.col(key_right)) & times & arrivals, "inner")
