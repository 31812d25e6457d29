"""Flight results kept up to date by one stream, with their new and changed rows shown as they come.

Every micro-batch is stored, and each result then gets a table of the rows that the batch adds or
changes. What a change needs from earlier batches is read from folders by time, so no operator state is
kept, no row is too late, and a replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.plans import flights
from tidepool.session import run_dir
from tidepool.streaming import partials, runner, spans

#: Results that only grow, and those whose rows change, with what identifies a row.
GROWING = ["flights_status_today", "flights_canceled", "flights_airport_enrich", "flights_scheduled_active_pairs"]
CHANGING = {"flights_sliding_count": "window_start", "flights_landed_per_minute": "window_start"}
#: Window size and slide of the changing results.
WINDOWS = {"flights_sliding_count": ("5 minutes", "1 minute"), "flights_landed_per_minute": ("1 minute", None)}


def new_pairs(events: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Pairs with at least one partner in this micro-batch; ``events`` are stored for later partners."""
    arrived = events.filter(F.col("status").isin("scheduled", "active"))
    nearby = spans.store(arrived, "event_time", out_dir, batch_id, partials.seconds("1 hour"))
    earlier = spans.read(events.sparkSession, out_dir, arrived.schema, nearby, before=batch_id)
    pairs = flights.event_pairs(arrived, arrived.unionByName(earlier)).unionAll(flights.event_pairs(earlier, arrived))
    return pairs.select(*flights.PAIR_COLUMNS)


def changed_windows(found: DataFrame, size: str, slide: str | None, out_dir: str, batch_id: int) -> DataFrame:
    """Counts, over all micro-batches so far, of the windows that this batch's pane partials ``found`` fall in."""
    nearby = spans.store(found, "pane_start", out_dir, batch_id, partials.seconds(size))
    stored = spans.read(found.sparkSession, out_dir, found.schema, nearby, before=batch_id + 1)
    starts = F.explode(partials.event_window_starts(F.col("pane_start"), size, slide)).alias("window_start")
    touched = spans.read(found.sparkSession, out_dir, found.schema, nearby, only=batch_id).select(starts).distinct()
    return flights.merge_flight_windows(stored, size, slide).join(touched, "window_start", "left_semi")


def updates(events: DataFrame, airports: DataFrame, out_dir: str, batch_id: int) -> dict[str, DataFrame]:
    """Per result, the rows that a micro-batch of ``events`` adds or changes."""
    panes = {"flights_sliding_count": flights.sliding_count_partials, "flights_landed_per_minute": flights.landed_partials}
    return {
        "flights_status_today": flights.status_on(events),
        "flights_canceled": flights.with_status(events),
        "flights_airport_enrich": flights.airport_enrich(events, airports),
        "flights_scheduled_active_pairs": new_pairs(events, f"{out_dir}/partners", batch_id),
    } | {name: changed_windows(panes[name](events), *WINDOWS[name], f"{out_dir}/panes/{name}", batch_id) for name in CHANGING}


def keep_up_to_date(
    events: DataFrame, airports: DataFrame, out_dir: str, available_now: bool = True, interval: str = "10 seconds", show: bool = False
):
    """Runs the stream of ``events`` and stores each micro-batch's changes under ``out_dir/results/<name>``.

    With ``show`` every new and changed row is printed too, after its result's name. Starting again on
    the same ``out_dir`` resumes after the last finished micro-batch.
    """
    spark = events.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{out_dir}/arrived/{runner.BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        rows = spark.read.schema(schemas.FLIGHT_EVENTS).parquet(arrived)
        for name, changes in updates(rows, airports, out_dir, batch_id).items():
            folder = f"{out_dir}/results/{name}/{runner.BATCH_COLUMN}={batch_id}"
            changes.write.mode("overwrite").parquet(folder)
            if show:
                runner.print_rows(spark.read.schema(changes.schema).parquet(folder).select(F.lit(name), "*"))

    writer = events.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(update)
    return runner.finish(runner.trigger(writer, available_now, interval).start(), available_now)


def row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``result`` and the ``row_count`` of its present rows, for all six results."""

    def counted(name: str) -> DataFrame:
        key = CHANGING.get(name)
        folder = f"{out_dir}/results/{name}"
        schema = f"{key or 'flight_id'} {'timestamp' if key else 'bigint'}, {runner.BATCH_COLUMN} bigint"
        rows = spans.read_if_any(spark, folder, schema)
        return rows.agg((F.count_distinct(key) if key else F.count("*")).alias("row_count")).select(F.lit(name).alias("result"), "row_count")

    return reduce(DataFrame.unionAll, [counted(name) for name in (*GROWING, *CHANGING)])


def job_from_tables(
    spark: SparkSession, folder: str, out_dir: str | None = None, show: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps all six results up to date over the stream of events; returns their final row counts."""
    out_dir = out_dir or run_dir(spark, "flights-live")
    events = flights.event_stream(spark, folder, max_files_per_trigger)
    keep_up_to_date(events, flights.read_airports(spark, folder), out_dir, show=show)
    return row_counts(spark, out_dir)
