"""Flight status stream: projections, filters, event-time windows and joins over flight events.

``flight_events`` arrives in ingest order; each row is one status event of one flight. Every
operator here takes a batch or a streaming DataFrame. The ``*_from_tables`` entry points read
the table as a stream, run the query until the stream is drained (``availableNow``) into an
exactly-once sink under a run folder, and return the sink's final result.

The aggregating queries count every row however late it arrives: each micro-batch is aggregated
on its own and a batch merge of the stored partials gives the final result (see
``tidepool.streaming.partials``). The scheduled/active pairs are found among the landed events.

The plain operators (``sliding_counts``, ``landed_per_minute``, ...) compute the same results in
one aggregation with an event-time watermark, for batch input or for streams where dropping rows
later than the watermark is acceptable.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.functions.dates import utc_date
from tidepool.session import run_dir
from tidepool.sources.tables import read_table
from tidepool.streaming import joins, partials, runner
from tidepool.streaming.windows import watermarked, window_counts

EVENTS = "flight_events"
AIRPORTS = "airports"
WATERMARK = "10 minutes"
EVENT_COLUMNS = [f.name for f in schemas.FLIGHT_EVENTS.fields]


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The flight events table as a stream, in file order, with its explicit schema."""
    return runner.table_stream(spark, folder, EVENTS, schemas.FLIGHT_EVENTS, max_files_per_trigger)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.FLIGHT_EVENTS).parquet(f"{folder.rstrip('/')}/{EVENTS}.parquet")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AIRPORTS)


# --- stateless operators ------------------------------------------------------------------


def status_on(events: DataFrame, as_of: datetime.date | str | None = None) -> DataFrame:
    """Status of flights departing on ``as_of``, one row per event.

    By default that is today: the UTC date on which an event arrived, so it moves on with the stream.
    """
    day = utc_date(F.col("ingest_time")) if as_of is None else F.lit(as_of).cast("date")
    return events.filter(F.col("departure_date") == day).select(
        "flight_id", "flight_number", "status", "event_time"
    )


def with_status(events: DataFrame, status: str = "canceled") -> DataFrame:
    """Events whose status equals ``status`` exactly, all columns unchanged."""
    return events.filter(F.col("status") == F.lit(status))


def airport_enrich(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Every event with its departure airport's code and name (null when unknown)."""
    dimension = airports.select("airport_id", "iata_code", "airport_name")
    return joins.enrich(events, dimension, "airport_id").select(*EVENT_COLUMNS, "iata_code", "airport_name")


# --- stateful operators -------------------------------------------------------------------


def sliding_counts(events: DataFrame, size: str = "5 minutes", slide: str = "1 minute", watermark: str = WATERMARK) -> DataFrame:
    """Events and distinct flights in sliding windows (each event falls in size/slide windows)."""
    return window_counts(events, "event_time", size, slide, distinct_of="flight_id", watermark=watermark)


def sliding_distinct_approx(
    events: DataFrame, size: str = "5 minutes", slide: str = "1 minute", lg_k: int = 12, watermark: str = WATERMARK
) -> DataFrame:
    """Sliding windows with an exact event count and a bounded sketch of distinct flights.

    With ``lg_k`` 12 a window's state is a few kilobytes and the estimate's relative standard
    error about 1.6% once the window is large; small windows are counted exactly.
    """
    return window_counts(
        events,
        "event_time",
        size,
        slide,
        distinct_of="flight_id",
        sketch_lg_k=lg_k,
        watermark=watermark,
        distinct_name="flight_estimate",
    )


def landed_per_minute(
    events: DataFrame, status: str = "landed", size: str = "1 minute", watermark: str = WATERMARK
) -> DataFrame:
    """Events with ``status`` and their distinct flights in tumbling windows of ``size``."""
    return window_counts(with_status(events, status), "event_time", size, distinct_of="flight_id", watermark=watermark)


PAIR_COLUMNS = ["flight_id", "scheduled_event_id", "active_event_id", "scheduled_time", "active_time"]


def event_pairs(
    first: DataFrame, second: DataFrame, within: str = "1 hour", watermark: str = WATERMARK, wait: str | None = None
) -> DataFrame:
    """``scheduled`` events of ``first`` with ``active`` events of ``second`` up to ``within`` later, and both arrival times.

    On streams the join keeps each side's rows until the watermark on event time passes their time
    bound. With ``wait`` the watermark is on arrival time instead: partners that arrive up to ``wait``
    apart meet, however late they are, and rows are kept for no longer than that.
    """
    side = lambda events, status: with_status(events, status).select(
        F.col("flight_id").alias(f"{status}_flight"),
        F.col("event_id").alias(f"{status}_event_id"),
        F.col("event_time").alias(f"{status}_time"),
        F.col("ingest_time").alias(f"{status}_arrival"),
    )
    scheduled, active = side(first, "scheduled"), side(second, "active")
    columns = "scheduled_flight", "active_flight", "scheduled_time", "active_time", within
    if not first.isStreaming:
        pairs = joins.pair_all_within(scheduled, active, *columns)
    elif wait is None:
        pairs = joins.pair_within(scheduled, active, *columns, watermark)
    else:
        pairs = joins.pair_arriving_within(scheduled, active, *columns, "scheduled_arrival", "active_arrival", wait)
    return pairs.select(F.col("scheduled_flight").alias("flight_id"), *PAIR_COLUMNS[1:], "scheduled_arrival", "active_arrival")


def scheduled_active_pairs(events: DataFrame, within: str = "1 hour", watermark: str = WATERMARK) -> DataFrame:
    """Each flight's ``scheduled`` event paired with its ``active`` events up to ``within`` later.

    On a batch table every pair is found. On a stream a row later than the watermark can miss its
    partner; ``late_tolerant_pairs`` delivers those too.
    """
    return event_pairs(events, events, within, watermark).select(*PAIR_COLUMNS)


def late_tolerant_pairs(
    spark: SparkSession, folder: str, out_dir: str, within: str = "1 hour", wait: str = "5 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """All scheduled/active pairs, with how long their partners waited for each other.

    The stream delivers pairs whose partners arrive up to ``wait`` apart to ``out_dir/live`` and holds
    no row for longer. A batch pass over the stored events adds what it has not delivered: pairs that
    waited longer, and those of rows that arrived out of order. Running it again on the same
    ``out_dir`` resumes the stream. ``waited_seconds`` is rounded down; ``in_wait`` tells whether the
    time between both arrivals is at most ``wait``.
    """
    stream = event_stream(spark, folder, max_files_per_trigger)
    live = event_pairs(stream, stream, within, wait=wait)
    partitions = spark.sparkContext.defaultParallelism
    runner.run_append(live, f"{out_dir}/live", f"{out_dir}/checkpoint", state_partitions=partitions)
    delivered = spark.read.schema(live.schema).parquet(f"{out_dir}/live").select(*live.columns)
    events = read_events(spark, folder)
    pairs = delivered.unionAll(event_pairs(events, events, within).exceptAll(delivered))
    micros = F.abs(F.unix_micros("active_arrival") - F.unix_micros("scheduled_arrival"))
    waited = F.floor(micros / 1_000_000).cast("bigint").alias("waited_seconds")
    return pairs.select(*PAIR_COLUMNS, waited, (micros <= partials.seconds(wait) * 1_000_000).alias("in_wait"))


def canceled_by_airport(events: DataFrame, airports: DataFrame, status: str = "canceled") -> DataFrame:
    """Distinct canceled flights per departure day and airport, with the airport's code."""
    codes = airports.select("airport_id", "iata_code")
    rows = with_status(events, status).join(codes, "airport_id", "left")
    return merge_canceled_by_airport(rows)


def current_status(events: DataFrame) -> DataFrame:
    """The latest event of every flight (latest event time, ties to the larger event id)."""
    latest = events.groupBy("flight_id").agg(
        F.max(F.struct("event_time", "event_id", "status")).alias("latest")
    )
    return latest.select(
        "flight_id",
        F.col("latest.status").alias("status"),
        F.col("latest.event_time").alias("event_time"),
        F.col("latest.event_id").alias("event_id"),
    )


# --- partial aggregates of micro-batches and their merges -----------------------------------


def sliding_count_partials(events: DataFrame, slide: str = "1 minute") -> DataFrame:
    """Rows per one-slide pane and flight; merge with ``merge_flight_windows``."""
    return partials.pane_key_partials(events, "event_time", "flight_id", slide)


def landed_partials(events: DataFrame, status: str = "landed", size: str = "1 minute") -> DataFrame:
    """Rows with ``status`` per tumbling window and flight."""
    return partials.pane_key_partials(with_status(events, status), "event_time", "flight_id", size)


def merge_flight_windows(found: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Final ``window_start, window_end, event_count, flight_count`` from pane partials."""
    return partials.merge_pane_keys(found, size, slide, "flight_count")


def sliding_sketch_partials(events: DataFrame, slide: str = "1 minute", lg_k: int = 12) -> DataFrame:
    """Rows and an HLL sketch of flights per one-slide pane."""
    return partials.pane_sketch_partials(events, "event_time", "flight_id", slide, lg_k)


def canceled_by_airport_partials(events: DataFrame, airports: DataFrame, status: str = "canceled") -> DataFrame:
    """Distinct canceled flights with their departure day, airport and its code."""
    codes = airports.select("airport_id", "iata_code")
    rows = with_status(events, status).join(codes, "airport_id", "left")
    return rows.select("departure_date", "airport_id", "iata_code", "flight_id").distinct()


def merge_canceled_by_airport(found: DataFrame) -> DataFrame:
    flights_seen = found.select("departure_date", "airport_id", "iata_code", "flight_id").distinct()
    counted = flights_seen.groupBy("departure_date", "airport_id", "iata_code").agg(
        F.count("flight_id").cast("bigint").alias("canceled_flights")
    )
    return counted.select("departure_date", "airport_id", "iata_code", "canceled_flights")


def current_status_partials(events: DataFrame) -> DataFrame:
    """The latest event of every flight in a micro-batch."""
    return events.groupBy("flight_id").agg(F.max(F.struct("event_time", "event_id", "status")).alias("latest"))


def merge_current_status(found: DataFrame) -> DataFrame:
    latest = found.groupBy("flight_id").agg(F.max("latest").alias("latest"))
    return latest.select("flight_id", "latest.status", "latest.event_time", "latest.event_id")


# --- running the stream to its final result ----------------------------------------------


def _drain_append(spark: SparkSession, stream: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    runner.run_append(stream, f"{out_dir}/output", f"{out_dir}/checkpoint", partition_by=partition_by)
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/output").select(*stream.columns)


def _drain_partials(
    spark: SparkSession, folder: str, out_dir: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregates every micro-batch of the events; returns all partials.

    The watermark only marks how far event time has come: without operator state it drops nothing.
    """
    stream = watermarked(event_stream(spark, folder), "event_time", WATERMARK)
    runner.run_batches(stream, f"{out_dir}/partials", f"{out_dir}/checkpoint", aggregate)
    return runner.batch_rows(spark, f"{out_dir}/partials", aggregate(read_events(spark, folder)).schema)


def status_today_from_tables(
    spark: SparkSession, folder: str, out_dir: str | None = None, as_of: datetime.date | str | None = None
) -> DataFrame:
    """Status of flights departing on ``as_of`` (default: the day of arrival), drained from the stream."""
    out_dir = out_dir or run_dir(spark, "flights-status-today")
    return _drain_append(spark, status_on(event_stream(spark, folder), as_of), out_dir)


def canceled_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None, status: str = "canceled") -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-canceled")
    return _drain_append(spark, with_status(event_stream(spark, folder), status), out_dir)


def airport_enrich_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-airport-enrich")
    stream = airport_enrich(event_stream(spark, folder), read_airports(spark, folder))
    return _drain_append(spark, stream, out_dir)


def scheduled_active_pairs_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-scheduled-active-pairs")
    return late_tolerant_pairs(spark, folder, out_dir).select(*PAIR_COLUMNS)


def late_tolerant_pairs_from_tables(
    spark: SparkSession, folder: str, out_dir: str | None = None, wait: str = "5 hours"
) -> DataFrame:
    """Scheduled/active pairs with the time their partners waited, rows arriving hours late included."""
    return late_tolerant_pairs(spark, folder, out_dir or run_dir(spark, "flights-late-tolerant-pairs"), wait=wait)


def sliding_counts_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-sliding-counts")
    return merge_flight_windows(_drain_partials(spark, folder, out_dir, sliding_count_partials), "5 minutes", "1 minute")


def sliding_distinct_approx_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-sliding-distinct-approx")
    found = _drain_partials(spark, folder, out_dir, sliding_sketch_partials)
    return partials.merge_pane_sketches(found, "5 minutes", "1 minute", "flight_estimate")


def landed_per_minute_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-landed-per-minute")
    return merge_flight_windows(_drain_partials(spark, folder, out_dir, landed_partials), "1 minute")


def canceled_by_airport_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-canceled-by-airport")
    airports = read_airports(spark, folder)
    found = _drain_partials(spark, folder, out_dir, lambda events: canceled_by_airport_partials(events, airports))
    return merge_canceled_by_airport(found)


def current_status_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "flights-current-status")
    return merge_current_status(_drain_partials(spark, folder, out_dir, current_status_partials))


def ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, files_per_date: int = 8):
    """Lands every event in a Parquet folder partitioned by departure date, exactly once.

    Repeated and late events are kept. Restarting on the same checkpoint neither repeats nor
    loses a row. Each micro-batch is shuffled so that up to ``files_per_date`` tasks write one
    date: no task writes a whole busy date, and no date gets a file from every task.
    """
    spread = F.pmod(F.hash("event_id"), F.lit(files_per_date))
    rows = stream.repartition(F.col("departure_date"), spread)
    return runner.run_append(rows, out_dir, checkpoint, partition_by=["departure_date"], available_now=available_now)


def ingest_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lands the events table under ``out_dir`` and returns the landed folder's content."""
    out_dir = out_dir or run_dir(spark, "flights-ingest")
    ingest(event_stream(spark, folder), f"{out_dir}/landed", f"{out_dir}/checkpoint")
    return spark.read.schema(schemas.FLIGHT_EVENTS).parquet(f"{out_dir}/landed").select(*EVENT_COLUMNS)


# Lifecycle of a flight's statuses: one scheduled event first, then either canceled, or active
# events possibly ending in landed or diverted.
LIFECYCLE_STATUSES = ("scheduled", "active", "canceled", "landed", "diverted")


def lifecycle_checks(events: DataFrame) -> DataFrame:
    """Flights whose events break the status lifecycle, with the problems found.

    Statuses are compared trimmed and lower-cased (``' Active'`` is ``active``). Problems:
    ``no_scheduled``; ``scheduled_not_first`` (an event precedes the first scheduled one);
    ``canceled_and_flown`` (canceled plus active, landed or diverted); ``event_after_end`` (a
    scheduled or active event after the first canceled, landed or diverted one);
    ``several_scheduled`` (different scheduled events); ``ended_without_active`` (landed or
    diverted, never active); ``landed_and_diverted``; ``unknown_status`` (null or another value). One aggregation per flight, partial before
    its shuffle. Flights without problems give no row.
    """
    norm = F.lower(F.trim(F.col("status")))
    terminal = norm.isin("canceled", "landed", "diverted")
    open_status = norm.isin("scheduled", "active")
    per_flight = events.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(norm == "scheduled").alias("_scheduled"),
        F.count_if(norm == "canceled").alias("_canceled"),
        F.count_if(norm.isin("active", "landed", "diverted")).alias("_flown"),
        F.count_if(norm == "active").alias("_active"),
        F.count_if(norm == "landed").alias("_landed"),
        F.count_if(norm == "diverted").alias("_diverted"),
        F.min(F.when(norm == "scheduled", F.col("event_id"))).alias("_least_scheduled"),
        F.max(F.when(norm == "scheduled", F.col("event_id"))).alias("_most_scheduled"),
        F.count_if(F.coalesce(~norm.isin(*LIFECYCLE_STATUSES), F.lit(True))).alias("_unknown"),
        F.min("event_time").alias("_first"),
        F.min(F.when(norm == "scheduled", F.col("event_time"))).alias("_first_scheduled"),
        F.max(F.when(open_status, F.col("event_time"))).alias("_last_open"),
        F.min(F.when(terminal, F.col("event_time"))).alias("_first_end"),
    )
    problems = F.array(
        F.when(F.col("_scheduled") == 0, F.lit("no_scheduled")),
        F.when(F.col("_first_scheduled") > F.col("_first"), F.lit("scheduled_not_first")),
        F.when((F.col("_canceled") > 0) & (F.col("_flown") > 0), F.lit("canceled_and_flown")),
        F.when(F.col("_last_open") > F.col("_first_end"), F.lit("event_after_end")),
        F.when(F.col("_least_scheduled") < F.col("_most_scheduled"), F.lit("several_scheduled")),
        F.when((F.col("_landed") + F.col("_diverted") > 0) & (F.col("_active") == 0), F.lit("ended_without_active")),
        F.when((F.col("_landed") > 0) & (F.col("_diverted") > 0), F.lit("landed_and_diverted")),
        F.when(F.col("_unknown") > 0, F.lit("unknown_status")),
    )
    found = per_flight.select("flight_id", "event_count", F.array_compact(problems).alias("_problems"))
    return found.filter(F.size("_problems") > 0).select(
        "flight_id", "event_count", F.array_join("_problems", ",").alias("problems")
    )


def lifecycle_checks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_checks(read_events(spark, folder))


def arrival_delays(events: DataFrame) -> DataFrame:
    """Events per whole minute of arrival delay (``ingest_time`` minus ``event_time``).

    Shows how late events really arrive, which is what a watermark delay should be chosen from.
    Negative delays (clock skew) are kept as they are.
    """
    delay = F.floor((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(60_000_000))
    return events.groupBy(delay.cast("bigint").alias("delay_minutes")).agg(F.count(F.lit(1)).alias("event_count"))


def arrival_delays_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_delays(read_events(spark, folder))


# --- DuckDB statements of the final results ----------------------------------------------

CANCELED_SQL = "SELECT * FROM flight_events WHERE status = 'canceled'"

AIRPORT_ENRICH_SQL = """
SELECT e.*, a.iata_code, a.airport_name FROM flight_events e LEFT JOIN airports a ON e.airport_id = a.airport_id
"""

SLIDING_COUNTS_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) - k * INTERVAL 1 MINUTE AS window_start, flight_id
           FROM flight_events, range(5) AS r(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS event_count, count(DISTINCT flight_id) AS flight_count
FROM w GROUP BY window_start
"""

LANDED_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS event_count, count(DISTINCT flight_id) AS flight_count
FROM flight_events WHERE status = 'landed' GROUP BY 1
"""

LATE_TOLERANT_PAIRS_SQL = """
SELECT s.flight_id, s.event_id AS scheduled_event_id, a.event_id AS active_event_id,
       s.event_time AS scheduled_time, a.event_time AS active_time,
       abs(epoch_us(a.ingest_time) - epoch_us(s.ingest_time)) // 1000000 AS waited_seconds,
       abs(epoch_us(a.ingest_time) - epoch_us(s.ingest_time)) <= 5 * 3600 * 1000000::BIGINT AS in_wait
FROM flight_events s JOIN flight_events a
  ON a.flight_id = s.flight_id AND a.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 1 HOUR
WHERE s.status = 'scheduled' AND a.status = 'active'
"""

STATUS_TODAY_SQL = """
SELECT flight_id, flight_number, status, event_time FROM flight_events
WHERE departure_date = CAST(ingest_time AT TIME ZONE 'UTC' AS DATE)
"""

SCHEDULED_ACTIVE_PAIRS_SQL = """
SELECT s.flight_id, s.event_id AS scheduled_event_id, a.event_id AS active_event_id,
       s.event_time AS scheduled_time, a.event_time AS active_time
FROM flight_events s JOIN flight_events a
  ON s.flight_id = a.flight_id AND a.event_time >= s.event_time AND a.event_time <= s.event_time + INTERVAL 1 HOUR
WHERE s.status = 'scheduled' AND a.status = 'active'
"""

CANCELED_BY_AIRPORT_SQL = """
SELECT e.departure_date, e.airport_id, a.iata_code, count(DISTINCT e.flight_id) AS canceled_flights
FROM flight_events e LEFT JOIN airports a ON e.airport_id = a.airport_id
WHERE e.status = 'canceled' GROUP BY e.departure_date, e.airport_id, a.iata_code
"""

CURRENT_STATUS_SQL = """
SELECT flight_id, status, event_time, event_id FROM flight_events
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, event_id DESC) = 1
"""

INGEST_SQL = "SELECT * FROM flight_events"

ARRIVAL_DELAYS_SQL = """
SELECT CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 60000000.0) AS BIGINT) AS delay_minutes,
       count(*) AS event_count
FROM flight_events GROUP BY 1
"""

LIFECYCLE_CHECKS_SQL = """
WITH e AS (SELECT flight_id, event_id, event_time, lower(trim(status)) AS s FROM flight_events),
f AS (SELECT flight_id, count(*) AS event_count,
             count(*) FILTER (WHERE s = 'scheduled') AS sched,
             count(*) FILTER (WHERE s = 'canceled') AS canc,
             count(*) FILTER (WHERE s IN ('active', 'landed', 'diverted')) AS flown,
             count(*) FILTER (WHERE s IS NULL OR s NOT IN ('scheduled', 'active', 'canceled', 'landed', 'diverted')) AS unk,
             count(*) FILTER (WHERE s = 'active') AS active,
             count(*) FILTER (WHERE s = 'landed') AS landed,
             count(*) FILTER (WHERE s = 'diverted') AS diverted,
             count(DISTINCT event_id) FILTER (WHERE s = 'scheduled') AS sched_ids,
             min(event_time) AS first_t,
             min(event_time) FILTER (WHERE s = 'scheduled') AS first_sched,
             max(event_time) FILTER (WHERE s IN ('scheduled', 'active')) AS last_open,
             min(event_time) FILTER (WHERE s IN ('canceled', 'landed', 'diverted')) AS first_end
      FROM e GROUP BY flight_id),
p AS (SELECT flight_id, event_count, concat_ws(',',
             CASE WHEN sched = 0 THEN 'no_scheduled' END,
             CASE WHEN first_sched > first_t THEN 'scheduled_not_first' END,
             CASE WHEN canc > 0 AND flown > 0 THEN 'canceled_and_flown' END,
             CASE WHEN last_open > first_end THEN 'event_after_end' END,
             CASE WHEN sched_ids > 1 THEN 'several_scheduled' END,
             CASE WHEN landed + diverted > 0 AND active = 0 THEN 'ended_without_active' END,
             CASE WHEN landed > 0 AND diverted > 0 THEN 'landed_and_diverted' END,
             CASE WHEN unk > 0 THEN 'unknown_status' END) AS problems FROM f)
SELECT flight_id, event_count, problems FROM p WHERE problems <> ''
"""
