"""Flight stream operators: stream results, lateness, restarts and the approximate count."""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import tables_dir
from tidepool import schemas
from tidepool.plans import flights
from tidepool.streaming import runner

DAY = datetime.date(2024, 3, 1)


def events(spark, rows):
    """Rows of (flight_id, "HH:MM:SS", status) on one day, made up for the tests."""
    full = []
    for i, (flight, clock, status) in enumerate(rows):
        at = datetime.datetime.combine(DAY, datetime.time.fromisoformat(clock))
        full.append((1000 + i, flight, f"XY{flight}", at, DAY, status, 1, at))
    return spark.createDataFrame(full, schemas.FLIGHT_EVENTS)


LATE_FILES = [
    [(1, "10:00:00", "landed"), (1, "10:00:30", "landed"), (2, "10:00:59", "landed"), (3, "10:01:00", "landed")],
    [(4, "10:30:00", "landed")],
    [(5, "10:00:10", "landed"), (6, "10:25:00", "landed")],
    [(7, "11:00:00", "landed")],
]


def landed_runs(spark, scratch):
    """Feeds four files one at a time to one checkpoint, as a late-data scenario."""
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("source", "out", "checkpoint"))
    results = []
    for rows in LATE_FILES:
        events(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = flights.landed_per_minute(runner.folder_stream(spark, source, schemas.FLIGHT_EVENTS))
        runner.run_append(stream, out, checkpoint)
        result = spark.read.schema(stream.schema).parquet(out)
        results.append(sorted((r["window_start"].strftime("%H:%M"), r["event_count"], r["flight_count"]) for r in result.collect()))
    return results


def test_append_mode_emits_closed_windows_and_drops_late_rows(spark, scratch):
    runs = landed_runs(spark, scratch)
    assert runs[0] == []
    assert runs[1] == [("10:00", 3, 2), ("10:01", 1, 1)]
    assert runs[2] == runs[1]
    assert runs[3] == [("10:00", 3, 2), ("10:01", 1, 1), ("10:25", 1, 1), ("10:30", 1, 1)]


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("source", "landed", "checkpoint"))
    first = events(spark, [(1, "10:00:00", "scheduled"), (1, "10:00:00", "scheduled")])
    first.write.parquet(source)
    flights.ingest(runner.folder_stream(spark, source, schemas.FLIGHT_EVENTS), out, checkpoint)
    flights.ingest(runner.folder_stream(spark, source, schemas.FLIGHT_EVENTS), out, checkpoint)
    assert spark.read.parquet(out).count() == 2
    events(spark, [(2, "11:00:00", None)]).write.mode("append").parquet(source)
    flights.ingest(runner.folder_stream(spark, source, schemas.FLIGHT_EVENTS), out, checkpoint)
    landed = spark.read.schema(schemas.FLIGHT_EVENTS).parquet(out)
    assert landed.count() == 3
    assert os.path.isdir(os.path.join(out, "departure_date=2024-03-01"))


def test_status_on_a_given_day(spark, scratch):
    folder = tables_dir("sf0.001")
    got = flights.status_today_from_tables(spark, folder, scratch, as_of="2024-03-02")
    expected = flights.read_events(spark, folder).filter(F.col("departure_date") == "2024-03-02").count()
    assert got.count() == expected > 0
    assert got.columns == ["flight_id", "flight_number", "status", "event_time"]


def test_pairs_bounds_are_inclusive(spark):
    df = events(spark, [
        (1, "10:00:00", "scheduled"), (1, "10:00:00", "active"), (1, "11:00:00", "active"),
        (1, "11:00:01", "active"), (1, "09:59:59", "active"), (2, "10:30:00", "active"),
    ])
    got = sorted(r["active_time"].strftime("%H:%M:%S") for r in flights.scheduled_active_pairs(df).collect())
    assert got == ["10:00:00", "11:00:00"]


def test_current_status_takes_latest_then_larger_id(spark):
    df = events(spark, [(1, "10:00:00", "scheduled"), (1, "11:00:00", "active"), (1, "11:00:00", "LANDED"), (2, "09:00:00", None)])
    got = {r["flight_id"]: (r["status"], r["event_id"]) for r in flights.current_status(df).collect()}
    assert got == {1: ("LANDED", 1002), 2: (None, 1003)}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approximate_distinct_flights_stay_within_bounds(spark, scratch, scale):
    folder = tables_dir(scale)
    approx = flights.sliding_distinct_approx_from_tables(spark, folder, scratch)
    exact = flights.sliding_counts(flights.read_events(spark, folder))
    joined = approx.join(exact, ["window_start", "window_end"], "full_outer").collect()
    assert all(r["flight_estimate"] is not None and r["flight_count"] is not None for r in joined)
    assert all(r[2] == r[4] for r in [tuple(x) for x in joined])
    errors = [abs(r["flight_estimate"] - r["flight_count"]) / r["flight_count"] for r in joined]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_micro_batches_count_late_rows_in_any_file_order_and_after_restarts(spark, scratch):
    folder = os.path.join(scratch, "tables")
    for rows in reversed(LATE_FILES):  # each file is a part of one table, and a run of its own
        events(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/flight_events.parquet")
        final = flights.landed_per_minute_from_tables(spark, folder, os.path.join(scratch, "out"))
    got = sorted((r["window_start"].strftime("%H:%M"), r["event_count"], r["flight_count"]) for r in final.collect())
    assert got == [("10:00", 4, 3), ("10:01", 1, 1), ("10:25", 1, 1), ("10:30", 1, 1), ("11:00", 1, 1)]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    whole = flights.read_events(spark, tables_dir("sf0.001"))
    whole.repartition(5).write.parquet(os.path.join(scratch, "flight_events.parquet"))
    flights.read_airports(spark, tables_dir("sf0.001")).write.parquet(os.path.join(scratch, "airports.parquet"))
    for query in (flights.canceled_from_tables, flights.ingest_from_tables, flights.scheduled_active_pairs_from_tables,
                  flights.sliding_counts_from_tables, flights.current_status_from_tables, flights.canceled_by_airport_from_tables):
        one, parts = query(spark, tables_dir("sf0.001")), query(spark, scratch)
        assert one.count() > 0 and one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0
    with pytest.raises(FileNotFoundError):
        flights.event_stream(spark, os.path.join(scratch, "nowhere"))


def test_pairs_are_found_however_late_a_partner_arrives(spark, scratch):
    batches = [[(1, "10:00:00", "scheduled")], *[[(9, f"{h}:00:00", "landed")] for h in range(11, 16)], [(1, "10:59:00", "active"), (1, "11:00:01", "active")]]
    for rows in batches:
        events(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "flight_events.parquet"))
        pairs = flights.scheduled_active_pairs_from_tables(spark, scratch, os.path.join(scratch, "out"))
    assert [r["active_time"].strftime("%H:%M") for r in pairs.collect()] == ["10:59"]


def test_partials_merge_to_the_single_pass_result(spark):
    events = flights.read_events(spark, tables_dir("sf0.001"))
    airports = flights.read_airports(spark, tables_dir("sf0.001"))
    pairs = [
        (flights.merge_flight_windows(flights.sliding_count_partials(events), "5 minutes", "1 minute"), flights.sliding_counts(events)),
        (flights.merge_flight_windows(flights.landed_partials(events), "1 minute"), flights.landed_per_minute(events)),
        (flights.merge_canceled_by_airport(flights.canceled_by_airport_partials(events, airports)),
         flights.canceled_by_airport(events, airports)),
        (flights.merge_current_status(flights.current_status_partials(events)), flights.current_status(events)),
    ]
    for merged, single in pairs:
        assert merged.columns == single.columns
        assert merged.exceptAll(single).count() == 0 and single.exceptAll(merged).count() == 0


@pytest.mark.parametrize("size, slide, places", [("5 minutes", "1 minute", 5), ("1 minute", None, 1)])
def test_windows_of_repeated_panes_and_of_rows_without_time_or_flight(spark, size, slide, places):
    minute = lambda m: None if m is None else datetime.datetime(2024, 3, 1, 10, m)
    panes = [(10, 1, 2), (10, 1, 1), (12, 1, 1), (17, 1, 3), (18, 1, 1), (30, 1, 1), (12, 2, 1), (10, None, 4), (11, None, 1),
             (None, 1, 1), (None, 1, 2), (None, 2, 1), (None, None, 5)]
    rows, keys = Counter(), defaultdict(set)
    for m, key, n in panes:
        for start in [None if m is None else minute(m - k) for k in range(places)]:
            rows[start] += n
            keys[start] |= {key} - {None}
    found = spark.createDataFrame([(minute(m), key, n) for m, key, n in panes], "pane_start timestamp, key bigint, rows bigint").repartition(3)
    merged = flights.merge_flight_windows(found, size, slide).collect()
    assert {r.window_start: (r.event_count, r.flight_count) for r in merged} == {start: (n, len(keys[start])) for start, n in rows.items()}
    assert len(merged) == len(rows)


def test_panes_are_spread_over_windows_after_their_shuffle(spark):
    panes = flights.sliding_count_partials(flights.read_events(spark, tables_dir("sf0.001")))
    plan = flights.merge_flight_windows(panes, "5 minutes", "1 minute")._jdf.queryExecution().executedPlan().toString()
    by_window, by_flight = plan.index("Exchange hashpartitioning(window_start"), plan.index("Exchange hashpartitioning(key")
    assert by_window < plan.index("Generate") < by_flight


def test_lifecycle_checks_name_each_problem(spark):
    df = events(spark, [
        (1, "10:00:00", "scheduled"), (1, "10:30:00", " Active"), (1, "11:00:00", "LANDED"),
        (2, "09:00:00", "active"), (2, "10:00:00", "scheduled"),
        (3, "10:00:00", "scheduled"), (3, "10:10:00", "canceled"), (3, "10:20:00", "active"),
        (4, "10:00:00", "scheduled"), (4, "10:05:00", None),
        (5, "10:00:00", "scheduled"), (5, "10:05:00", "scheduled"), (5, "11:00:00", "landed"), (5, "11:05:00", "diverted"),
    ])
    got = {r["flight_id"]: r["problems"] for r in flights.lifecycle_checks(df).collect()}
    assert got == {2: "scheduled_not_first", 3: "canceled_and_flown,event_after_end", 4: "unknown_status",
                   5: "several_scheduled,ended_without_active,landed_and_diverted"}
