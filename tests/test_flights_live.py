"""The live flights job and the late-tolerant pairs equal the plain results, whatever the order of arrival."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, assert_same, duck_rows, spark_rows, tables_dir
from tidepool import schemas
from tidepool.plans import flights, flights_live
from tidepool.streaming import runner

RESULTS = {
    "flights_status_today": flights.STATUS_TODAY_SQL,
    "flights_canceled": flights.CANCELED_SQL,
    "flights_airport_enrich": flights.AIRPORT_ENRICH_SQL,
    "flights_scheduled_active_pairs": flights.SCHEDULED_ACTIVE_PAIRS_SQL,
    "flights_sliding_count": flights.SLIDING_COUNTS_SQL,
    "flights_landed_per_minute": flights.LANDED_PER_MINUTE_SQL,
}


def expected_counts(folder):
    return {name: len(duck_rows(sql, folder)[1]) for name, sql in RESULTS.items()}


def shuffled_tables(spark, scratch):
    """The odd tables with their events in random order over three files, and an empty folder for arrivals."""
    source = tables_dir("odd")
    events = flights.read_events(spark, source).orderBy(F.xxhash64("event_id", "ingest_time")).withColumn("part", F.expr("event_id % 3"))
    flights.read_airports(spark, source).write.parquet(os.path.join(scratch, "airports.parquet"))
    return [events.filter(F.col("part") == part).drop("part") for part in range(3)]


def test_counts_equal_the_single_queries(spark, scratch):
    folder = tables_dir("odd")
    counts = flights_live.job_from_tables(spark, folder, scratch)
    assert counts.columns == ["result", "row_count"]
    assert dict(map(tuple, counts.collect())) == expected_counts(folder)


def test_results_survive_stops_and_any_order(spark, scratch, capsys):
    parts = shuffled_tables(spark, scratch)
    out = os.path.join(scratch, "out")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "flight_events.parquet"))
        capsys.readouterr()
        counts = flights_live.job_from_tables(spark, scratch, out, show=True)
    assert dict(map(tuple, counts.collect())) == expected_counts(tables_dir("odd"))
    shown = [line.split(" | ")[0] for line in capsys.readouterr().out.splitlines() if " | " in line]
    last = spark.read.parquet(f"{out}/results/flights_canceled/{runner.BATCH_COLUMN}=2")
    assert shown.count("flights_canceled") == last.count() == parts[2].filter("status = 'canceled'").count()
    # The latest row of every window equals the batch result.
    rows = spark.read.parquet(f"{out}/results/flights_sliding_count")
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct("window_end", "event_count", "flight_count"), "micro_batch").alias("r"))
    assert_same(latest.select("window_start", "r.*"), flights.SLIDING_COUNTS_SQL, tables_dir("odd"))
    # A start without new events changes nothing.
    again = flights_live.job_from_tables(spark, scratch, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_no_events(spark, scratch):
    spark.createDataFrame([], schemas.FLIGHT_EVENTS).write.parquet(os.path.join(scratch, "flight_events.parquet"))
    flights.read_airports(spark, tables_dir("odd")).write.parquet(os.path.join(scratch, "airports.parquet"))
    counts = flights_live.job_from_tables(spark, scratch, os.path.join(scratch, "out"))
    assert {r.row_count for r in counts.collect()} == {0} and counts.count() == 6


@pytest.mark.parametrize("wait", ["5 hours", "3 minutes"])
def test_a_shorter_wait_changes_only_in_wait(spark, scratch, wait):
    sql = flights.LATE_TOLERANT_PAIRS_SQL
    if wait == "3 minutes":
        sql = sql.replace("5 * 3600", "180")
    found = flights.late_tolerant_pairs_from_tables(spark, tables_dir("odd"), scratch, wait=wait)
    assert_same(found, sql, tables_dir("odd"))


def test_late_pairs_survive_stops_and_any_order(spark, scratch):
    for part in shuffled_tables(spark, scratch):
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "flight_events.parquet"))
        found = flights.late_tolerant_pairs_from_tables(spark, scratch, os.path.join(scratch, "out"))
    assert as_multiset(spark_rows(found)[1]) == as_multiset(duck_rows(flights.LATE_TOLERANT_PAIRS_SQL, tables_dir("odd"))[1])


def test_today_is_the_day_of_arrival(spark):
    rows = [(1, 7, "XY7", "2024-03-01 23:50:00", "2024-03-01", "active", "2024-03-01 23:59:59"),
            (2, 7, "XY7", "2024-03-01 23:55:00", "2024-03-01", None, "2024-03-02 00:00:00"),
            (3, 8, "XY8", "2024-03-02 00:10:00", "2024-03-02", "Canceled", "2024-03-02 00:10:01")]
    events = spark.createDataFrame(rows, "event_id bigint, flight_id bigint, flight_number string, at string, day string, status string, came string")
    events = events.selectExpr("*", "timestamp(at) event_time", "date(day) departure_date", "timestamp(came) ingest_time")
    found = lambda **day: sorted((r.flight_id, r.status) for r in flights.status_on(events, **day).collect())
    assert found() == [(7, "active"), (8, "Canceled")]
    assert sorted(r.status or "" for r in flights.status_on(events, as_of="2024-03-01").collect()) == ["", "active"]
