"""The latest crawls, the refresh of the shows table and the status history."""

import datetime
import logging

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, assert_same, duck_rows, spark_rows, tables_dir
from tidepool.plans import crawls
from tidepool.sources import versions

LOADED = datetime.datetime(2024, 6, 1, 12)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_latest_crawl_and_history_match_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same(crawls.latest_crawl_from_tables(spark, folder), crawls.LATEST_CRAWL_SQL, folder)
    assert_same(crawls.status_history_from_tables(spark, folder), crawls.STATUS_HISTORY_SQL, folder)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_refresh_matches_sql_and_a_second_run_changes_nothing(spark, scratch, scale):
    folder, table = tables_dir(scale), f"{scratch}/shows"
    before = crawls.read_shows(spark, folder)
    versions.publish(before, table)
    after = crawls.refresh(spark, crawls.read_crawls(spark, folder), table, f"{scratch}/one", LOADED)
    assert after.columns == before.columns and [f.dataType for f in after.schema] == [f.dataType for f in before.schema]
    assert after.count() == after.select("id").distinct().count()
    plain = after.withColumn("loaded_at", F.when(F.col("loaded_at") != F.lit(LOADED), F.col("loaded_at")))
    assert as_multiset(spark_rows(plain)[1]) == as_multiset(duck_rows(crawls.REFRESHED_SQL, folder)[1])
    again = crawls.refresh(spark, crawls.read_crawls(spark, folder), table, f"{scratch}/two", LOADED + datetime.timedelta(days=1))
    assert as_multiset(spark_rows(again)[1]) == as_multiset(spark_rows(after)[1])


SERIES = "crawl_id bigint, at string, id bigint, name string, original_language string, status string, first_air_date string, number_of_episodes bigint, vote_average double, popularity double"


def made_up(spark, rows):
    return spark.createDataFrame(rows, SERIES).withColumn("crawled_at", F.to_timestamp("at")).drop("at")


def test_too_long_rows_are_reported_and_no_earlier_crawl_stands_in(spark, scratch, caplog):
    versions.publish(crawls.read_shows(spark, tables_dir("sf0.001")).limit(0), f"{scratch}/shows")
    rows = made_up(spark, [(1, "2024-01-01", 5, "ok", "en", "Ended", "2020-1-2", 3, 1.5, 2.5), (2, "2024-01-02", 5, "é" * 256, "en", "Ended", "", 3, 1.5, 2.5),
                           (3, "2024-01-01", 6, "é" * 255, None, None, "n/a", None, None, None), (4, "2024-01-01", 7, "", "en", "x", "", 1, 1.0, 1.0)])
    with caplog.at_level(logging.WARNING, "tidepool.crawls"):
        after = crawls.refresh(spark, rows, f"{scratch}/shows", scratch)
    assert [(r.id, r.status, r.first_air_date) for r in after.collect()] == [(6, None, None)]
    assert [(r.id, r.rule) for r in spark.read.parquet(f"{scratch}/too_long").collect()] == [(5, "name_too_long")]
    assert "1 series left out" in caplog.text


def test_a_failed_run_leaves_the_table_as_it_was(spark, scratch):
    table = f"{scratch}/shows"
    versions.publish(spark.range(3), table)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish(failing, table)
    assert versions.latest(spark, table) == 0 and versions.read(spark, table, 0).count() == 3
    assert versions.publish(versions.read(spark, table, 0).union(spark.range(1)), table) >= 1
    assert versions.read(spark, table, versions.latest(spark, table)).count() == 4


def test_returning_statuses_open_new_periods(spark):
    states = ["A", "A", None, "B", "B", "A", "A", "A"]
    rows = [(i, f"2024-01-{1 + 4 * i:02d}", 9, "n", "en", s, "", 1, 1.0, 1.0) for i, s in enumerate(states)]
    found = crawls.status_history(made_up(spark, rows + rows[:2])).orderBy("period").collect()
    assert [(r.period, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.crawls) for r in found] == [(1, "A", 1, 13, 2), (2, "B", 13, 21, 2), (3, "A", 21, None, 3)]
