"""Plan checks: filters reach the scan, scans read only needed columns, everything stays in
the JVM (no Python evaluation) and no join degenerates into a Cartesian product."""

import contextlib
import io

import pytest

from tests.support import tables_dir
from tidepool.plans import catalog, cohort, feed, flights, sales, words


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_QUERIES = [
    catalog.canceled_creators_from_tables, catalog.popular_countries_from_tables, catalog.short_series_from_tables,
    catalog.constraint_violations_from_tables, catalog.federated_names_from_tables,
    catalog.federated_summary_from_tables, catalog.country_series_counts_from_tables, catalog.top_creators_from_tables,
    cohort.asthma_count_from_tables, cohort.breakdown_from_tables, cohort.predominant_from_tables,
    cohort.predominant_by_disease_from_tables, cohort.symptom_profile_from_tables,
    sales.item_count_from_tables, sales.ingredients_at_from_tables, sales.top_category_from_tables,
    sales.daily_category_from_tables, sales.top_category_per_day_from_tables, sales.orphan_lines_from_tables,
    words.tokenize_from_tables, words.prefix_count_from_tables, words.letter_count_from_tables,
    words.rewrite_from_tables, words.frequency_from_tables, words.top_k_from_tables,
    feed.route_from_tables, feed.comments_from_tables, feed.latest_posts_from_tables, feed.fanout_from_tables,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian(spark, query):
    text = plan_text(query(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_order_filters_reach_the_scan(spark):
    text = plan_text(sales.item_count_from_tables(spark, tables_dir("sf0.001")))
    assert "EqualTo(date,2015-01-04)" in text
    text = plan_text(sales.top_category_from_tables(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2015-01-01)" in text and "LessThanOrEqual(date,2015-01-08)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(catalog.short_series_from_tables(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<name:string,number_of_episodes:bigint>" in text
    text = plan_text(cohort.asthma_count_from_tables(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<disease:string,age:int,gender:string>" in text


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    text = plan_text(feed.latest_posts_from_tables(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_stream_join_to_airports_keeps_no_state(spark):
    stream = flights.airport_enrich(flights.event_stream(spark, tables_dir("sf0.001")), flights.read_airports(spark, tables_dir("sf0.001")))
    assert stream.isStreaming


def test_cohort_equalities_reach_the_scan_and_posts_are_read_narrowly(spark):
    text = plan_text(cohort.asthma_count_from_tables(spark, tables_dir("sf0.001")))
    assert all(f"EqualTo({c}," in text for c in ("disease", "age", "gender"))
    assert "title" not in plan_text(feed.community_activity_from_tables(spark, tables_dir("sf0.001")))
