"""Every query with a SQL statement of its result matches DuckDB on the odd and smallest tables.

The odd tables hold nulls, repeated rows and repeated keys; sf0.001 is the smallest scale.
"""

import pytest

from tests.support import assert_same, tables_dir
from tidepool.plans import catalog, cohort, feed, flights, sales, words
from tidepool.session import run_dir


def writing(fn, label):
    def run(spark, folder):
        return fn(spark, folder, run_dir(spark, label))

    run.__name__ = fn.__name__
    return run


CASES = {
    "canceled_creators": (catalog.canceled_creators_from_tables, catalog.CANCELED_CREATORS_SQL),
    "popular_countries": (catalog.popular_countries_from_tables, catalog.POPULAR_COUNTRIES_SQL),
    "short_series": (catalog.short_series_from_tables, catalog.SHORT_SERIES_SQL),
    "constraint_violations": (catalog.constraint_violations_from_tables, catalog.CONSTRAINT_VIOLATIONS_SQL),
    "federated_names": (catalog.federated_names_from_tables, catalog.FEDERATED_NAMES_SQL),
    "federated_summary": (catalog.federated_summary_from_tables, catalog.FEDERATED_SUMMARY_SQL),
    "country_series_counts": (catalog.country_series_counts_from_tables, catalog.COUNTRY_SERIES_COUNTS_SQL),
    "top_creators": (catalog.top_creators_from_tables, catalog.TOP_CREATORS_SQL),
    "clean_load": (writing(catalog.clean_load_from_tables, "t-clean"), catalog.CLEAN_LOAD_SQL),
    "load_metrics": (writing(catalog.load_metrics_from_tables, "t-metrics"), catalog.LOAD_METRICS_SQL),
    "catalog_batch_job": (writing(catalog.batch_job_from_tables, "t-catalog"), catalog.BATCH_JOB_SQL),
    "asthma_count": (cohort.asthma_count_from_tables, cohort.ASTHMA_COUNT_SQL),
    "no_fever_count": (cohort.no_fever_count_from_tables, cohort.NO_FEVER_COUNT_SQL),
    "breakdown": (cohort.breakdown_from_tables, cohort.BREAKDOWN_SQL),
    "predominant": (cohort.predominant_from_tables, cohort.PREDOMINANT_SQL),
    "predominant_by_disease": (cohort.predominant_by_disease_from_tables, cohort.PREDOMINANT_BY_DISEASE_SQL),
    "symptom_profile": (cohort.symptom_profile_from_tables, cohort.SYMPTOM_PROFILE_SQL),
    "cohort_job": (cohort.cohort_job_from_tables, cohort.JOB_SQL),
    "item_count": (sales.item_count_from_tables, sales.ITEM_COUNT_SQL),
    "ingredients_at": (sales.ingredients_at_from_tables, sales.INGREDIENTS_AT_SQL),
    "top_category": (sales.top_category_from_tables, sales.TOP_CATEGORY_SQL),
    "daily_category": (sales.daily_category_from_tables, sales.DAILY_CATEGORY_SQL),
    "top_category_per_day": (sales.top_category_per_day_from_tables, sales.TOP_CATEGORY_PER_DAY_SQL),
    "orphan_lines": (sales.orphan_lines_from_tables, sales.ORPHAN_LINES_SQL),
    "orders_typed": (writing(sales.orders_typed_from_tables, "t-orders"), sales.ORDERS_TYPED_SQL),
    "sales_batch_job": (writing(sales.batch_job_from_tables, "t-sales"), sales.BATCH_JOB_SQL),
    "hourly_lines": (sales.hourly_lines_from_tables, sales.HOURLY_LINES_SQL),
    "category_revenue": (sales.category_revenue_from_tables, sales.CATEGORY_REVENUE_SQL),
    "pizzas_per_order": (sales.pizzas_per_order_from_tables, sales.PIZZAS_PER_ORDER_SQL),
    "community_activity": (feed.community_activity_from_tables, feed.COMMUNITY_ACTIVITY_SQL),
    "tokenize": (words.tokenize_from_tables, words.TOKENS_SQL),
    "prefix_count": (words.prefix_count_from_tables, words.PREFIX_COUNT_SQL),
    "letter_count": (words.letter_count_from_tables, words.LETTER_COUNT_SQL),
    "rewrite": (words.rewrite_from_tables, words.REWRITE_SQL),
    "rewrite_changes": (words.rewrite_changes_from_tables, words.REWRITE_CHANGES_SQL),
    "frequency": (words.frequency_from_tables, words.FREQUENCY_SQL),
    "top_k": (words.top_k_from_tables, words.TOP_K_SQL),
    "words_job": (writing(words.cluster_job_from_tables, "t-words"), words.CLUSTER_JOB_SQL),
    "route": (feed.route_from_tables, feed.ROUTE_SQL),
    "comments": (feed.comments_from_tables, feed.COMMENTS_SQL),
    "latest_posts": (feed.latest_posts_from_tables, feed.LATEST_POSTS_SQL),
    "quarantine": (writing(feed.quarantine_from_tables, "t-quarantine"), feed.QUARANTINE_SQL),
    "consumer": (writing(feed.consumer_job_from_tables, "t-consumer"), feed.CONSUMER_SQL),
    "round_trip": (writing(feed.round_trip_from_tables, "t-round-trip"), feed.ROUND_TRIP_SQL),
    "flights_canceled": (writing(flights.canceled_from_tables, "t-canceled"), flights.CANCELED_SQL),
    "status_today": (writing(flights.status_today_from_tables, "t-today"), flights.STATUS_TODAY_SQL),
    "airport_enrich": (writing(flights.airport_enrich_from_tables, "t-enrich"), flights.AIRPORT_ENRICH_SQL),
    "sliding_counts": (writing(flights.sliding_counts_from_tables, "t-sliding"), flights.SLIDING_COUNTS_SQL),
    "landed_per_minute": (writing(flights.landed_per_minute_from_tables, "t-landed"), flights.LANDED_PER_MINUTE_SQL),
    "pairs": (writing(flights.scheduled_active_pairs_from_tables, "t-pairs"), flights.SCHEDULED_ACTIVE_PAIRS_SQL),
    "canceled_by_airport": (writing(flights.canceled_by_airport_from_tables, "t-by-airport"), flights.CANCELED_BY_AIRPORT_SQL),
    "current_status": (writing(flights.current_status_from_tables, "t-current"), flights.CURRENT_STATUS_SQL),
    "ingest": (writing(flights.ingest_from_tables, "t-ingest"), flights.INGEST_SQL),
    "arrival_delays": (flights.arrival_delays_from_tables, flights.ARRIVAL_DELAYS_SQL),
    "lifecycle_checks": (flights.lifecycle_checks_from_tables, flights.LIFECYCLE_CHECKS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    fn, sql = CASES[name]
    folder = tables_dir(scale)
    assert_same(fn(spark, folder), sql, folder)
