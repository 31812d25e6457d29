"""Series catalogue: questions over crawled series records, cleaning, loading and federation.

Inputs are the crawled records (``tv_series``, nested: an array of creator structs, an array of
countries and a struct for the last episode) and the database table of shows (``tv_shows``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.functions.dates import lenient_date
from tidepool.operators.cleaning import conform, empty_to_null, nan_to_null
from tidepool.operators.nested import explode_values, flatten_structs
from tidepool.operators.quality import constraint_violations as key_and_length_violations
from tidepool.operators.quality import observe
from tidepool.operators.relational import exclude_keys, filter_equals, filter_threshold, top_rows
from tidepool.session import logger, run_dir
from tidepool.sources import jdbc
from tidepool.sources.files import read_json_documents, write_parquet
from tidepool.sources.tables import read_table, table_path

log = logger("catalog")

SERIES = "tv_series"
SHOWS = "tv_shows"

# Series id the clean load always leaves out.
EXCLUDED_SERIES_IDS = (60606,)

# Rule names reported for each bounded column of the shows table.
LENGTH_RULES = {
    "name": "name_too_long",
    "original_name": "original_name_too_long",
    "status": "status_too_long",
    "original_language": "language_too_long",
}


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """The crawled series records, read with their explicit 17-column schema."""
    return spark.read.schema(schemas.SERIES).parquet(table_path(folder, SERIES))


# --- the three catalogue questions -------------------------------------------------------


def canceled_creators(series: DataFrame, status: str = "Canceled") -> DataFrame:
    """Distinct creator names of series whose status equals ``status`` exactly."""
    rows = filter_equals(series, {"status": status})
    creators = explode_values(rows, F.col("created_by"), "creator")
    return creators.select(F.col("creator.name").alias("creator_name")).distinct()


CANCELED_CREATORS_SQL = """
SELECT DISTINCT creator.name AS creator_name
FROM (SELECT unnest(created_by) AS creator FROM tv_series WHERE status = 'Canceled')
"""


def popular_countries(series: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Distinct origin countries of series whose popularity is strictly above ``threshold``."""
    rows = filter_threshold(series, "popularity", threshold, above=True)
    return explode_values(rows, F.col("origin_country"), "country").distinct()


POPULAR_COUNTRIES_SQL = """
SELECT DISTINCT unnest(origin_country) AS country FROM tv_series WHERE popularity > 5.0
"""


def short_series(series: DataFrame, max_episodes: int = 100) -> DataFrame:
    """Names of series with fewer than ``max_episodes`` episodes, one row per record."""
    return filter_threshold(series, "number_of_episodes", max_episodes, above=False).select("name")


SHORT_SERIES_SQL = """
SELECT name FROM tv_series WHERE number_of_episodes < 100
"""


def canceled_creators_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return canceled_creators(read_series(spark, folder))


def popular_countries_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return popular_countries(read_series(spark, folder))


def flat_series_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Series records with the fields of nested objects as columns of their own, lists intact."""
    return flatten_structs(read_series(spark, folder), "_")


def short_series_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return short_series(read_series(spark, folder))


# --- the whole catalogue job -------------------------------------------------------------


def batch_job(spark: SparkSession, series: DataFrame, out_dir: str) -> DataFrame:
    """Profiles the records and writes the three answers as Parquet under ``out_dir``.

    Returns one row (``row_count``, ``column_count``). The row count is observed while the
    short series are written, which takes no shuffle that could be repeated, so profiling costs no extra pass. Each rerun replaces the three
    folders. An unreadable input stops the job with a logged error.
    """
    column_count = len(series.columns)
    watched, seen = observe(series, "catalog_profile", {"row_count": F.count(F.lit(1))})
    answers = {
        "canceled_creators": canceled_creators(series),
        "popular_countries": popular_countries(series),
        "short_series": short_series(watched),
    }
    try:
        for name, answer in answers.items():
            write_parquet(answer, f"{out_dir}/{name}", mode="overwrite")
            log.info("wrote %s to %s/%s", name, out_dir, name)
    except Exception as exc:
        log.error("catalogue job failed: %s", exc)
        raise
    row_count = int(seen.get["row_count"])
    log.info("series records: %d rows, %d columns", row_count, column_count)
    return spark.createDataFrame([(row_count, column_count)], "row_count bigint, column_count int")


def batch_job_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs the catalogue job over the series table in ``folder``."""
    out_dir = out_dir or run_dir(spark, "catalog-batch-job")
    try:
        series = read_series(spark, folder)
    except Exception as exc:
        log.error("catalogue job cannot read its input: %s", exc)
        raise
    return batch_job(spark, series, out_dir)


def batch_job_from_json(spark: SparkSession, path: str, out_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Runs the catalogue job over whole-file JSON documents of series records.

    The documents are parsed once and staged as Parquet under the shared folder; the three
    answers then read only the columns they need from the staged copy.
    """
    staging_dir = staging_dir or run_dir(spark, "catalog-staged-series")
    try:
        write_parquet(read_json_documents(spark, path, schemas.SERIES, recursive=True), staging_dir)
    except Exception as exc:
        log.error("catalogue job cannot read its input: %s", exc)
        raise
    return batch_job(spark, spark.read.schema(schemas.SERIES).parquet(staging_dir), out_dir)


BATCH_JOB_SQL = """
SELECT count(*) AS row_count, CAST(17 AS INTEGER) AS column_count FROM tv_series
"""


# --- cleaning and loading ----------------------------------------------------------------


def clean_series(series: DataFrame, excluded_ids: tuple = EXCLUDED_SERIES_IDS) -> DataFrame:
    """Series records cleaned and typed to the shows table's 14 columns.

    Drops the excluded ids (null ids stay), turns an empty name into null and drops unnamed
    rows, parses both air dates leniently (bad dates become null, the row stays) and turns NaN
    floats into null. Repeated records are kept.
    """
    kept = exclude_keys(series, "id", excluded_ids)
    named = kept.withColumn("name", empty_to_null(F.col("name"))).filter(F.col("name").isNotNull())
    typed = named.select(
        "id",
        "name",
        "original_name",
        "overview",
        "in_production",
        "status",
        "original_language",
        lenient_date(F.col("first_air_date")).alias("first_air_date"),
        lenient_date(F.col("last_air_date")).alias("last_air_date"),
        "number_of_episodes",
        "number_of_seasons",
        nan_to_null(F.col("vote_average")).alias("vote_average"),
        "vote_count",
        nan_to_null(F.col("popularity")).alias("popularity"),
    )
    return conform(typed, schemas.SHOWS_TABLE)


def clean_metrics(excluded_ids: tuple = EXCLUDED_SERIES_IDS) -> dict:
    """Metrics of one clean load, as aggregates over the raw records."""
    excluded = F.coalesce(F.col("id").isin(list(excluded_ids)), F.lit(False))
    unnamed = ~excluded & F.coalesce(F.col("name") == F.lit(""), F.lit(True))
    written = ~excluded & ~unnamed
    return {
        "input_rows": F.count(F.lit(1)),
        "excluded_id_rows": F.count_if(excluded),
        "unnamed_rows": F.count_if(unnamed),
        "output_rows": F.count_if(written),
        "null_first_air_dates": F.count_if(written & lenient_date(F.col("first_air_date")).isNull()),
    }


CLEAN_LOAD_SQL = """
SELECT id, name, original_name, overview, in_production, status, original_language,
       CASE WHEN regexp_full_match(first_air_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(split_part(first_air_date, '-', 1) || '-' || lpad(split_part(first_air_date, '-', 2), 2, '0')
                          || '-' || lpad(split_part(first_air_date, '-', 3), 2, '0') AS DATE) END AS first_air_date,
       CASE WHEN regexp_full_match(last_air_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(split_part(last_air_date, '-', 1) || '-' || lpad(split_part(last_air_date, '-', 2), 2, '0')
                          || '-' || lpad(split_part(last_air_date, '-', 3), 2, '0') AS DATE) END AS last_air_date,
       TRY_CAST(number_of_episodes AS INTEGER) AS number_of_episodes,
       TRY_CAST(number_of_seasons AS INTEGER) AS number_of_seasons,
       CAST(CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END AS FLOAT) AS vote_average,
       TRY_CAST(vote_count AS INTEGER) AS vote_count,
       CAST(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END AS FLOAT) AS popularity
FROM tv_series
WHERE (id IS NULL OR id <> 60606) AND name IS NOT NULL AND name <> ''
"""


def constraint_violations(series: DataFrame) -> DataFrame:
    """Rows that would break the shows table's key and length constraints, one per broken rule.

    Rules: ``null_id``, ``duplicate_id`` (every row of an id that occurs twice or more),
    ``name_too_long``, ``original_name_too_long``, ``status_too_long``, ``language_too_long``.
    """
    return key_and_length_violations(
        series, "id", schemas.SHOWS_MAX_LENGTHS, keep=["id", "name"], rule_names=LENGTH_RULES
    )


CONSTRAINT_VIOLATIONS_SQL = """
WITH s AS (SELECT id, name, original_name, status, original_language,
                  count(*) OVER (PARTITION BY id) AS id_rows FROM tv_series)
SELECT id, name, 'null_id' AS rule FROM s WHERE id IS NULL
UNION ALL SELECT id, name, 'duplicate_id' FROM s WHERE id IS NOT NULL AND id_rows >= 2
UNION ALL SELECT id, name, 'name_too_long' FROM s WHERE length(name) > 255
UNION ALL SELECT id, name, 'original_name_too_long' FROM s WHERE length(original_name) > 255
UNION ALL SELECT id, name, 'status_too_long' FROM s WHERE length(status) > 50
UNION ALL SELECT id, name, 'language_too_long' FROM s WHERE length(original_language) > 10
"""


def constraint_violations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return constraint_violations(read_series(spark, folder))


def clean_load(
    spark: SparkSession,
    series: DataFrame,
    target: str | jdbc.Database,
    table: str = SHOWS,
    quarantine_dir: str | None = None,
    batch_size: int = 10_000,
) -> dict:
    """Cleans the records and fully replaces the shows table with them.

    Key and length constraints are checked on the cleaned rows before writing; violating rows
    are logged and, with ``quarantine_dir``, written there. ``target`` is a Parquet folder or a
    database; an existing database table is truncated, so it keeps its definition. Returns the
    load's metrics (observed during the write, no extra pass) and its elapsed seconds.
    """
    started = time.monotonic()
    watched, seen = observe(series, "catalog_clean_load", clean_metrics())
    cleaned = clean_series(watched)
    violations = constraint_violations(clean_series(series))
    if quarantine_dir:
        write_parquet(violations, quarantine_dir, mode="overwrite")
        violation_rows = spark.read.parquet(quarantine_dir).count()
    else:
        violation_rows = violations.count()
    if violation_rows:
        log.warning("%d constraint violations in the cleaned series records", violation_rows)
    if isinstance(target, jdbc.Database):
        jdbc.replace_table(cleaned, target, table, schemas.SHOWS_TABLE_DDL_TYPES, batch_size)
    else:
        write_parquet(cleaned, target, mode="overwrite")
    metrics = {name: int(value) for name, value in seen.get.items()}
    metrics["elapsed_seconds"] = round(time.monotonic() - started, 3)
    metrics["constraint_violations"] = violation_rows
    dropped = metrics["excluded_id_rows"] + metrics["unnamed_rows"]
    if dropped:
        log.warning(
            "clean load dropped %d rows (%d excluded ids, %d unnamed)",
            dropped,
            metrics["excluded_id_rows"],
            metrics["unnamed_rows"],
        )
    log.info("clean load metrics: %s", metrics)
    return metrics


def clean_load_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs the clean load into a Parquet table under ``out_dir`` and returns that table."""
    out_dir = out_dir or run_dir(spark, "catalog-clean-load")
    target = f"{out_dir}/{SHOWS}"
    clean_load(spark, read_series(spark, folder), target, quarantine_dir=f"{out_dir}/violations")
    return spark.read.parquet(target)


METRIC_COLUMNS = ["input_rows", "excluded_id_rows", "unnamed_rows", "output_rows", "null_first_air_dates"]


def load_metrics_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs the clean load and returns its metrics as one row."""
    out_dir = out_dir or run_dir(spark, "catalog-load-metrics")
    metrics = clean_load(spark, read_series(spark, folder), f"{out_dir}/{SHOWS}")
    return spark.createDataFrame(
        [tuple(metrics[c] for c in METRIC_COLUMNS)], ", ".join(f"{c} bigint" for c in METRIC_COLUMNS)
    )


LOAD_METRICS_SQL = """
WITH s AS (SELECT *, coalesce(id = 60606, false) AS excluded,
                  NOT coalesce(id = 60606, false) AND coalesce(name = '', true) AS unnamed FROM tv_series)
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE excluded) AS excluded_id_rows,
       count(*) FILTER (WHERE unnamed) AS unnamed_rows,
       count(*) FILTER (WHERE NOT excluded AND NOT unnamed) AS output_rows,
       count(*) FILTER (WHERE NOT excluded AND NOT unnamed AND (
           NOT coalesce(regexp_full_match(first_air_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), false)
           OR TRY_CAST(split_part(first_air_date, '-', 1) || '-' || lpad(split_part(first_air_date, '-', 2), 2, '0')
                       || '-' || lpad(split_part(first_air_date, '-', 3), 2, '0') AS DATE) IS NULL))
           AS null_first_air_dates
FROM s
"""


def shows_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned records projected to the loaded shows table, stamped with the load time."""
    projected = cleaned.select(
        "id",
        "name",
        "original_language",
        "status",
        "first_air_date",
        "number_of_episodes",
        "vote_average",
        "popularity",
        F.current_timestamp().alias("loaded_at"),
    )
    return conform(projected, schemas.LOADED_SHOWS)


def append_load(
    spark: SparkSession, series: DataFrame, target: str | jdbc.Database, table: str = SHOWS, batch_size: int = 10_000
) -> None:
    """Appends the cleaned records to the existing shows table in batches of ``batch_size``.

    The table keeps its rows and definition; nothing is deduplicated. A Parquet ``target``
    gets files of at most ``batch_size`` rows.
    """
    rows = shows_rows(clean_series(series))
    if isinstance(target, jdbc.Database):
        jdbc.append_table(rows, target, table, batch_size)
    else:
        rows.write.mode("append").option("maxRecordsPerFile", batch_size).parquet(target)
    log.info("appended cleaned series records to %s", table if isinstance(target, jdbc.Database) else target)


# --- federation with the database table ---------------------------------------------------


def read_shows(spark: SparkSession, folder: str | None = None, db: jdbc.Database | None = None) -> DataFrame:
    """The shows table, from the database (parallel range reads by id) or a Parquet table."""
    if db is not None:
        return jdbc.read_table(spark, db, SHOWS, partition_column="id")
    return read_table(spark, folder, SHOWS)


def federated_names(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Every shows row with the catalogue's ``original_name`` for its id (left join).

    A show whose id repeats in the catalogue gets one row per catalogue record; a show with no
    record gets one row with a null name. Written as matched rows plus unmatched shows, so that
    an id repeated on a large share of the catalogue can be split across tasks by adaptive
    skew-join handling (a left join could not split its right side).
    """
    shows = shows.select("id", "name")
    records = series.select("id", "original_name").filter(F.col("id").isNotNull())
    matched = records.join(shows, "id", "inner").select("id", "name", "original_name")
    record_ids = records.select("id").distinct()
    unmatched = shows.join(record_ids, "id", "left_anti").select(
        "id", "name", F.lit(None).cast("string").alias("original_name")
    )
    return matched.unionByName(unmatched)


FEDERATED_NAMES_SQL = """
SELECT sh.id, sh.name, se.original_name FROM tv_shows sh LEFT JOIN tv_series se ON sh.id = se.id
"""


def federated_summary(shows: DataFrame, series: DataFrame) -> DataFrame:
    """Shows joined to the catalogue, grouped by the show's status (null is a group).

    ``row_count`` counts joined rows (a show matching k records counts k times),
    ``matched_count`` the rows that found a record and ``episode_sum`` the records' episodes.
    The catalogue is first reduced to one row per id, so the join never multiplies rows.
    """
    per_id = (
        series.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("number_of_episodes").alias("episodes"))
    )
    joined = shows.select("id", "status").join(per_id, "id", "left")
    return joined.groupBy("status").agg(
        F.sum(F.coalesce(F.col("records"), F.lit(1))).cast("bigint").alias("row_count"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("matched_count"),
        F.sum("episodes").cast("bigint").alias("episode_sum"),
    )


FEDERATED_SUMMARY_SQL = """
SELECT sh.status, count(*) AS row_count, count(se.id) AS matched_count,
       CAST(sum(se.number_of_episodes) AS BIGINT) AS episode_sum
FROM tv_shows sh LEFT JOIN tv_series se ON sh.id = se.id
GROUP BY sh.status
"""


def federated_names_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return federated_names(read_shows(spark, folder), read_series(spark, folder))


def federated_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return federated_summary(read_shows(spark, folder), read_series(spark, folder))


# --- wider catalogue reports --------------------------------------------------------------


def country_series_counts(series: DataFrame, status: str = "Canceled") -> DataFrame:
    """Per origin country: distinct series, and distinct series with ``status``.

    Countries are first reduced to distinct (country, id) pairs, so both counts are plain
    counts and every stage aggregates partially before it shuffles.
    """
    pairs = series.select(
        F.explode("origin_country").alias("country"), "id", (F.col("status") == F.lit(status)).alias("flagged")
    )
    per_series = pairs.groupBy("country", "id").agg(F.max("flagged").alias("flagged"))
    return per_series.groupBy("country").agg(
        F.count("id").alias("series_count"),
        F.count_if(F.col("id").isNotNull() & F.coalesce(F.col("flagged"), F.lit(False))).alias("canceled_count"),
    )


COUNTRY_SERIES_COUNTS_SQL = """
WITH c AS (SELECT unnest(origin_country) AS country, id, status FROM tv_series)
SELECT country, count(DISTINCT id) AS series_count,
       count(DISTINCT id) FILTER (WHERE status = 'Canceled') AS canceled_count
FROM c GROUP BY country
"""


def top_creators(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` creators listed on the most distinct series (ties to the smaller creator id).

    ``name`` is the smallest non-null name seen with the creator's id.
    """
    listed = series.select("id", F.explode("created_by").alias("creator")).select(
        F.col("creator.id").alias("creator_id"), F.col("creator.name").alias("name"), F.col("id").alias("series_id")
    )
    listed = listed.filter(F.col("creator_id").isNotNull())
    pairs = listed.groupBy("creator_id", "series_id").agg(F.min("name").alias("name"))
    per_creator = pairs.groupBy("creator_id").agg(
        F.min("name").alias("name"), F.count("series_id").alias("series_count")
    )
    return top_rows(per_creator, [F.desc("series_count"), F.asc("creator_id")], k).select(
        "rank", "creator_id", "name", "series_count"
    )


TOP_CREATORS_SQL = """
WITH c AS (SELECT unnest(created_by) AS creator, id AS series_id FROM tv_series),
g AS (SELECT creator.id AS creator_id, min(creator.name) AS name, count(DISTINCT series_id) AS series_count
      FROM c WHERE creator.id IS NOT NULL GROUP BY creator.id)
SELECT CAST(row_number() OVER (ORDER BY series_count DESC, creator_id) AS INTEGER) AS rank,
       creator_id, name, series_count
FROM g QUALIFY rank <= 10
"""


def country_series_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return country_series_counts(read_series(spark, folder))


def top_creators_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_creators(read_series(spark, folder))
