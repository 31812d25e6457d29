"""Repeated crawls of series: the latest state, the history of statuses, and refreshing the shows table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import schemas
from tidepool.functions.dates import lenient_date
from tidepool.operators.cleaning import conform
from tidepool.operators.quality import one_row_per_reason
from tidepool.operators.relational import latest_copy
from tidepool.plans.catalog import EXCLUDED_SERIES_IDS, LENGTH_RULES, read_shows
from tidepool.session import logger, run_dir
from tidepool.sources import versions
from tidepool.sources.files import write_parquet
from tidepool.sources.tables import read_table

log = logger("crawls")

CRAWLS = "tv_crawls"
#: Length limits of the columns that a refresh writes.
LIMITS = {name: length for name, length in schemas.SHOWS_MAX_LENGTHS.items() if name in schemas.LOADED_SHOWS.names}
#: Histories are first put together within spans of so many days, so that no series has to fit in one task.
SPAN_DAYS = 30


def read_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRAWLS)


def latest_crawl(crawls: DataFrame) -> DataFrame:
    """Every series as its latest crawl found it, nulls included; of crawls at one time the larger number wins."""
    columns = ["id", "crawl_id", "crawled_at", *[c for c in crawls.columns if c not in ("id", "crawl_id", "crawled_at")]]
    return latest_copy(crawls.select(columns), ["id"], F.struct("crawled_at", "crawl_id"))


LATEST_CRAWL_SQL = """
SELECT id, crawl_id, crawled_at, name, original_language, status, first_air_date, number_of_episodes, number_of_seasons,
       vote_average, vote_count, popularity, origin_country, last_episode_to_air
FROM tv_crawls QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, crawl_id DESC) = 1
"""


def too_long(latest: DataFrame) -> DataFrame:
    """``id``, ``crawl_id``, ``name`` and the broken ``rule`` of rows over a length limit of the shows table."""
    checks = {LENGTH_RULES[column]: F.length(column) > limit for column, limit in LIMITS.items()}
    return one_row_per_reason(latest, checks, ["id", "crawl_id", "name"], name="rule")


def refreshed(shows: DataFrame, latest: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """``shows`` after taking over the ``latest`` crawls: new series are added, and older loads replaced.

    Excluded series, unnamed ones and those over a length limit change nothing. ``loaded_at`` marks
    added and replaced rows; by default it is the time of the run. As that is later than the crawls,
    a second run changes nothing.
    """
    fits = [F.coalesce(F.length(column) <= limit, F.lit(True)) for column, limit in LIMITS.items()]
    usable = latest.filter(~F.col("id").isin(list(EXCLUDED_SERIES_IDS)) & (F.col("name") != ""))
    for condition in fits:
        usable = usable.filter(condition)
    now = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    typed = usable.withColumn("first_air_date", lenient_date(F.col("first_air_date"))).withColumn("loaded_at", now)
    others = [c for c in schemas.LOADED_SHOWS.names if c != "id"]
    crawled_at = T.StructField("crawled_at", T.TimestampType())
    found = conform(typed, T.StructType([*schemas.LOADED_SHOWS.fields, crawled_at]))
    found = found.select("id", F.struct(others).alias("found"), "crawled_at")
    both = shows.select("id", F.struct(others).alias("held")).join(found, "id", "full_outer")
    newer = F.col("held").isNull() | (F.col("held.loaded_at") < F.col("crawled_at"))
    return both.select("id", F.when(newer, F.col("found")).otherwise(F.col("held")).alias("show")).select("id", "show.*")


REFRESHED_SQL = f"""
WITH latest AS ({LATEST_CRAWL_SQL}),
usable AS (
    SELECT *, CASE WHEN regexp_full_match(first_air_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                   THEN TRY_CAST(split_part(first_air_date, '-', 1) || '-' || lpad(split_part(first_air_date, '-', 2), 2, '0')
                                 || '-' || lpad(split_part(first_air_date, '-', 3), 2, '0') AS DATE) END AS aired
    FROM latest
    WHERE id <> 60606 AND name <> '' AND length(name) <= 255 AND coalesce(length(status) <= 50, true)
      AND coalesce(length(original_language) <= 10, true)
)
SELECT s.id, s.name, s.original_language, s.status, s.first_air_date, s.number_of_episodes, s.vote_average, s.popularity, s.loaded_at
FROM tv_shows s LEFT JOIN usable u ON u.id = s.id WHERE u.id IS NULL OR s.loaded_at >= u.crawled_at
UNION ALL
SELECT u.id, u.name, u.original_language, u.status, u.aired, CAST(u.number_of_episodes AS INTEGER), CAST(u.vote_average AS FLOAT),
       CAST(u.popularity AS FLOAT), NULL
FROM usable u LEFT JOIN tv_shows s ON u.id = s.id WHERE s.id IS NULL OR s.loaded_at < u.crawled_at
"""


def refresh(
    spark: SparkSession, crawls: DataFrame, table: str, out_dir: str, loaded_at: datetime.datetime | None = None
) -> DataFrame:
    """Brings the latest crawls into the versioned shows table at ``table`` and returns the new version.

    The table changes in one step, after everything has been written. Rows over a length limit are
    logged and written to ``out_dir/too_long``.
    """
    held = versions.latest(spark, table)
    if held is None:
        raise FileNotFoundError(f"no shows table at {table}")
    write_parquet(latest_crawl(crawls), f"{out_dir}/latest")
    latest = spark.read.parquet(f"{out_dir}/latest")
    write_parquet(too_long(latest), f"{out_dir}/too_long")
    for broken in spark.read.parquet(f"{out_dir}/too_long").groupBy("rule").count().collect():
        log.warning("%d series left out: %s", broken["count"], broken["rule"])
    number = versions.publish(refreshed(versions.read(spark, table, held), latest, loaded_at), table)
    log.info("shows table refreshed from version %d to %d", held, number)
    return versions.read(spark, table, number)


def status_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive rows of one status per key as one row: its ``start`` and the number of ``crawls``."""
    order = Window.partitionBy(*keys).orderBy("start")
    opens = F.coalesce(F.lag("status").over(order) != F.col("status"), F.lit(True)).cast("int")
    numbered = rows.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    return numbered.groupBy(*keys, "run").agg(F.min("status").alias("status"), F.min("start").alias("start"), F.sum("crawls").alias("crawls"))


def status_history(crawls: DataFrame) -> DataFrame:
    """Periods in which a series kept one status, numbered from 1, with the crawls that saw it.

    A period ends where the next one begins; the last has no end. Copies of a crawl count once, and
    crawls without a status are passed over.
    """
    seen = crawls.filter("status is not null").groupBy("id", "crawl_id", "crawled_at").agg(F.min("status").alias("status"))
    span = F.floor(F.unix_micros("crawled_at") / (SPAN_DAYS * 86_400_000_000)).alias("span")
    rows = seen.select("id", span, "status", F.struct("crawled_at", "crawl_id").alias("start"), F.lit(1).cast("bigint").alias("crawls"))
    periods = status_runs(status_runs(rows, ["id", "span"]).drop("run"), ["id"])
    following = F.lead("start.crawled_at").over(Window.partitionBy("id").orderBy("run"))
    return periods.select(
        "id", F.col("run").cast("int").alias("period"), "status", F.col("start.crawled_at").alias("valid_from"), following.alias("valid_to"), "crawls"
    )


STATUS_HISTORY_SQL = """
WITH seen AS (SELECT DISTINCT id, crawl_id, crawled_at, status FROM tv_crawls WHERE status IS NOT NULL),
marked AS (SELECT *, coalesce(lag(status) OVER w <> status, true)::INT AS opens FROM seen WINDOW w AS (PARTITION BY id ORDER BY crawled_at, crawl_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY crawled_at, crawl_id) AS period FROM marked),
periods AS (SELECT id, period, min(status) AS status, min(crawled_at) AS valid_from, count(*) AS crawls FROM numbered GROUP BY id, period)
SELECT id, CAST(period AS INTEGER) AS period, status, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, crawls
FROM periods
"""


def latest_crawl_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return latest_crawl(read_crawls(spark, folder))


def status_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return status_history(read_crawls(spark, folder))


def refresh_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Takes the shows table in ``folder`` as the first version and refreshes it from the crawls."""
    out_dir = out_dir or run_dir(spark, "catalog-refresh")
    versions.publish(read_shows(spark, folder), f"{out_dir}/shows")
    return refresh(spark, read_crawls(spark, folder), f"{out_dir}/shows", out_dir)
