"""Pizza sales: order lines joined to orders, menu items and recipes.

``order_details`` (the fact table) joins ``pizza_orders`` on ``order_id``, ``pizzas`` on
``pizza_id`` and ``pizza_types`` on ``pizza_type_id``; inner joins, so lines without a match
drop out and repeated rows multiply. Filters on the orders are applied before the join, where
they reach the Parquet scan. The two menu tables are joined together first. Spark broadcasts that
join and the orders only when the
filtered orders are measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import schemas
from tidepool.functions.dates import clock_time_ok, iso_date, utc_timestamp
from tidepool.operators.quality import observe, one_row_per_reason, reasons, split_rows
from tidepool.operators.relational import first_in_order, top_per_group
from tidepool.session import logger, run_dir
from tidepool.sources.files import read_csv_bundle, read_csv_lines, write_parquet
from tidepool.sources.tables import read_table

log = logger("sales")

TABLES = ["order_details", "pizza_orders", "pizzas", "pizza_types"]



def read_sales(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four sales tables from Parquet, typed."""
    return {name: read_table(spark, folder, name) for name in TABLES}


def read_sales_as_text(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four sales tables from Parquet with every column as text, as CSV sources give them."""
    tables = read_sales(spark, folder)
    return {name: df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) for name, df in tables.items()}


# File names of the published pizza sales dataset, by table.
DATASET_FILES = {
    "order_details": "order_details.csv",
    "pizza_orders": "orders.csv",
    "pizzas": "pizzas.csv",
    "pizza_types": "pizza_types.csv",
}


def read_sales_csv(
    spark: SparkSession, folder: str, encoding: str = "iso-8859-1", files: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The four sales tables from header CSV files (Latin-1), every column as text.

    By default each table is ``<folder>/<table name>``; pass ``files=DATASET_FILES`` for a
    folder laid out like the published dataset.
    """
    return read_csv_bundle(spark, folder, TABLES, encoding, files)


def load_lines(spark: SparkSession, path: str | list[str], out_dir: str, encoding: str = "iso-8859-1") -> DataFrame:
    """Loads order lines from CSV files; damaged lines are set aside with their text and never stop the load.

    One pass writes the good lines to ``out_dir/damaged=false`` and the others to
    ``out_dir/damaged=true``. Returns both, a damaged one as its ``bad_line`` only.
    """
    found = read_csv_lines(spark, path, schemas.ORDER_DETAILS, encoding)
    damaged = F.col("bad_line").isNotNull()
    watched, seen = observe(found.withColumn("damaged", damaged), "sales_lines", {"damaged": F.count_if(damaged)})
    write_parquet(watched, out_dir, partition_by=["damaged"])
    if seen.get["damaged"]:
        log.warning("%d damaged order lines set aside in %s/damaged=true", seen.get["damaged"], out_dir)
    placed = T.StructType([*found.schema.fields, T.StructField("damaged", T.BooleanType())])
    return spark.read.schema(placed).parquet(out_dir).drop("damaged")


def batch_job_from_csv(
    spark: SparkSession, folder: str, out_dir: str, encoding: str = "iso-8859-1", files: dict[str, str] | None = None
) -> DataFrame:
    """Runs the sales job over CSV files (see ``read_sales_csv``), without damaged order lines.

    These are set aside with their text in a folder that a warning names.
    """
    try:
        tables = read_sales_csv(spark, folder, encoding, files)
        details = f"{folder.rstrip('/')}/{(files or {}).get('order_details', 'order_details')}"
        found = load_lines(spark, details, run_dir(spark, "sales-order-lines"), encoding).filter("bad_line is null")
    except Exception as exc:
        log.error("sales job cannot read its input: %s", exc)
        raise
    lines = found.select(*[F.col(c).cast("string").alias(c) for c in schemas.ORDER_DETAILS.names])
    return batch_job(spark, tables | {"order_details": lines}, out_dir)


def menu(tables: dict[str, DataFrame]) -> DataFrame:
    """Menu items with their recipe and category."""
    items = tables["pizzas"].select("pizza_id", "pizza_type_id")
    recipes = tables["pizza_types"].select("pizza_type_id", "category", "ingredients")
    return items.join(recipes, "pizza_type_id", "inner")


def lines(tables: dict[str, DataFrame], orders: DataFrame | None = None) -> DataFrame:
    """Order lines with their order's date and time and their item's category and ingredients.

    ``orders`` may be a filtered ``pizza_orders``; its filter then limits the lines.
    """
    orders = tables["pizza_orders"] if orders is None else orders
    details = tables["order_details"].select("order_id", "pizza_id", "quantity")
    dated = details.join(orders.select("order_id", "date", "time"), "order_id", "inner")
    return dated.join(menu(tables), "pizza_id", "inner")


def item_count(tables: dict[str, DataFrame], pattern: str = "cali_ckn%", date: str = "2015-01-04") -> DataFrame:
    """Order lines on ``date`` whose ``pizza_id`` matches the SQL LIKE ``pattern``.

    ``_`` matches any one character and ``%`` any run; quantity is ignored.
    """
    orders = tables["pizza_orders"].filter(F.col("date") == F.lit(date)).select("order_id")
    details = tables["order_details"].filter(F.col("pizza_id").like(pattern)).select("order_id")
    return details.join(orders, "order_id", "inner").agg(F.count(F.lit(1)).alias("line_count"))


ITEM_COUNT_SQL = """
SELECT count(*) AS line_count FROM order_details d JOIN pizza_orders o ON d.order_id = o.order_id
WHERE o.date = '2015-01-04' AND d.pizza_id LIKE 'cali_ckn%'
"""


def ingredients_at(tables: dict[str, DataFrame], date: str = "2015-01-02", time: str = "18:27:50") -> DataFrame:
    """Ingredients of a pizza ordered at ``date`` and ``time`` (the smallest text when several)."""
    orders = tables["pizza_orders"].filter((F.col("date") == F.lit(date)) & (F.col("time") == F.lit(time)))
    found = lines(tables, orders).select("ingredients")
    return first_in_order(found, [F.asc_nulls_last("ingredients")])


INGREDIENTS_AT_SQL = """
SELECT t.ingredients FROM order_details d
JOIN pizza_orders o ON d.order_id = o.order_id
JOIN pizzas p ON d.pizza_id = p.pizza_id
JOIN pizza_types t ON p.pizza_type_id = t.pizza_type_id
WHERE o.date = '2015-01-02' AND o.time = '18:27:50'
ORDER BY t.ingredients LIMIT 1
"""


def top_category(tables: dict[str, DataFrame], start: str = "2015-01-01", end: str = "2015-01-08") -> DataFrame:
    """The category with the most order lines dated ``start`` to ``end`` inclusive.

    Ties go to the category first in ascending order; no row when no line qualifies.
    """
    orders = tables["pizza_orders"].filter(F.col("date").between(F.lit(start), F.lit(end)))
    counts = lines(tables, orders).groupBy("category").agg(F.count(F.lit(1)).alias("category_count"))
    return first_in_order(counts, [F.desc("category_count"), F.asc_nulls_last("category")])


TOP_CATEGORY_SQL = """
SELECT t.category, count(*) AS category_count FROM order_details d
JOIN pizza_orders o ON d.order_id = o.order_id
JOIN pizzas p ON d.pizza_id = p.pizza_id
JOIN pizza_types t ON p.pizza_type_id = t.pizza_type_id
WHERE o.date BETWEEN '2015-01-01' AND '2015-01-08'
GROUP BY t.category ORDER BY category_count DESC, t.category LIMIT 1
"""


def daily_category(tables: dict[str, DataFrame]) -> DataFrame:
    """Order lines and pizzas (summed quantity) per order date and category."""
    return lines(tables).groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("pizza_count"),
    )


DAILY_CATEGORY_SQL = """
SELECT o.date, t.category, count(*) AS line_count, CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS pizza_count
FROM order_details d
JOIN pizza_orders o ON d.order_id = o.order_id
JOIN pizzas p ON d.pizza_id = p.pizza_id
JOIN pizza_types t ON p.pizza_type_id = t.pizza_type_id
GROUP BY o.date, t.category
"""


def top_category_per_day(tables: dict[str, DataFrame]) -> DataFrame:
    """For every order date, the category with the most lines (ties to the smallest name)."""
    orders = tables["pizza_orders"].filter(F.col("date").isNotNull())
    counts = lines(tables, orders).groupBy("date", "category").agg(F.count(F.lit(1)).alias("category_count"))
    best = top_per_group(counts, ["date"], [F.desc("category_count"), F.asc_nulls_last("category")], 1)
    return best.select("date", "category", "category_count")


TOP_CATEGORY_PER_DAY_SQL = """
WITH c AS (SELECT o.date, t.category, count(*) AS category_count FROM order_details d
           JOIN pizza_orders o ON d.order_id = o.order_id
           JOIN pizzas p ON d.pizza_id = p.pizza_id
           JOIN pizza_types t ON p.pizza_type_id = t.pizza_type_id
           WHERE o.date IS NOT NULL GROUP BY o.date, t.category)
SELECT date, category, category_count FROM c
QUALIFY row_number() OVER (PARTITION BY date ORDER BY category_count DESC, category) = 1
"""


def orphan_checks(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict]:
    """Order lines flagged with whether their order and menu item exist.

    Each lookup side is reduced to distinct keys first, so a repeated order or item never
    multiplies a line.
    """
    order_ids = tables["pizza_orders"].select("order_id").distinct().withColumn("_has_order", F.lit(True))
    item_ids = tables["pizzas"].select("pizza_id").distinct().withColumn("_has_item", F.lit(True))
    flagged = (
        tables["order_details"]
        .join(order_ids, "order_id", "left")
        .join(item_ids, "pizza_id", "left")
    )
    checks = {
        "no_order": F.col("_has_order").isNull(),
        "no_pizza": F.col("pizza_id").isNull() | F.col("_has_item").isNull(),
        "no_quantity": F.col("quantity").isNull(),
    }
    return flagged, checks


def orphan_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order line and failed check: ``no_order``, ``no_pizza`` or ``no_quantity``."""
    flagged, checks = orphan_checks(tables)
    return one_row_per_reason(flagged, checks, ["order_details_id", "order_id", "pizza_id"])


ORPHAN_LINES_SQL = """
SELECT order_details_id, order_id, pizza_id, 'no_order' AS reason FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM pizza_orders o WHERE o.order_id = d.order_id)
UNION ALL
SELECT order_details_id, order_id, pizza_id, 'no_pizza' FROM order_details d
WHERE d.pizza_id IS NULL OR NOT EXISTS (SELECT 1 FROM pizzas p WHERE p.pizza_id = d.pizza_id)
UNION ALL
SELECT order_details_id, order_id, pizza_id, 'no_quantity' FROM order_details WHERE quantity IS NULL
"""


CHECKED_LINES_SCHEMA = (
    "order_details_id bigint, order_id bigint, pizza_id string, quantity int, reasons array<string>, rejected boolean"
)


#: Setting: so many partitions' files may be open in a task, which then writes its rows unsorted.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def quarantine_orphans(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Writes every order line once, with the checks it fails, partitioned by ``rejected``.

    ``rejected=false`` holds the lines that pass every check (the good lines, original
    columns); ``rejected=true`` the quarantine, whose ``reasons`` array names each failed check.
    One pass over the lines writes both. Each task keeps both files open, as it would otherwise
    sort all of its lines by ``rejected`` first and hold them in memory for that.
    """
    flagged, checks = orphan_checks(tables)
    columns = tables["order_details"].columns
    with_reasons = flagged.select(*columns, reasons(checks).alias("reasons"))
    marked = with_reasons.withColumn("rejected", F.size("reasons") > 0)
    conf, before = marked.sparkSession.conf, marked.sparkSession.conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(max(2, int(before))))
    try:
        write_parquet(marked, out_dir, partition_by=["rejected"])
    finally:
        conf.set(OPEN_FILES, before)


def good_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Order lines that passed every check, from ``quarantine_orphans``."""
    return spark.read.parquet(out_dir).filter("not rejected").drop("reasons", "rejected")


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine from ``quarantine_orphans``, one row per line and failed check."""
    quarantine = spark.read.schema(CHECKED_LINES_SCHEMA).parquet(out_dir).filter("rejected")
    return quarantine.select("order_details_id", "order_id", "pizza_id", F.explode("reasons").alias("reason"))


def orders_typed(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed orders, unparseable orders) from order headers with text date and time.

    A header is typed when its date is a real ``yyyy-MM-dd`` date and its time ``HH:mm:ss``
    on a 24-hour clock; ``order_ts`` is that instant in UTC.
    """
    date = iso_date(F.col("date"))
    parsed = orders.withColumn("_date", date)
    good, bad = split_rows(parsed, F.col("_date").isNotNull() & clock_time_ok(F.col("time")))
    typed = good.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("_date").alias("order_date"),
        utc_timestamp(F.col("_date"), F.col("time")).alias("order_ts"),
        F.substring(F.col("time"), 1, 2).cast("int").alias("order_hour"),
    )
    return typed, bad.drop("_date")


ORDERS_TYPED_SQL = """
SELECT order_id, CAST(date AS DATE) AS order_date,
       CAST(CAST(date AS DATE) + CAST(time AS TIME) AS TIMESTAMPTZ) AS order_ts,
       CAST(substr(time, 1, 2) AS INTEGER) AS order_hour
FROM pizza_orders
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
  AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

TYPED_ORDERS_SCHEMA = "order_id bigint, order_date date, order_ts timestamp, order_hour int"


def stage_orders(orders: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Writes typed headers partitioned by ``order_date`` and the rest, raw, to a quarantine.

    Rows are rebalanced on ``order_date`` first: adaptive execution keeps a date's rows
    together, so a date gets files from one or a few tasks instead of one from every task, and
    it splits a date holding a large share of the orders over several tasks and merges small
    partitions, without a sampling pass.
    """
    typed, bad = orders_typed(orders)
    write_parquet(typed.hint("rebalance", "order_date"), out_dir, partition_by=["order_date"])
    write_parquet(bad, quarantine_dir)


def batch_answers(
    tables: dict[str, DataFrame],
    pattern: str = "cali_ckn%",
    count_date: str = "2015-01-04",
    at_date: str = "2015-01-02",
    at_time: str = "18:27:50",
    start: str = "2015-01-01",
    end: str = "2015-01-08",
) -> DataFrame:
    """The three sales answers as one row, from one pass over the order lines.

    The orders are filtered to the union of the three questions' dates before the join, the
    menu is joined from the left ( so lines of unknown items still count for the first
    answer), and conditional aggregates per category are combined into ``cali_ckn_lines``,
    ``ingredients`` (the smallest text at the instant), ``top_category`` and
    ``top_category_count`` (largest count, ties to the smaller name; null when no line).
    """
    on_count_date = F.col("date") == F.lit(count_date)
    at_instant = (F.col("date") == F.lit(at_date)) & (F.col("time") == F.lit(at_time))
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    orders = tables["pizza_orders"].filter(on_count_date | at_instant | in_range).select("order_id", "date", "time")
    details = tables["order_details"].select("order_id", "pizza_id")
    dated = details.join(orders, "order_id", "inner").join(menu(tables), "pizza_id", "left")
    matched = F.col("category").isNotNull()
    per_category = dated.groupBy("category").agg(
        F.count_if(on_count_date & F.coalesce(F.col("pizza_id").like(pattern), F.lit(False))).alias("item_lines"),
        F.min(F.when(at_instant & matched, F.col("ingredients"))).alias("ingredients"),
        F.count_if(in_range & matched).alias("range_lines"),
    )
    best = F.min(
        F.when(
            F.col("range_lines") > 0,
            F.struct((-F.col("range_lines")).alias("neg"), F.col("category").alias("category"), F.col("range_lines").alias("n")),
        )
    )
    combined = per_category.agg(
        F.coalesce(F.sum("item_lines"), F.lit(0)).cast("bigint").alias("cali_ckn_lines"),
        F.min("ingredients").alias("ingredients"),
        best.alias("best"),
    )
    return combined.select(
        "cali_ckn_lines",
        "ingredients",
        F.col("best.category").alias("top_category"),
        F.col("best.n").cast("bigint").alias("top_category_count"),
    )


def batch_job(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The three sales answers as one row, logged and written as Parquet to ``out_dir``.

    Columns: ``cali_ckn_lines``, ``ingredients``, ``top_category``, ``top_category_count``;
    an answer with no row gives nulls. A rerun replaces the output.
    """
    write_parquet(batch_answers(tables), out_dir, mode="overwrite")
    result = spark.read.parquet(out_dir)
    row = result.first()
    log.info("cali_ckn lines on 2015-01-04: %s", row["cali_ckn_lines"])
    log.info("ingredients of the pizza ordered on 2015-01-02 at 18:27:50: %s", row["ingredients"])
    log.info("most sold category from 2015-01-01 to 2015-01-08: %s (%s lines)", row["top_category"], row["top_category_count"])
    return result


def batch_job_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs the sales job over the Parquet tables in ``folder``, every column read as text."""
    out_dir = out_dir or run_dir(spark, "sales-batch-job")
    try:
        tables = read_sales_as_text(spark, folder)
    except Exception as exc:
        log.error("sales job cannot read its inputs: %s", exc)
        raise
    return batch_job(spark, tables, out_dir)


BATCH_JOB_SQL = f"""
SELECT ({ITEM_COUNT_SQL.strip()}) AS cali_ckn_lines,
       ({INGREDIENTS_AT_SQL.strip()}) AS ingredients,
       (SELECT category FROM ({TOP_CATEGORY_SQL.strip()})) AS top_category,
       (SELECT category_count FROM ({TOP_CATEGORY_SQL.strip()})) AS top_category_count
"""


def item_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return item_count(read_sales(spark, folder))


def ingredients_at_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients_at(read_sales(spark, folder))


def top_category_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_category(read_sales(spark, folder))


def daily_category_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_category(read_sales(spark, folder))


def top_category_per_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_category_per_day(read_sales(spark, folder))


def orphan_lines_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Splits the order lines into good ones and a quarantine under ``out_dir``; returns the latter."""
    out_dir = out_dir or run_dir(spark, "sales-orphan-lines")
    quarantine_orphans(read_sales(spark, folder), out_dir)
    return rejected_lines(spark, out_dir)


def orders_typed_from_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stages the order headers under ``out_dir`` and returns the typed folder read back."""
    out_dir = out_dir or run_dir(spark, "sales-orders-typed")
    orders = read_table(spark, folder, "pizza_orders")
    stage_orders(orders, f"{out_dir}/orders", f"{out_dir}/quarantine")
    staged = spark.read.schema(TYPED_ORDERS_SCHEMA).parquet(f"{out_dir}/orders")
    return staged.select("order_id", "order_date", "order_ts", "order_hour")


# --- wider sales reports -------------------------------------------------------------------


def hourly_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Order lines and pizzas per hour of the day, over orders whose date and time parse.

    Shows the lunch and dinner peaks; lines of unparseable or missing orders drop out.
    """
    typed, _ = orders_typed(tables["pizza_orders"])
    details = tables["order_details"].select("order_id", "quantity")
    joined = details.join(typed.select("order_id", "order_hour"), "order_id", "inner")
    return joined.groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("pizza_count"),
    )


HOURLY_LINES_SQL = """
WITH o AS (SELECT order_id, CAST(substr(time, 1, 2) AS INTEGER) AS order_hour FROM pizza_orders
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
             AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT o.order_hour, count(*) AS line_count, CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS pizza_count
FROM order_details d JOIN o ON d.order_id = o.order_id GROUP BY o.order_hour
"""


def category_revenue(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines, pizzas and revenue (quantity times menu price, rounded to cents) per category."""
    items = tables["pizzas"].select("pizza_id", "pizza_type_id", "price")
    recipes = tables["pizza_types"].select("pizza_type_id", "category")
    priced = items.join(recipes, "pizza_type_id", "inner")
    details = tables["order_details"].select("order_id", "pizza_id", "quantity")
    dated = details.join(tables["pizza_orders"].select("order_id"), "order_id", "inner")
    joined = dated.join(priced, "pizza_id", "inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("pizza_count"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price").cast("decimal(10,2)")), F.lit(0)).cast("double").alias("revenue"),
    )


CATEGORY_REVENUE_SQL = """
SELECT t.category, count(*) AS line_count, CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS pizza_count,
       round(coalesce(sum(d.quantity * p.price), 0.0), 2) AS revenue
FROM order_details d
JOIN pizza_orders o ON d.order_id = o.order_id
JOIN pizzas p ON d.pizza_id = p.pizza_id
JOIN pizza_types t ON p.pizza_type_id = t.pizza_type_id
GROUP BY t.category
"""


def hourly_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_lines(read_sales(spark, folder))


def category_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue(read_sales(spark, folder))


def pizzas_per_order(tables: dict[str, DataFrame]) -> DataFrame:
    """How many orders have each number of lines and pizzas (orders with no line count as 0).

    Lines are first reduced to one row per order (partial aggregation, so an order with very
    many lines costs one row per partition), then joined to the distinct existing orders; both
    sides are keyed by ``order_id``, so the join needs no further shuffle of the lines.
    """
    per_order = tables["order_details"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("pizzas")
    )
    orders = tables["pizza_orders"].select("order_id").distinct()
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines_per_order"),
        F.coalesce(F.col("pizzas"), F.lit(0)).cast("bigint").alias("pizzas_per_order"),
    ).agg(F.count(F.lit(1)).alias("order_count"))


PIZZAS_PER_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM pizza_orders),
l AS (SELECT order_id, count(*) AS n, coalesce(sum(quantity), 0) AS q FROM order_details GROUP BY order_id)
SELECT CAST(coalesce(l.n, 0) AS BIGINT) AS lines_per_order, CAST(coalesce(l.q, 0) AS BIGINT) AS pizzas_per_order,
       count(*) AS order_count
FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1, 2
"""


def pizzas_per_order_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pizzas_per_order(read_sales(spark, folder))
