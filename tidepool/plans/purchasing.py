"""What is bought together, and what the kitchen needs for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.sales import read_sales

#: An item of a list: anything but commas, except inside double quotes.
LIST_ITEM = r'(?:[^,"]++|"[^"]*+(?:"|$))++'


def basket_pairs(tables: dict[str, DataFrame]) -> DataFrame:
    """Kinds of pizza ordered together: ``both_orders``, the orders of each, and the ``lift`` over chance.

    A basket is the set of kinds in an order, at most the whole menu however many lines it has. Equal
    baskets are counted before their pairs are listed, so the work grows with the different baskets.
    Kinds are numbered in the order of their names, as numbers take less room in a basket.
    """
    items = tables["pizzas"].select("pizza_id", "pizza_type_id").distinct()
    number = F.dense_rank().over(Window.orderBy("pizza_type_id"))
    items = items.withColumn("kind", F.when(F.col("pizza_type_id").isNotNull(), number))
    sold = tables["order_details"].select("order_id", "pizza_id").join(items.select("pizza_id", "kind"), "pizza_id")
    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    baskets = baskets.groupBy("kinds").agg(F.count("*").alias("orders"))

    # Outer, as the filter on empty baskets that Spark adds otherwise would have them counted again for the total.
    firsts = baskets.select(F.explode_outer("kinds").alias("a"), "kinds", "orders")
    pairs = firsts.select("a", F.explode_outer("kinds").alias("b"), "orders").filter("a < b")
    both = pairs.groupBy("a", "b").agg(F.sum("orders").alias("both_orders"))
    each = firsts.groupBy(F.col("a").alias("kind")).agg(F.sum("orders").alias("orders"))
    each = each.join(items.select("kind", "pizza_type_id").distinct(), "kind")
    side = lambda name: each.select(F.col("kind").alias(name), F.col("pizza_type_id").alias(f"type_{name}"), F.col("orders").alias(f"orders_{name}"))
    total = baskets.agg(F.sum("orders")).scalar()
    lift = F.col("both_orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    found = both.join(side("a"), "a").join(side("b"), "b")
    return found.select("type_a", "type_b", "both_orders", "orders_a", "orders_b", lift.alias("lift"))


BASKET_PAIRS_SQL = """
WITH k AS (SELECT DISTINCT d.order_id, p.pizza_type_id AS kind FROM order_details d JOIN pizzas p ON d.pizza_id = p.pizza_id),
n AS (SELECT kind, count(*) AS orders FROM k GROUP BY kind),
b AS (SELECT a.kind AS type_a, b.kind AS type_b, count(*) AS both_orders FROM k a JOIN k b ON a.order_id = b.order_id AND a.kind < b.kind GROUP BY ALL)
SELECT type_a, type_b, both_orders, x.orders AS orders_a, y.orders AS orders_b,
       both_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM k) / (x.orders::DOUBLE * y.orders) AS lift
FROM b JOIN n x ON x.kind = type_a JOIN n y ON y.kind = type_b
"""


def list_items(text: Column) -> Column:
    """Distinct items of a comma-separated list, without surrounding spaces and then double quotes.

    Commas inside double quotes belong to the item, also where the last quote is missing.
    """
    items = F.transform(F.regexp_extract_all(text, F.lit(LIST_ITEM), F.lit(0)), lambda item: F.btrim(F.btrim(item, F.lit(" ")), F.lit('"')))
    return F.array_distinct(F.filter(items, lambda item: item != ""))


def ingredient_demand(tables: dict[str, DataFrame]) -> DataFrame:
    """Pizzas sold per order date and ingredient they need.

    Quantities are summed per date and menu item first, so order lines never multiply by ingredients.
    """
    orders = tables["pizza_orders"].select("order_id", "date")
    sold = tables["order_details"].select("order_id", "pizza_id", "quantity").join(orders, "order_id")
    sold = sold.groupBy("date", "pizza_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("pizzas"))
    recipes = tables["pizza_types"].select("pizza_type_id", F.explode(list_items(F.col("ingredients"))).alias("ingredient"))
    needs = tables["pizzas"].select("pizza_id", "pizza_type_id").join(recipes, "pizza_type_id")
    return sold.join(needs, "pizza_id").groupBy("date", "ingredient").agg(F.sum("pizzas").cast("bigint").alias("pizza_count"))


INGREDIENT_DEMAND_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS recipe, pizza_type_id, ingredients FROM pizza_types),
i AS (SELECT DISTINCT recipe, pizza_type_id, trim(trim(unnest(regexp_extract_all(ingredients, '(?:[^,"]|"[^"]*(?:"|$))+')), ' '), '"') AS ingredient FROM r)
SELECT o.date, i.ingredient, CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS pizza_count
FROM order_details d JOIN pizza_orders o ON d.order_id = o.order_id JOIN pizzas p ON d.pizza_id = p.pizza_id
JOIN i ON p.pizza_type_id = i.pizza_type_id WHERE i.ingredient <> '' GROUP BY o.date, i.ingredient
"""


def basket_pairs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return basket_pairs(read_sales(spark, folder))


def ingredient_demand_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_demand(read_sales(spark, folder))
