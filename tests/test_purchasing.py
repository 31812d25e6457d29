"""Baskets, ingredients and the checked load of order lines."""

import logging
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, tables_dir
from tidepool import schemas
from tidepool.plans import purchasing, sales


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_baskets_and_ingredients_match_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same(purchasing.basket_pairs_from_tables(spark, folder), purchasing.BASKET_PAIRS_SQL, folder)
    assert_same(purchasing.ingredient_demand_from_tables(spark, folder), purchasing.INGREDIENT_DEMAND_SQL, folder)


def test_one_order_with_very_many_lines(spark):
    menu = spark.range(30).select(F.format_string("p%02d", "id").alias("pizza_id"), F.format_string("t%02d", F.col("id") % 15).alias("pizza_type_id"))
    long = spark.range(60_000).select(F.lit(1).alias("order_id"), F.format_string("p%02d", F.col("id") % 30).alias("pizza_id"))
    short = spark.createDataFrame([(2, "p00"), (2, "p01"), (3, "p00"), (4, "unknown"), (4, None)], "order_id int, pizza_id string")
    found = purchasing.basket_pairs({"pizzas": menu, "order_details": long.union(short)}).collect()
    assert len(found) == 15 * 14 // 2
    first = next(r for r in found if (r.type_a, r.type_b) == ("t00", "t01"))
    assert (first.both_orders, first.orders_a, first.orders_b, first.lift) == (2, 3, 2, 1.0)


def test_baskets_of_unknown_kinds_and_of_no_order_count(spark):
    menu = [("p1", "b"), ("p1", "b"), ("p2", "a"), ("p3", None), ("p4", "B"), (None, "c"), ("p5", "a"), ("p5", "b")]
    lines = [(1, "p1"), (1, "p2"), (1, "p1"), (2, "p3"), (3, "p3"), (3, "p1"), (None, "p1"), (None, "p4"), (4, None), (5, "p9"), (6, "p5")]
    tables = {"pizzas": spark.createDataFrame(menu, "pizza_id string, pizza_type_id string"), "order_details": spark.createDataFrame(lines, "order_id int, pizza_id string")}
    found = {tuple(r)[:5]: r.lift for r in purchasing.basket_pairs(tables).collect()}
    assert found == {("a", "b", 2, 2, 4): 1.25, ("B", "b", 1, 1, 4): 1.25}
    assert purchasing.basket_pairs(tables | {"order_details": tables["order_details"].limit(0)}).count() == 0


def test_baskets_are_gathered_once(spark):
    tables = sales.read_sales(spark, tables_dir("sf0.001"))
    spark.sparkContext.setJobGroup("baskets", "basket pairs before their result is asked for")
    found = purchasing.basket_pairs(tables)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("baskets")
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall(r"ReusedExchange \[kinds.* hashpartitioning\(kinds", plan)) == 2  # for the orders of each kind and of all


def test_list_items_respect_quotes(spark):
    texts = ['Olives, "Cheese, aged" ,, Olives ,  Jalapeño', '"open, to the end', "", None, ' " a " ,b"c,d"e']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    found = [r[0] for r in rows.select(purchasing.list_items(F.col("t"))).collect()]
    assert found == [["Olives", "Cheese, aged", "Jalapeño"], ["open, to the end"], [], None, [" a ", 'b"c,d"e']]


def test_damaged_lines_are_set_aside_with_their_text(spark, scratch, caplog):
    # Lines made up for the test; some are damaged on purpose.
    good = ['1,10,"jalapeño, hot",2', "2,,big,", ',,"say ""hi""",3', "4,11,,1"]
    bad = ["5,12,big", "6,12,big,1,x", "7,12,big,two", "8,12,big,1.5", "x,12,big,1", "", '9,12,"big,1', "99999999999999999999,1,a,1"]
    text = "\n".join(["order_details_id,order_id,pizza_id,quantity", *good, *bad]) + "\n"
    with open(os.path.join(scratch, "lines.csv"), "wb") as out:
        out.write(text.encode("iso-8859-1"))
    with caplog.at_level(logging.WARNING, "tidepool.sales"):
        rows = sales.load_lines(spark, os.path.join(scratch, "lines.csv"), os.path.join(scratch, "out")).collect()
    fields = schemas.ORDER_DETAILS.names
    assert {tuple(r[f] for f in fields) for r in rows if r.bad_line is None} == {
        (1, 10, "jalapeño, hot", 2), (2, None, "big", None), (None, None, 'say "hi"', 3), (4, 11, None, 1)
    }
    assert sorted(r.bad_line for r in rows if r.bad_line is not None) == sorted(bad)
    assert all(r[f] is None for r in rows if r.bad_line is not None for f in fields)
    assert f"{len(bad)} damaged order lines" in caplog.text


def test_the_sales_job_leaves_out_damaged_lines(spark, scratch, caplog):
    tables = sales.read_sales(spark, tables_dir("sf0.001"))
    for name, rows in tables.items():
        rows.write.csv(os.path.join(scratch, "csv", name), header=True, escape='"', encoding="ISO-8859-1")
    with open(os.path.join(scratch, "csv", "order_details", "damaged.csv"), "w") as out:
        out.write("order_details_id,order_id,pizza_id,quantity\n1,1,cali_ckn_l\n")
    found = sales.batch_job_from_csv(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "out"))
    plain = sales.batch_job(spark, sales.read_sales_as_text(spark, tables_dir("sf0.001")), os.path.join(scratch, "plain"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert "1 damaged order lines" in caplog.text
    with pytest.raises(Exception):
        sales.batch_job_from_csv(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "none"))
    assert "sales job cannot read its input" in caplog.text
