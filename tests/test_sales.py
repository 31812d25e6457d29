"""Sales jobs on small hand-built tables (made up for the tests)."""

import datetime
import os

from tidepool.plans import sales


def tables(spark, details, orders, pizzas=None, types=None):
    pizzas = pizzas or [("cali_ckn_s", "cali_ckn", "S", 12.0), ("caliXckn_s", "calix", "S", 1.0),
                        ("big_meat_l", "big_meat", "L", 20.0)]
    types = types or [("cali_ckn", "California", "Chicken", "Chicken, Peppers"),
                      ("calix", "Cali X", "Veggie", "Corn, \"Sweet\" Peas"),
                      ("big_meat", "Big Meat", "Classic", "Beef, Jalapeño Peppers")]
    return {
        "order_details": spark.createDataFrame(details, "order_details_id bigint, order_id bigint, pizza_id string, quantity int"),
        "pizza_orders": spark.createDataFrame(orders, "order_id bigint, date string, time string"),
        "pizzas": spark.createDataFrame(pizzas, "pizza_id string, pizza_type_id string, size string, price double"),
        "pizza_types": spark.createDataFrame(types, "pizza_type_id string, name string, category string, ingredients string"),
    }


ORDERS = [(1, "2015-01-04", "12:00:00"), (2, "2015-01-04", "18:27:50"), (3, "2015-01-02", "18:27:50"),
          (4, "2015-01-08", "11:00:00"), (5, "2015-01-09", "11:00:00"), (6, None, "10:00:00")]
DETAILS = [(1, 1, "cali_ckn_s", 3), (2, 1, "caliXckn_s", 1), (3, 2, "cali_ckn_s", 1), (4, 99, "cali_ckn_s", 1),
           (5, 3, "big_meat_l", 1), (6, 3, "cali_ckn_s", 1), (7, 4, "big_meat_l", 2), (8, 5, "big_meat_l", 1),
           (9, 6, None, None), (10, 1, "seasonal_special_l", 1)]


def test_item_count_counts_lines_with_like_wildcards(spark):
    t = tables(spark, DETAILS, ORDERS)
    assert sales.item_count(t).first()["line_count"] == 3
    assert sales.item_count(t, pattern="cali\\_ckn%").first()["line_count"] == 2
    repeated = tables(spark, DETAILS, ORDERS + [(1, "2015-01-04", "12:00:00")])
    assert sales.item_count(repeated).first()["line_count"] == 5


def test_ingredients_at_takes_smallest_and_no_match_gives_no_row(spark):
    t = tables(spark, DETAILS, ORDERS)
    assert sales.ingredients_at(t).first()["ingredients"] == "Beef, Jalapeño Peppers"
    assert sales.ingredients_at(t, time="00:00:00").count() == 0


def test_top_category_inclusive_dates_and_ties(spark):
    t = tables(spark, DETAILS, ORDERS)
    # Chicken: lines 1, 3, 6; Veggie: line 2; Classic: lines 5, 7 (line 8 is on 2015-01-09).
    assert tuple(sales.top_category(t).first()) == ("Chicken", 3)
    assert tuple(sales.top_category(t, "2015-01-02", "2015-01-02").first()) == ("Chicken", 1)
    assert sales.top_category(t, "2016-01-01", "2016-01-02").count() == 0


def test_daily_category_and_top_per_day(spark):
    t = tables(spark, DETAILS, ORDERS)
    daily = {(r["date"], r["category"]): (r["line_count"], r["pizza_count"]) for r in sales.daily_category(t).collect()}
    assert daily[("2015-01-04", "Chicken")] == (2, 4)
    assert daily[("2015-01-02", "Classic")] == (1, 1)
    best = {r["date"]: (r["category"], r["category_count"]) for r in sales.top_category_per_day(t).collect()}
    assert best["2015-01-02"] == ("Chicken", 1)
    assert None not in best


def test_orphan_lines_give_one_row_per_reason(spark):
    t = tables(spark, DETAILS, ORDERS)
    got = sorted((r["order_details_id"], r["reason"]) for r in sales.orphan_lines(t).collect())
    assert got == [(4, "no_order"), (9, "no_pizza"), (9, "no_quantity"), (10, "no_pizza")]


def test_quarantine_orphans_splits_good_and_rejected(spark, scratch):
    t = tables(spark, DETAILS, ORDERS)
    out = os.path.join(scratch, "lines")
    sales.quarantine_orphans(t, out)
    assert sales.good_lines(spark, out).count() == 7
    assert sales.good_lines(spark, out).columns == t["order_details"].columns
    got = sorted((r["order_details_id"], r["reason"]) for r in sales.rejected_lines(spark, out).collect())
    assert got == sorted((r["order_details_id"], r["reason"]) for r in sales.orphan_lines(t).collect())


def test_quarantine_orphans_keeps_both_files_open_instead_of_sorting(spark, scratch, monkeypatch):
    before, seen, write = spark.conf.get(sales.OPEN_FILES), [], sales.write_parquet

    def recorded(*args, **kwargs):
        seen.append(int(spark.conf.get(sales.OPEN_FILES)))
        write(*args, **kwargs)

    monkeypatch.setattr(sales, "write_parquet", recorded)
    sales.quarantine_orphans(tables(spark, DETAILS, ORDERS), os.path.join(scratch, "unsorted"))
    assert seen == [2] and spark.conf.get(sales.OPEN_FILES) == before


def test_orders_typed_quarantines_bad_headers(spark, scratch):
    orders = spark.createDataFrame(
        [(1, "2015-01-02", "18:27:50"), (2, "2015-02-30", "10:00:00"), (3, "2015-1-2", "10:00:00"),
         (4, "2015-01-02", "24:00:00"), (5, None, "10:00:00"), (6, "2015-01-02", "9:00:00"), (1, "2015-01-02", "18:27:50")],
        "order_id bigint, date string, time string",
    )
    typed, bad = sales.orders_typed(orders)
    rows = typed.collect()
    assert len(rows) == 2
    assert rows[0]["order_ts"] == datetime.datetime(2015, 1, 2, 18, 27, 50)
    assert rows[0]["order_hour"] == 18 and rows[0]["order_date"] == datetime.date(2015, 1, 2)
    assert sorted(r["order_id"] for r in bad.collect()) == [2, 3, 4, 5, 6]
    sales.stage_orders(orders, os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine"))
    assert os.path.isdir(os.path.join(scratch, "typed", "order_date=2015-01-02"))
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 5


def test_latin1_csv_bundle_reads_text(spark, scratch):
    files = {
        "order_details": "order_details_id,order_id,pizza_id,quantity\n1,1,cali_ckn_s,2\n2,1,,\n",
        "pizza_orders": "order_id,date,time\n1,2015-01-04,12:00:00\n",
        "pizzas": "pizza_id,pizza_type_id,size,price\ncali_ckn_s,cali_ckn,S,17.5\n",
        "pizza_types": 'pizza_type_id,name,category,ingredients\ncali_ckn,Cali,Chicken,"Jalapeño, ""hot"" Peppers"\n',
    }
    for name, text in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.csv"), "wb") as fh:
            fh.write(text.encode("iso-8859-1"))
    t = sales.read_sales_csv(spark, scratch, encoding="latin1")
    assert set(t) == set(sales.TABLES)
    assert all(dtype == "string" for df in t.values() for _, dtype in df.dtypes)
    assert t["pizza_types"].first()["ingredients"] == 'Jalapeño, "hot" Peppers'
    assert sorted(tuple(r) for r in t["order_details"].collect()) == [("1", "1", "cali_ckn_s", "2"), ("2", "1", None, None)]
    assert sales.item_count(t).first()["line_count"] == 1


def test_one_pass_answers_match_the_separate_queries(spark):
    t = tables(spark, DETAILS, ORDERS)
    for params in [{}, {"count_date": "2015-01-02", "at_time": "00:00:00", "start": "2016-01-01", "end": "2016-01-02"}]:
        row = sales.batch_answers(t, **params).first()
        count_date = params.get("count_date", "2015-01-04")
        at_time = params.get("at_time", "18:27:50")
        start, end = params.get("start", "2015-01-01"), params.get("end", "2015-01-08")
        assert row["cali_ckn_lines"] == sales.item_count(t, date=count_date).first()["line_count"]
        ingredients = sales.ingredients_at(t, time=at_time).collect()
        assert row["ingredients"] == (ingredients[0]["ingredients"] if ingredients else None)
        top = sales.top_category(t, start, end).collect()
        assert (row["top_category"], row["top_category_count"]) == (tuple(top[0]) if top else (None, None))


def test_csv_bundle_with_dataset_file_names(spark, scratch):
    files = {
        "order_details.csv": "order_details_id,order_id,pizza_id,quantity\n1,1,cali_ckn_s,1\n",
        "orders.csv": "order_id,date,time\n1,2015-01-04,12:00:00\n",
        "pizzas.csv": "pizza_id,pizza_type_id,size,price\ncali_ckn_s,cali_ckn,S,12.75\n",
        "pizza_types.csv": "pizza_type_id,name,category,ingredients\ncali_ckn,Cali,Chicken,Chicken\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(text.encode("iso-8859-1"))
    t = sales.read_sales_csv(spark, scratch, files=sales.DATASET_FILES)
    assert sales.item_count(t).first()["line_count"] == 1
    assert tuple(sales.top_category(t, "2015-01-04", "2015-01-04").first()) == ("Chicken", 1)
