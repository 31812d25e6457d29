"""Generic operators on small hand-built rows (made up for the tests)."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import quality, relational
from tidepool.sources import topics
from tidepool.streaming import runner


def test_select_filters_and_keys(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, None, 5.0), (None, "c", 9.0), (60606, "d", 1.0)], "id bigint, name string, pop double")
    assert relational.select_as(df, {"key": "id", "label": "name"}).columns == ["key", "label"]
    assert relational.filter_between(df, "pop", 1.0, 5.0).count() == 3
    assert relational.filter_threshold(df, "pop", 5.0).count() == 1
    assert sorted(r["id"] or 0 for r in relational.exclude_keys(df, "id", [60606]).collect()) == [0, 1, 2]
    keys = spark.createDataFrame([(60606,), (60606,), (None,), (1,)], "id bigint")
    assert sorted(r["id"] or 0 for r in relational.exclude_key_table(df, keys, "id").collect()) == [0, 2]
    assert relational.drop_missing(df, ["id", "name"]).count() == 2
    assert tuple(relational.dataset_stats(df).first()) == (4, 3)


def test_derive_when_keeps_other_rows(spark):
    df = spark.createDataFrame([("cats",), ("dog",)], "word string")
    out = relational.derive_when(df, "word", F.col("word").endswith("s"), F.upper("word"))
    assert sorted(r["word"] for r in out.collect()) == ["CATS", "dog"]


def test_group_count_and_top_rows_break_ties_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "k string")
    counts = relational.group_count(df, ["k"], "n")
    top = relational.top_rows(counts, [F.desc("n"), F.asc("k")], 2).collect()
    assert [(r["rank"], r["k"], r["n"]) for r in top] == [(1, "a", 2), (2, "b", 2)]
    assert relational.first_in_order(counts.filter("n > 5"), [F.desc("n")]).count() == 0


def test_parse_json_column_quarantines_malformed_records(spark):
    # Made-up raw records for the test, some deliberately broken.
    raw = spark.createDataFrame([(1, '{"a": 1, "b": "x"}'), (2, "{bad"), (3, None), (4, '{"a": "not a number"}')], "n int, text string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    good, bad = quality.parse_json_column(raw, "text", schema)
    assert [(r["n"], r["record"]["a"], r["record"]["b"]) for r in good.collect()] == [(1, 1, "x")]
    assert sorted(r["n"] for r in bad.collect()) == [2, 3, 4]
    assert bad.columns == ["n", "text"]


def test_streaming_publish_and_console(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.createDataFrame([(b'{"id":"a"}',), (b'{"id":"b"}',)], "msg_value binary").write.parquet(source)
    stream = runner.folder_stream(spark, source, T.StructType([T.StructField("msg_value", T.BinaryType())]))
    topic = topics.Topic(name="t", folder=os.path.join(scratch, "topic"))
    topics.publish_stream(stream, topic, os.path.join(scratch, "checkpoint"))
    topics.publish_stream(stream, topic, os.path.join(scratch, "checkpoint"))
    assert topics.read_all(spark, topic).count() == 2
    runner.run_console(topics.subscribe(spark, topic), os.path.join(scratch, "console"))


def test_typed_csv_and_json_lines_readers(spark, scratch):
    from tidepool.sources.files import read_csv_typed, read_json_lines

    # Made-up rows for the test.
    csv_path = os.path.join(scratch, "t.csv")
    with open(csv_path, "w", encoding="utf-8") as fh:
        fh.write('id,name\n1,"Smith, ""Jo"""\n2,\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    assert sorted(tuple(r) for r in read_csv_typed(spark, csv_path, schema).collect()) == [(1, 'Smith, "Jo"'), (2, None)]
    json_path = os.path.join(scratch, "t.jsonl")
    with open(json_path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "name": "a"}\n{"id": 2}\n')
    assert sorted(tuple(r) for r in read_json_lines(spark, json_path, schema).collect()) == [(1, "a"), (2, None)]


def test_pluck_takes_one_field_of_every_element(spark):
    from pyspark.sql import Row

    from tidepool.operators.nested import explode_values, pluck

    df = spark.createDataFrame([Row(xs=[Row(a=1, b="x"), Row(a=2, b=None)]), Row(xs=None)])
    assert [r[0] for r in df.select(pluck(F.col("xs"), "b")).collect()] == [["x", None], None]
    assert sorted(r["b"] or "" for r in explode_values(df, F.col("xs"), "x").select("x.b").collect()) == ["", "x"]


def test_writes_never_replace_an_existing_folder_unless_asked(spark, scratch):
    import pytest

    from tidepool.sources.files import write_parquet

    target = os.path.join(scratch, "out")
    df = spark.createDataFrame([(1,)], "x int")
    write_parquet(df, target)
    with pytest.raises(Exception):
        write_parquet(df, target)
    write_parquet(df.union(df), target, mode="overwrite")
    assert spark.read.parquet(target).count() == 2


def test_checked_csv_read_rejects_lines_that_do_not_fit(spark, scratch):
    from tidepool.sources.files import read_csv_checked

    # Made-up lines for the test, two of them deliberately malformed.
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,quantity\n1,2\nx,3\n4,\n5,6,7\n")
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("quantity", T.IntegerType())])
    good, rejected = read_csv_checked(spark, path, schema)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2), (4, None)]
    assert sorted(r["raw_line"] for r in rejected.collect()) == ["5,6,7", "x,3"]
