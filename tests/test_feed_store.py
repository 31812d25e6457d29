"""The stored posts and repeated messages, over restarts, in any order, and with unusual JSON."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, assert_same, duck_rows, spark_rows, tables_dir
from tidepool import schemas
from tidepool.plans import feed, feed_store


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_store_and_duplicates_match_sql(spark, scratch, scale):
    folder = tables_dir(scale)
    assert_same(feed_store.store_from_tables(spark, folder, scratch), feed_store.STORE_SQL, folder)
    assert_same(feed_store.duplicates_from_tables(spark, folder), feed_store.DUPLICATES_SQL, folder)


def test_store_survives_stops_merges_and_any_order(spark, scratch):
    messages = feed.read_messages(spark, tables_dir("odd")).orderBy(F.xxhash64("msg_offset"))
    for part in range(5):
        arrived = messages.filter(F.pmod(F.xxhash64("msg_offset"), F.lit(5)) == part)
        arrived.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "feed_messages.parquet"))
        topic = feed.recorded_topic(spark, scratch)
        found = feed_store.store(spark, topic, os.path.join(scratch, "out"), merge_every=2)
    assert as_multiset(spark_rows(found)[1]) == as_multiset(duck_rows(feed_store.STORE_SQL, tables_dir("odd"))[1])
    again = feed_store.store(spark, topic, os.path.join(scratch, "out"), merge_every=2)
    assert as_multiset(spark_rows(again)[1]) == as_multiset(spark_rows(found)[1])


def envelopes(spark, texts):
    at = datetime.datetime(2024, 4, 1)
    return spark.createDataFrame([("t", 0, i, at, None, t.encode()) for i, t in enumerate(texts)], schemas.FEED_MESSAGES)


def test_repeated_keys_are_accepted_and_trailing_text_is_not(spark):
    texts = ['{"id":"a","comment":"x","comment":"y"}', '{"id":"a","comment":"x","more":{"k":1,"k":2}}', '{"id":"a","comment":"x"} and']
    found = feed.route(envelopes(spark, texts)).orderBy("msg_offset").collect()
    assert [(r.kind, r.comment) for r in found] == [("comment", "y"), ("comment", "x"), ("invalid", None)]


def test_content_is_compared_after_decoding(spark):
    texts = ['{"id":"a","comment":"é"}', '{ "comment" : "\\u00e9", "id":"a", "extra":1}', '{"id":"a","comment":"É"}', '{"id":"a","comment":null}', '{"comment":null,"id":"a"}', "[1]", "[1]"]
    found = feed_store.duplicate_messages(envelopes(spark, texts)).orderBy("first_offset").collect()
    assert [(r.first_offset, r.last_offset, r.copies, r.comment) for r in found] == [(0, 1, 2, "é"), (3, 4, 2, None)]
