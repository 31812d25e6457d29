"""Catalogue jobs on small hand-built series records (made up for the tests)."""

import datetime
import json
import os

import pytest
from pyspark.sql import Row

from tidepool import schemas
from tidepool.operators.nested import flatten_structs
from tidepool.plans import catalog
from tidepool.sources.files import read_json_documents


def series_row(**values):
    base = {f.name: None for f in schemas.SERIES.fields}
    base.update(values)
    return tuple(base[f.name] for f in schemas.SERIES.fields)


def frame(spark, *rows):
    return spark.createDataFrame([series_row(**r) for r in rows], schemas.SERIES)


def values(df, column):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is None, v))


def test_canceled_creators_matches_status_exactly(spark):
    df = frame(
        spark,
        dict(id=1, status="Canceled", created_by=[(10, "Ann"), (11, None), (12, " ann")]),
        dict(id=2, status="Canceled", created_by=[(10, "Ann"), (13, None)]),
        dict(id=3, status="Cancelled", created_by=[(14, "Bob")]),
        dict(id=4, status="canceled", created_by=[(15, "Cy")]),
        dict(id=5, status=None, created_by=[(16, "Di")]),
        dict(id=6, status="Canceled", created_by=None),
        dict(id=7, status="Canceled", created_by=[]),
    )
    assert values(catalog.canceled_creators(df), "creator_name") == [" ann", "Ann", None]


def test_popular_countries_strictly_above_threshold(spark):
    df = frame(
        spark,
        dict(id=1, popularity=5.0, origin_country=["AA"]),
        dict(id=2, popularity=5.01, origin_country=["US", None, "US"]),
        dict(id=3, popularity=None, origin_country=["BB"]),
        dict(id=4, popularity=9.0, origin_country=None),
        dict(id=5, popularity=9.0, origin_country=[]),
        dict(id=6, popularity=7.0, origin_country=["us"]),
    )
    assert values(catalog.popular_countries(df), "country") == ["US", "us", None]


def test_short_series_keeps_repeats(spark):
    df = frame(
        spark,
        dict(id=1, name="A", number_of_episodes=99),
        dict(id=1, name="A", number_of_episodes=99),
        dict(id=2, name="A", number_of_episodes=10),
        dict(id=3, name="B", number_of_episodes=100),
        dict(id=4, name=None, number_of_episodes=1),
        dict(id=5, name="C", number_of_episodes=None),
    )
    assert values(catalog.short_series(df), "name") == ["A", "A", "A", None]


def test_clean_series_rules(spark):
    df = frame(
        spark,
        dict(id=60606, name="gone"),
        dict(id=None, name="no id", first_air_date="2020-1-2"),
        dict(id=1, name="", first_air_date="2020-01-02"),
        dict(id=2, name=None),
        dict(id=3, name=" ", first_air_date="2020-02-30", last_air_date="1500-01-01"),
        dict(id=4, name="n/a date", first_air_date="n/a", last_air_date="02/03/2020"),
        dict(id=5, name="nan", vote_average=float("nan"), popularity=float("nan"), first_air_date=""),
        dict(id=6, name="ok", first_air_date="2020-01-02", number_of_episodes=12, vote_average=7.5),
    )
    out = {r["id"]: r for r in catalog.clean_series(df).collect()}
    assert sorted(out, key=lambda v: (v is None, v)) == [3, 4, 5, 6, None]
    assert out[None]["first_air_date"] == datetime.date(2020, 1, 2)
    assert out[3]["name"] == " " and out[3]["first_air_date"] is None
    assert out[3]["last_air_date"] == datetime.date(1500, 1, 1)
    assert out[4]["first_air_date"] is None and out[4]["last_air_date"] is None
    assert out[5]["vote_average"] is None and out[5]["popularity"] is None
    assert out[6]["number_of_episodes"] == 12 and out[6]["vote_average"] == 7.5
    assert catalog.clean_series(df).columns == [f.name for f in schemas.SHOWS_TABLE.fields]


def test_constraint_violations_one_row_per_rule(spark):
    long_name = "x" * 256
    df = frame(
        spark,
        dict(id=None, name="no id"),
        dict(id=1, name="a"),
        dict(id=1, name="a"),
        dict(id=2, name=long_name, status="s" * 51),
        dict(id=3, name="é" * 255, original_language="abcdefghijk"),
    )
    got = sorted((r["id"] or 0, r["rule"]) for r in catalog.constraint_violations(df).collect())
    assert got == [
        (0, "null_id"),
        (1, "duplicate_id"),
        (1, "duplicate_id"),
        (2, "name_too_long"),
        (2, "status_too_long"),
        (3, "language_too_long"),
    ]


def test_clean_load_replaces_table_and_reports_metrics(spark, scratch):
    df = frame(spark, dict(id=60606, name="x"), dict(id=1, name=""), dict(id=2, name="b"), dict(id=2, name="b"))
    target = os.path.join(scratch, "shows")
    first = catalog.clean_load(spark, df, target, quarantine_dir=os.path.join(scratch, "violations"))
    rows_once = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    second = catalog.clean_load(spark, df, target, quarantine_dir=os.path.join(scratch, "violations"))
    rows_twice = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows_once == rows_twice and len(rows_once) == 2
    for metrics in (first, second):
        assert metrics["input_rows"] == 4 and metrics["excluded_id_rows"] == 1
        assert metrics["unnamed_rows"] == 1 and metrics["output_rows"] == 2
        assert metrics["null_first_air_dates"] == 2 and metrics["elapsed_seconds"] >= 0
    assert first["constraint_violations"] == 2


def test_append_load_keeps_existing_rows(spark, scratch):
    target = os.path.join(scratch, "shows")
    existing = spark.createDataFrame(
        [(2, "old", "en", "Ended", None, 3, 1.0, 2.0, datetime.datetime(2020, 1, 1))], schemas.LOADED_SHOWS
    )
    existing.write.parquet(target)
    catalog.append_load(spark, frame(spark, dict(id=2, name="new"), dict(id=3, name="")), target, batch_size=1)
    got = sorted((r["id"], r["name"]) for r in spark.read.schema(schemas.LOADED_SHOWS).parquet(target).collect())
    assert got == [(2, "new"), (2, "old")]


def test_federated_names_left_join_multiplies_repeats(spark):
    shows = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "id bigint, name string")
    series = frame(spark, dict(id=1, original_name="Uno"), dict(id=1, original_name="Uno"), dict(id=4, original_name="x"))
    got = sorted(tuple(r) for r in catalog.federated_names(shows, series).collect())
    assert got == [(1, "one", "Uno"), (1, "one", "Uno"), (2, "two", None), (3, "three", None)]


def test_federated_summary_counts_joined_rows(spark):
    shows = spark.createDataFrame(
        [(1, "Ended"), (2, "Ended"), (3, None)], "id bigint, status string"
    )
    series = frame(spark, dict(id=1, number_of_episodes=5), dict(id=1, number_of_episodes=None), dict(id=3))
    got = {r["status"]: tuple(r)[1:] for r in catalog.federated_summary(shows, series).collect()}
    assert got == {"Ended": (3, 2, 5), None: (1, 1, None)}


def test_top_creators_ranks_by_distinct_series(spark):
    df = frame(
        spark,
        dict(id=1, created_by=[(7, "Zed"), (8, "Amy")]),
        dict(id=1, created_by=[(7, "Zed")]),
        dict(id=2, created_by=[(7, "Al"), (8, None), (None, "ghost")]),
        dict(id=3, created_by=[(9, None)]),
    )
    got = [tuple(r) for r in catalog.top_creators(df, k=2).collect()]
    assert got == [(1, 7, "Al", 2), (2, 8, "Amy", 2)]


def test_country_series_counts_distinct_ids(spark):
    df = frame(
        spark,
        dict(id=1, status="Canceled", origin_country=["US", "US"]),
        dict(id=1, status="Ended", origin_country=["US"]),
        dict(id=2, status="Canceled", origin_country=["US", None]),
        dict(id=None, status="Canceled", origin_country=["FR"]),
    )
    got = {r["country"]: (r["series_count"], r["canceled_count"]) for r in catalog.country_series_counts(df).collect()}
    assert got == {"US": (2, 2), None: (1, 1), "FR": (0, 0)}


def test_flatten_structs_names_leaves_by_path(spark):
    df = spark.createDataFrame([Row(a=Row(b=Row(c=1)), tags=["x"])])
    flat = flatten_structs(df)
    assert flat.columns == ["a.b.c", "tags"]
    assert tuple(flat.first()) == (1, ["x"])


def test_json_documents_round_trip_and_bad_file(spark, scratch):
    # Made-up records for the test; one document escapes non-ASCII, the other keeps it raw.
    records = [
        {"id": 1, "name": "Café", "created_by": [{"id": 5, "name": "Zoë"}], "origin_country": ["FR"]},
        {"id": 2, "name": None, "created_by": None, "origin_country": []},
    ]
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.json"), "w", encoding="utf-8") as fh:
        fh.write("[\n" + ",\n".join(json.dumps(r, ensure_ascii=False, indent=2) for r in records) + "\n]")
    with open(os.path.join(good, "b.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(records[:1], ensure_ascii=True, indent=2))
    df = read_json_documents(spark, good, schemas.SERIES)
    got = sorted((r["id"], r["name"], r["created_by"][0]["name"] if r["created_by"] else None) for r in df.collect())
    assert got == [(1, "Café", "Zoë"), (1, "Café", "Zoë"), (2, None, None)]
    assert len(df.columns) == 17

    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "broken.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1,')
    with pytest.raises(Exception) as error:
        read_json_documents(spark, bad, schemas.SERIES).collect()
    assert "broken.json" in str(error.value)


def test_batch_job_writes_three_folders_and_overwrites(spark, scratch):
    df = frame(
        spark,
        dict(id=1, name="A", status="Canceled", created_by=[(1, "Ann")], popularity=6.0, origin_country=["US"], number_of_episodes=3),
        dict(id=2, name="B", status="Ended", popularity=1.0, number_of_episodes=300),
    )
    for _ in range(2):
        row = catalog.batch_job(spark, df, scratch).first()
    assert tuple(row) == (2, 17)
    assert [r[0] for r in spark.read.parquet(os.path.join(scratch, "canceled_creators")).collect()] == ["Ann"]
    assert [r[0] for r in spark.read.parquet(os.path.join(scratch, "popular_countries")).collect()] == ["US"]
    assert [r[0] for r in spark.read.parquet(os.path.join(scratch, "short_series")).collect()] == ["A"]


def test_batch_job_stops_on_unreadable_input(spark, scratch):
    with pytest.raises(Exception):
        catalog.batch_job_from_tables(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_batch_job_from_json_documents(spark, scratch):
    # Made-up records for the test.
    docs = os.path.join(scratch, "docs")
    os.makedirs(docs)
    records = [{"id": 1, "name": "A", "status": "Canceled", "created_by": [{"id": 3, "name": "Ann"}],
                "popularity": 7.5, "origin_country": ["NO"], "number_of_episodes": 8}]
    with open(os.path.join(docs, "one.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(records, indent=2))
    row = catalog.batch_job_from_json(spark, docs, os.path.join(scratch, "out")).first()
    assert tuple(row) == (1, 17)
    assert [r[0] for r in spark.read.parquet(os.path.join(scratch, "out", "popular_countries")).collect()] == ["NO"]
