"""Results stay exact when one key holds a third of all rows and adaptive execution splits it.

Automatic broadcasts are turned off and the skew thresholds lowered, so the joins run as
shuffles and the hot partition is actually split; each result is compared with a brute-force
count in Python over the same made-up rows.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators.relational import top_per_group
from tidepool.plans import catalog

HOT_ID = 7
ROWS = 3000


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def series_ids():
    return [HOT_ID if i % 3 == 0 else i for i in range(ROWS)]


def series(spark):
    names = {f.name: None for f in schemas.SERIES.fields}
    rows = []
    for i, sid in enumerate(series_ids()):
        row = dict(names, id=sid, name=f"n{sid}", original_name=f"o{i % 5}", number_of_episodes=i % 4)
        rows.append(tuple(row[f.name] for f in schemas.SERIES.fields))
    return spark.createDataFrame(rows, schemas.SERIES).repartition(16)


def test_federated_names_with_a_hot_id(spark, skew_settings):
    shows = spark.createDataFrame([(i, f"s{i}") for i in range(0, ROWS, 2)] + [(HOT_ID, "hot")], "id bigint, name string")
    got = catalog.federated_names(shows, series(spark)).groupBy("id").count()
    counts = Counter(series_ids())
    expected = {sid: counts.get(sid, 1) for sid in [i for i in range(0, ROWS, 2)] + [HOT_ID]}
    assert {r["id"]: r["count"] for r in got.collect()} == expected


def test_duplicate_ids_with_a_hot_id(spark, skew_settings):
    got = catalog.constraint_violations(series(spark)).filter(F.col("rule") == "duplicate_id").count()
    assert got == Counter(series_ids())[HOT_ID]


def test_summary_with_a_hot_id(spark, skew_settings):
    shows = spark.createDataFrame([(HOT_ID, "Ended"), (1, "Ended"), (2, None)], "id bigint, status string")
    got = {r["status"]: (r["row_count"], r["matched_count"]) for r in catalog.federated_summary(shows, series(spark)).collect()}
    hot = Counter(series_ids())[HOT_ID]
    assert got == {"Ended": (hot + 1, hot + 1), None: (1, 1)}


def test_top_per_group_with_a_hot_group(spark, skew_settings):
    rows = [("hot" if i % 3 else f"g{i % 7}", i) for i in range(ROWS)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(16)
    got = top_per_group(df, ["g"], [F.desc("v")], 3).filter("g = 'hot'").orderBy("rank").collect()
    expected = sorted((v for g, v in rows if g == "hot"), reverse=True)[:3]
    assert [r["v"] for r in got] == expected and [r["rank"] for r in got] == [1, 2, 3]
