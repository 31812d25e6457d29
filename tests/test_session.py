"""Session helpers: the shared folder and the settings for large inputs."""

from tidepool.plans import flights
from tidepool.session import run_dir, scale_settings, shared_dir
from tests.support import tables_dir


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark))


def test_scale_settings_size_shuffles_by_input():
    settings = scale_settings(100 * 1024**4)
    assert int(settings["spark.sql.shuffle.partitions"]) == 409_600
    assert scale_settings(1024)["spark.sql.shuffle.partitions"] == "200"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_streams_run_on_the_rocksdb_state_store(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, scale_settings(1)[key])
    try:
        result = flights.landed_per_minute_from_tables(spark, tables_dir("sf0.001"), scratch)
        expected = flights.landed_per_minute(flights.read_events(spark, tables_dir("sf0.001")))
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    finally:
        spark.conf.set(key, previous)
