"""Explicit schemas of the inputs the jobs read.

Readers take these instead of inferring types, so a malformed file cannot silently change
a column's type and no extra pass over the input is needed to infer it.
"""

from __future__ import annotations

from pyspark.sql import types as T

CREATOR = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

LAST_EPISODE = T.StructType(
    [
        T.StructField("air_date", T.StringType()),
        T.StructField("episode_number", T.LongType()),
        T.StructField("season_number", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

# Series records as crawled from the catalogue: 17 top-level columns.
SERIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("in_production", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("first_air_date", T.StringType()),
        T.StructField("last_air_date", T.StringType()),
        T.StructField("number_of_episodes", T.LongType()),
        T.StructField("number_of_seasons", T.LongType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("created_by", T.ArrayType(CREATOR)),
        T.StructField("origin_country", T.ArrayType(T.StringType())),
        T.StructField("last_episode_to_air", LAST_EPISODE),
    ]
)

# The database table of shows, as defined by its DDL (id is the primary key).
SHOWS_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("in_production", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("first_air_date", T.DateType()),
        T.StructField("last_air_date", T.DateType()),
        T.StructField("number_of_episodes", T.IntegerType()),
        T.StructField("number_of_seasons", T.IntegerType()),
        T.StructField("vote_average", T.FloatType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.FloatType()),
    ]
)

# Column types of the shows table as the database declares them (DDL fragments).
SHOWS_TABLE_DDL_TYPES = (
    "name VARCHAR(255), original_name VARCHAR(255), status VARCHAR(50), original_language VARCHAR(10)"
)

# Maximum lengths, in characters, of the shows table's bounded string columns.
SHOWS_MAX_LENGTHS = {"name": 255, "original_name": 255, "status": 50, "original_language": 10}

# The slimmer shows table that an earlier load left in the database.
LOADED_SHOWS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("original_language", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_air_date", T.DateType()),
        T.StructField("number_of_episodes", T.IntegerType()),
        T.StructField("vote_average", T.FloatType()),
        T.StructField("popularity", T.FloatType()),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("disease", T.StringType()),
        T.StructField("fever", T.StringType()),
        T.StructField("cough", T.StringType()),
        T.StructField("fatigue", T.StringType()),
        T.StructField("difficulty_breathing", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_pressure", T.StringType()),
        T.StructField("cholesterol_level", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

FLIGHT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("airport_id", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

# A topic message as read from the broker (or from a folder of recorded messages).
FEED_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Order lines of the pizza sales, as their CSV files name them.
ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
