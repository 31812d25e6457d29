"""Database tables over JDBC: parallel reads by key range, batched appends and full refreshes.

Credentials never appear in code: they come from environment variables whose names the caller
may choose. The driver JAR for the database must be on Spark's classpath.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    url: str
    user_env: str = "DB_USER"
    password_env: str = "DB_PASSWORD"
    driver: str | None = None

    def properties(self) -> dict[str, str]:
        props = {}
        user = os.environ.get(self.user_env)
        password = os.environ.get(self.password_env)
        if user is not None:
            props["user"] = user
        if password is not None:
            props["password"] = password
        if self.driver:
            props["driver"] = self.driver
        return props


def key_bounds(spark: SparkSession, db: Database, table: str, column: str) -> tuple[int, int] | None:
    """Smallest and largest key, computed by the database (one row crosses the wire)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(db.url, query, properties=db.properties()).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(
    spark: SparkSession,
    db: Database,
    table: str,
    partition_column: str | None = "id",
    num_partitions: int = 16,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Reads a table in parallel: ``num_partitions`` range queries over ``partition_column``.

    Column pruning and simple filters are pushed into each range query by Spark.
    """
    props = dict(db.properties(), fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(db.url, table, properties=props)
    if bounds is None:
        bounds = key_bounds(spark, db, table, partition_column)
    if bounds is None:
        return spark.read.jdbc(db.url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        db.url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def replace_table(
    df: DataFrame,
    db: Database,
    table: str,
    column_types: str | None = None,
    batch_size: int = 10_000,
    max_connections: int = 16,
) -> None:
    """Fully refreshes a table with ``df``'s rows.

    An existing table is truncated, so its definition (primary key, column types) is kept; a
    missing one is created with ``column_types``. At most ``max_connections`` tasks write at
    once (Spark coalesces down to that many partitions), so a large cluster cannot flood the
    database with connections. Each partition commits on its own.
    """
    writer = (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(db.url, table, properties=db.properties())


def append_table(df: DataFrame, db: Database, table: str, batch_size: int = 10_000, max_connections: int = 16) -> None:
    """Appends ``df`` to an existing table in batched inserts, keeping the table's definition.

    At most ``max_connections`` tasks insert at once.
    """
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .jdbc(db.url, table, properties=db.properties())
    )
