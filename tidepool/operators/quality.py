"""Data quality: constraint checks, quarantines and run metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_RECORD = "_corrupt_record"


def split_rows(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``valid`` holds, all other rows); a null ``valid`` counts as invalid."""
    ok = F.coalesce(valid, F.lit(False))
    return df.filter(ok), df.filter(~ok)


def reasons(checks: Mapping[str, Column]) -> Column:
    """An array naming every check that fails (``checks`` maps a reason to its failure test)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)) for reason, failed in checks.items()]),
        lambda r: r.isNotNull(),
    )


def one_row_per_reason(df: DataFrame, checks: Mapping[str, Column], keep: list[str], name: str = "reason") -> DataFrame:
    """One output row per input row and failed check; rows that pass every check give none."""
    return df.select(*keep, F.explode(reasons(checks)).alias(name))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Occurrences of every non-null key, aggregated partially before the shuffle."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))


def constraint_violations(
    df: DataFrame, key: str, max_lengths: Mapping[str, int], keep: list[str], rule_names: Mapping[str, str]
) -> DataFrame:
    """Rows that would break a table's key and length constraints, one row per broken rule.

    The key must be non-null and unique; each string in ``max_lengths`` must fit its length in
    characters (nulls pass). Duplicate keys are found by counting keys first (partial
    aggregation, so a hot key costs one counter per partition) and joining the repeated keys
    back, never by gathering the rows of one key in one task.
    """
    repeated = key_counts(df, key).filter(F.col("_key_rows") >= 2).select(key, F.lit(True).alias("_repeated"))
    flagged = df.join(repeated, on=key, how="left")
    checks = {"null_id": F.col(key).isNull(), "duplicate_id": F.col("_repeated")}
    for column, limit in max_lengths.items():
        checks[rule_names[column]] = F.length(F.col(column)) > F.lit(limit)
    return one_row_per_reason(flagged, checks, keep, name="rule")


def observe(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Attaches aggregate metrics that are computed while ``df`` is consumed by its action.

    No separate pass is needed: read the values with ``observation.get`` after the action.
    """
    observation = Observation(name)
    return df.observe(observation, *[expr.alias(metric) for metric, expr in metrics.items()]), observation


def parse_json_column(df: DataFrame, column: str, schema: T.StructType, name: str = "record") -> tuple[DataFrame, DataFrame]:
    """Parses a text column of JSON objects with ``schema``; returns (parsed, rejected).

    Parsing is permissive: a malformed record never stops the job. Parsed rows carry the
    struct ``name``; rejected rows keep their original columns unchanged, so they can be
    written to a quarantine and inspected. A null text is rejected too.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_RECORD, T.StringType())])
    parsed = df.withColumn(
        name, F.from_json(F.col(column), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD})
    )
    ok = F.col(column).isNotNull() & F.col(name).isNotNull() & F.col(f"{name}.{CORRUPT_RECORD}").isNull()
    good, bad = split_rows(parsed, ok)
    fields = [F.col(f"{name}.{f.name}").alias(f.name) for f in schema.fields]
    return good.withColumn(name, F.struct(*fields)), bad.drop(name)
