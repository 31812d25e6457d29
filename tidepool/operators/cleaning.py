"""Value cleaning and conforming rows to a target table's types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_to_null(col: Column) -> Column:
    """The empty string becomes null; whitespace-only text is kept."""
    return F.nullif(col, F.lit(""))


def nan_to_null(col: Column) -> Column:
    """A floating-point NaN becomes null."""
    return F.nanvl(col, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects, orders and types columns for a target table.

    Values that do not fit the target type (such as an integer overflow) become null instead of
    failing the load.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
