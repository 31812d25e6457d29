"""Nested records: flatten structs to dotted columns, pluck and explode arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, prefix: list[str]) -> list[list[str]]:
    paths = []
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, T.StructType):
            paths.extend(_leaves(field.dataType, path))
        else:
            paths.append(path)
    return paths


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turns nested objects into columns named by their path (``a.b.c``); arrays stay intact.

    This is one projection, so the scan still reads only the leaves that later steps use.
    """
    cols = []
    for path in _leaves(df.schema, []):
        col = F.col(f"`{path[0]}`")
        for name in path[1:]:
            col = col.getField(name)
        cols.append(col.alias(sep.join(path)))
    return df.select(*cols)


def pluck(array: Column, field: str) -> Column:
    """One field of every struct in an array."""
    return F.transform(array, lambda element: element.getField(field))


def explode_values(df: DataFrame, array: Column, alias: str, keep: list[str] | None = None) -> DataFrame:
    """One row per array element; null or empty arrays give no row, null elements stay."""
    keep = keep or []
    return df.select(*keep, F.explode(array).alias(alias))
