"""File sources and sinks: CSV, JSON documents, plain text and Parquet.

Readers take explicit schemas where the layout is known, so no extra pass over the input is
spent on inference and a bad file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charset aliases that Java does not accept under the short name.
CHARSET_ALIASES = {"latin1": "iso-8859-1", "latin-1": "iso-8859-1", "l1": "iso-8859-1"}


def java_charset(name: str) -> str:
    return CHARSET_ALIASES.get(name.lower(), name)


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header CSV with column types inferred from the data (empty fields read as null).

    Inference costs one extra pass over the input; prefer ``read_csv_typed`` on large inputs.
    """
    return spark.read.csv(path, header=True, inferSchema=True, escape='"', mode="PERMISSIVE")


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Header CSV read with a fixed schema (no inference pass)."""
    return spark.read.csv(path, header=True, schema=schema, escape='"', mode="PERMISSIVE")


def read_csv_checked(
    spark: SparkSession, path: str | list[str], schema: T.StructType, encoding: str = "UTF-8"
) -> tuple[DataFrame, DataFrame]:
    """Header CSV read with a fixed schema; returns (rows that fit, rejected raw lines).

    Parsing is permissive, so a malformed line never stops the read: it lands in the rejected
    frame with whatever fields did parse and its raw text (``raw_line``), ready to be written to
    a quarantine.
    """
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    df = spark.read.csv(
        path,
        header=True,
        schema=with_corrupt,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=corrupt,
        escape='"',
        encoding=java_charset(encoding),
    )
    good = df.filter(df[corrupt].isNull()).select(*[f.name for f in schema.fields])
    rejected = df.filter(df[corrupt].isNotNull()).select(*[f.name for f in schema.fields], df[corrupt].alias("raw_line"))
    return good, rejected


def read_csv_lines(spark: SparkSession, path: str | list[str], schema: T.StructType, encoding: str = "iso-8859-1") -> DataFrame:
    """Header CSV with one record per line: the fields of ``schema``, and ``bad_line`` for lines that don't fit it.

    A line fits if it has exactly the schema's fields and each value has its field's type or is
    empty. All others, blank ones too, give null fields and their own text, so every line but the
    headers gives a row.
    """
    header = ",".join(schema.names)
    line = F.decode(F.col("value").cast("binary"), java_charset(encoding)).alias("line")
    lines = spark.read.text(path).select(line).filter(F.col("line") != header)
    corrupt = "_corrupt_record"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "escape": '"'}
    placed = T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())])
    parsed = lines.select("line", F.from_csv("line", placed.simpleString()[7:-1].replace(":", " "), options).alias("record"))
    fits = F.col("record").isNotNull() & F.col(f"record.{corrupt}").isNull() & (F.trim("line") != "")
    fields = [F.when(fits, F.col(f"record.{f.name}")).alias(f.name) for f in schema.fields]
    return parsed.select(*fields, F.when(~fits, F.col("line")).alias("bad_line"))


def read_csv_text(spark: SparkSession, path: str | list[str], encoding: str = "iso-8859-1") -> DataFrame:
    """Header CSV with every column as text, decoded from ``encoding`` (Latin-1 by default).

    Quoted values may hold commas and doubled quotes (RFC 4180); empty fields read as null.
    """
    return spark.read.csv(
        path, header=True, inferSchema=False, encoding=java_charset(encoding), escape='"', mode="PERMISSIVE"
    )


def read_csv_bundle(
    spark: SparkSession,
    folder: str,
    names: list[str],
    encoding: str = "iso-8859-1",
    files: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Related CSV tables as one named set.

    Each table is ``<folder>/<name>`` (a file or a folder of parts) unless ``files`` maps its
    name to another path under ``folder``, such as ``{"pizza_orders": "orders.csv"}``.
    """
    base = folder.rstrip("/")
    files = files or {}
    return {name: read_csv_text(spark, f"{base}/{files.get(name, name)}", encoding) for name in names}


def read_json_documents(
    spark: SparkSession, path: str | list[str], schema: T.StructType, recursive: bool = False
) -> DataFrame:
    """Whole-file JSON: each file is one document whose top-level array elements become rows.

    A file that is not valid JSON stops the read with an error naming that file. Each file is
    read by one task, so parallelism comes from the number of files. With ``recursive`` every
    file below ``path`` is read and folder names are not taken as partition values.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.json(path, schema=schema, multiLine=True, mode="FAILFAST", encoding="UTF-8")


def read_json_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON Lines (one object per line); large files are split across tasks."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_text_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Plain text, one row per line in a ``value`` column; only a line feed ends a line."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(path, lineSep="\n")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Writes ``df`` as Parquet to a new folder.

    By default an existing ``path`` is an error, so nothing already there is ever deleted;
    jobs whose output is meant to be replaced on every run pass ``mode="overwrite"``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
