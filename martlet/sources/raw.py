"""Readers for the raw marketplace exports.

Each table is read with its declared schema, so a column that drifts in
type fails loudly (or is cast) instead of being inferred differently per
file.  Parquet is the default; header CSV (optionally starting with a UTF-8
byte-order mark, as spreadsheet exports do) is supported too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StructType

from martlet.sources.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to type.

    A missing column raises ``ValueError``: taking it for nulls would change
    every figure that depends on it.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [field.name for field in schema.fields if field.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        source = present[field.name.lower()]
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV with a declared schema; a leading UTF-8 BOM is stripped.

    Columns are matched by header name (not position), so reordered exports
    still load correctly.
    """
    # All columns arrive as text (no inference); ``conform`` then matches them
    # by name and casts to the declared types.
    raw = (spark.read.option("header", True).option("encoding", "UTF-8")
           .option("inferSchema", False).option("escape", '"').option("multiLine", True).csv(path))
    renamed = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    return conform(renamed, schema)


UNREADABLE = "_unreadable"


def _fits(text: Column, value: Column, kind: DataType) -> Column:
    """Whether ``text`` is exactly a value of the declared type: nothing was rounded or cut off."""
    if isinstance(kind, DecimalType):  # more decimals than declared, other than zeros
        return F.coalesce(text.try_cast(DecimalType(38, min(38, kind.scale + 10))) == value, F.lit(False))
    if isinstance(kind, DateType):  # a cast to date would drop a time
        return value.isNotNull() & F.trim(text).rlike(r"^[+-]?\d{4,}-\d{1,2}-\d{1,2}$")
    if isinstance(kind, IntegralType):  # a cast to a whole number would drop a fraction
        return value.isNotNull() & F.trim(text).rlike(r"^[+-]?\d+$")
    return value.isNotNull()


def read_csv_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV with declared columns by name; lines that do not fit are marked.

    Column ``_unreadable`` holds such a line as JSON and is null for every other:
    a value does not fit its type, or the line has too few or too many fields.
    Only empty fields are null.  A missing column raises ``ValueError``.
    """
    reader = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"')
              .option("multiLine", True))
    header = [name.lstrip("\ufeff") for name in reader.csv(path).columns]
    missing = [name for name in schema.names if name.lower() not in map(str.lower, header)]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    fields = ", ".join(f"`{name}` string" for name in [*header, "_misfit"])
    lines = reader.option("columnNameOfCorruptRecord", "_misfit").schema(fields).csv(path)
    texts = {field.name: F.nullif(F.col(f"`{field.name}`"), F.lit("")) for field in schema}
    values = {field.name: texts[field.name].try_cast(field.dataType) for field in schema}
    unfit = F.col("_misfit").isNotNull()
    for field in schema:
        unfit = unfit | (texts[field.name].isNotNull() & ~_fits(texts[field.name], values[field.name], field.dataType))
    return lines.select(*[value.alias(name) for name, value in values.items()],
                        F.when(unfit, F.to_json(F.struct("*"))).alias(UNREADABLE))


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one table in ``fmt`` with a declared schema."""
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    return conform(spark.read.format(fmt).load(path), schema)


def raw_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` under ``root`` (``<root>/<name>.<fmt>``)."""
    return os.path.join(root, f"{name}.{fmt}")


def files_state(spark: SparkSession, root: str, fmt: str = "parquet") -> str:
    """Names, sizes and times of the raw exports' files; it changes when they do."""
    state = []
    for name in RAW_SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw_path(root, name, fmt))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            state += [f"{x.getPath()}:{x.getLen()}:{x.getModificationTime()}" for x in files.listStatus(path)]
    return "|".join(sorted(state))


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                    names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read the six raw exports from ``root`` with their declared schemas."""
    wanted = names or tuple(RAW_SCHEMAS)
    return {name: read_table(spark, raw_path(root, name, fmt), RAW_SCHEMAS[name], fmt)
            for name in wanted}
