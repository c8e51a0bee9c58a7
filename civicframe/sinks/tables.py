"""Typed snapshot tables stored as Parquet folders.

A snapshot is created empty with a declared schema, filled by inserts that
match columns by position and cast to the declared types, and read back.
Later changes to the source tables do not reach it until it is rebuilt.
Rebuilding drops the old contents (overwrite), so a rerun never appends twice.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create (or drop and recreate) an empty table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def insert_into(df: DataFrame, path: str, schema: T.StructType, converters: dict[str, Column] | None = None) -> None:
    """Append ``df`` to the table at ``path``, column i going to field i of
    ``schema``.  A field listed in ``converters`` takes that expression (written
    over ``df``'s columns); every other value is cast with ``try_cast``, so an
    unconvertible value becomes NULL instead of failing the insert."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"insert has {len(df.columns)} columns, table has {len(schema.fields)}")
    converters = converters or {}
    cols = []
    for src, field in zip(df.columns, schema.fields, strict=True):
        expr = converters.get(field.name, F.col(src).try_cast(field.dataType))
        cols.append(expr.cast(field.dataType).alias(field.name))
    df.select(*cols).write.mode("append").parquet(path)


def _bare(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", path).strip("/")


def overlaps(df: DataFrame, path: str) -> bool:
    """Whether ``path`` is, or contains, one of the files ``df`` reads."""
    target = _bare(path)
    return any(_bare(f) == target or _bare(f).startswith(target + "/") for f in df.inputFiles())


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back.

    Refuses a path that ``df`` itself reads, since overwriting it would delete
    the input before it is read."""
    if overlaps(df, path):
        raise ValueError(f"{path} is also an input of the DataFrame being written")
    if partition_by:
        # Cluster rows by the partition columns so each folder gets few files,
        # while adaptive execution splits a heavy value over several tasks and
        # merges light ones (a plain repartition would put one value in one task).
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)
