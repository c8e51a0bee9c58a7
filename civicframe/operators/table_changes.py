"""In-place table changes re-expressed as transformations that return the
table's next state (Parquet tables are immutable; the caller writes the result
to a new location).

The rules follow what a row-updating database does: an update keeps each
column's type, an update through a join never adds or drops rows, a delete
keeps rows whose predicate is unknown, and schema changes validate names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicframe.operators.skew import DEFAULT_MIN_HOT_ROWS, ROWS_COLUMN, attach_by_key


def _require(df: DataFrame, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def update_set(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = expr, ... [WHERE p]``.  Every expression sees the old
    row; each new value is converted to the column's existing type (NULL when
    it does not convert); rows where ``where`` is false or unknown keep their
    values."""
    _require(df, list(assignments))
    new = {}
    for name, expr in assignments.items():
        value = expr.try_cast(df.schema[name].dataType)
        new[name] = value if where is None else F.when(F.coalesce(where, F.lit(False)), value).otherwise(F.col(name))
    return df.withColumns(new)


def update_from_join(
    df: DataFrame,
    source: DataFrame,
    keys: list[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
    source_order: list[Column] | None = None,
    *,
    only: Column | None = None,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """``UPDATE t SET ... FROM t JOIN s ON keys WHERE p``.

    ``source`` is first reduced to one row per key (the smallest by the
    ``source_order`` expressions, else by its own columns), so a key matched twice cannot
    multiply rows; unmatched rows and rows failing ``where`` are unchanged.
    ``assignments`` and ``where`` may use the source's columns, prefixed ``src_``.

    ``only``, a condition on the table's own columns, also limits the update; rows
    that fail it skip the join.  A key with many rows to update is split over
    several tasks."""
    _require(df, keys + list(assignments))
    src_cols = [c for c in source.columns if c not in keys]
    order = source_order or [F.col(c) for c in src_cols]
    firsts = source.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c).alias(f"src_{c}") for c in src_cols]), F.struct(*order)).alias("_s")
    )
    chosen = F.lit(True) if only is None else F.coalesce(only, F.lit(False))
    touched = df.where(chosen)
    counts = touched.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS_COLUMN))
    joined = attach_by_key(touched, firsts.join(counts, keys), keys, min_hot_rows=min_hot_rows)
    joined = joined.select(*df.columns, F.col("_s").isNotNull().alias("_matched"), "_s.*")
    cond = F.col("_matched")
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    updated = joined.withColumns(
        {n: F.when(cond, e.try_cast(df.schema[n].dataType)).otherwise(F.col(n)) for n, e in assignments.items()}
    ).select(*df.columns)
    return updated if only is None else df.where(~chosen).unionByName(updated)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where ``p`` is true go; false or unknown stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """``ALTER TABLE t ADD c type``: an all-NULL typed column at the end."""
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def alter_column_type(df: DataFrame, name: str, dtype: T.DataType | str, using: Column | None = None) -> DataFrame:
    """``ALTER TABLE t ALTER COLUMN c type [USING expr]``: same position, values
    converted (NULL where a value does not convert)."""
    _require(df, [name])
    return df.withColumn(name, (F.col(name) if using is None else using).try_cast(dtype))


def unconverted_values(df: DataFrame, name: str, dtype: T.DataType | str, using: Column | None = None) -> DataFrame:
    """The values that ``alter_column_type`` would turn into NULL, each with its
    number of ``rows``."""
    _require(df, [name])
    new = (F.col(name) if using is None else using).try_cast(dtype)
    return df.where(F.col(name).isNotNull() & new.isNull()).groupBy(name).agg(F.count(F.lit(1)).alias("rows"))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """``ALTER TABLE t DROP COLUMN a, b``; unknown names are an error."""
    _require(df, list(names))
    return df.drop(*names)
