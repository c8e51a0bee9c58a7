"""Skew-safe attachment of per-group values to rows.

A group statistic (a parcel's median acreage, a land use's mean room count)
is one row per key and must be attached back to the rows of its key.  A plain
shuffle join sends every row of a key to one task, so a key holding a third of
the table would hold a third of the work.  ``attach_by_key`` deals the rows of such
a key over several parts and gives each part its own copy of the statistic, in one
join and one pass over the rows.

Only the hot keys' names and numbers of parts are broadcast: the ``MOST_HOT_KEYS``
heaviest of those with at least ``min_hot_rows`` rows.  Any other key has fewer rows
than that or, since that many keys are heavier, at most one in ``MOST_HOT_KEYS`` of
all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_COLUMN = "_rows"
DEFAULT_MIN_HOT_ROWS = 100_000
MOST_HOT_KEYS = 10_000


def hot_keys(
    counts: DataFrame,
    keys: list[str],
    *,
    rows_column: str = ROWS_COLUMN,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """The hot keys of a per-key count table, with their counts."""
    heavy = counts.where(F.col(rows_column) >= F.lit(min_hot_rows)).select(*keys, rows_column)
    return heavy.orderBy(F.col(rows_column).desc()).limit(MOST_HOT_KEYS)


def attach_by_key(
    rows: DataFrame,
    stats: DataFrame,
    keys: list[str],
    *,
    null_safe: bool = False,
    rows_column: str = ROWS_COLUMN,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Left-join ``stats`` (one row per key, plus a ``rows_column`` count of the
    key's rows) onto ``rows``.  Every row is kept exactly once; rows whose key
    has no statistic get NULLs.  With ``null_safe`` a NULL key matches a NULL
    key, otherwise it matches nothing.

    A hot key's rows are dealt by a hash of their values, so a task that runs again
    deals them alike; rows equal in every column stay together."""
    value_cols = [c for c in stats.columns if c not in keys and c != rows_column]
    parts = F.floor(F.col(rows_column) / F.lit(min_hot_rows)).cast("int") + F.lit(1)

    def keyed(table: DataFrame, prefix: str, *values: str) -> DataFrame:
        return table.select(*[F.col(k).alias(f"{prefix}{i}") for i, k in enumerate(keys)], *values)

    def match(left: DataFrame, right: DataFrame, prefix: str):
        pairs = [(left[k], right[f"{prefix}{i}"]) for i, k in enumerate(keys)]
        return reduce(lambda a, b: a & b, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])

    hot = hot_keys(stats, keys, rows_column=rows_column, min_hot_rows=min_hot_rows)
    hot = F.broadcast(keyed(hot.withColumn("_parts", parts), "_hot", "_parts"))
    hashed = [f.name for f in rows.schema.fields if "map<" not in f.dataType.simpleString()]
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*hashed), F.col("_parts"))).cast("int")
    dealt = rows.join(hot, match(rows, hot, "_hot"), "left").select(*rows.columns, part.alias("_part"))

    copies = keyed(stats.withColumn("_copy", F.explode(F.sequence(F.lit(0), parts - 1))), "_key", "_copy", *value_cols)
    joined = dealt.join(copies, match(dealt, copies, "_key") & (dealt["_part"] == copies["_copy"]), "left")
    return joined.select(*rows.columns, *value_cols)


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``groups``, aggregated from them by ``key``, so that Spark
    can split a hot key while the query runs.

    It does so only where both tables are shuffled for the join, and an aggregation
    leaves its groups where a join by ``key`` wants them.  A second key, which
    follows from the first, has them shuffled again; one bit of it is enough and
    hardly adds to what is moved."""
    also = F.pmod(F.xxhash64(key), F.lit(2)).alias("_also")
    return rows.select("*", also).join(groups.select("*", also), [key, "_also"]).drop("_also")
