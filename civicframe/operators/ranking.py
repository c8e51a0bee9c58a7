"""Exact global positions, tiles, quantiles and within-group ranks without a
single-partition window.

Spark's ``ntile``/``row_number`` over an unpartitioned window moves the whole
table into one task.  Here the table is range-partitioned on the full sort key
(with a unique tie-breaker, so even one value repeated on a third of the rows
spreads over many partitions), sorted inside each partition and numbered
locally; a tiny per-partition count table (one row per partition, a bound fixed
by the partition count) turns local numbers into global positions.  The
numbered table is written to the workspace once, so retried tasks and later
passes all see the same numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.operators.skew import ROWS_COLUMN, attach_by_key
from civicframe.session import Workspace

POSITION = "_pos"
_PART = "_part"
_LOCAL = "_local"


# Target size of one range partition of the numbered table.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# A source that cannot tell its size counts as nearly 2**63 bytes in Spark's estimates.
UNKNOWN_BYTES = 2**62


def estimated_bytes(df: DataFrame) -> int:
    """An upper estimate of the bytes ``df`` carries: Catalyst's size estimate
    (the figure ``explain("cost")`` prints), but no more than the relations it
    reads, since without cost-based statistics a join is estimated as the
    product of its inputs."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    read = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return min(int(str(plan.stats().sizeInBytes())), read)


def range_partitions(df: DataFrame, target: int = TARGET_PARTITION_BYTES) -> int:
    """Enough range partitions that each holds about ``target`` bytes,
    and never fewer than the session's shuffle partitions."""
    base = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = estimated_bytes(df)
    return base if size >= UNKNOWN_BYTES else max(base, -(-size // target))


def with_positions(
    df: DataFrame, order: list[Column], ws: Workspace, *, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number the rows 1..N in ``order`` (which should end in a unique
    tie-breaker).  Returns the numbered DataFrame (column ``_pos``) and N."""
    spark = df.sparkSession
    n = partitions or range_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    numbered = ws.materialize(ranged.withColumn(_PART, part).withColumn(_LOCAL, local), "positions")
    # One row per partition: bounded by the partition count, safe to collect.
    counts = sorted(numbered.groupBy(_PART).count().collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    if not offsets:
        offsets = [(0, 0)]
    offsets_df = spark.createDataFrame(offsets, f"{_PART} int, _offset long")
    positioned = (
        numbered.join(F.broadcast(offsets_df), _PART)
        .withColumn(POSITION, F.col("_offset") + F.col(_LOCAL) + F.lit(1))
        .drop(_PART, _LOCAL, "_offset")
    )
    return positioned, total


def tile_of_position(position: Column, total: int, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among ``total`` rows cut
    into equal tiles, the first ``total mod tiles`` tiles one row larger."""
    q, m = divmod(total, tiles)
    big = m * (q + 1)
    if q == 0:
        return position
    return F.when(
        position <= F.lit(big), F.floor((position - F.lit(1)) / F.lit(q + 1)) + F.lit(1)
    ).otherwise(F.lit(m) + F.floor((position - F.lit(big + 1)) / F.lit(q)) + F.lit(1))


def tile_end(total: int, tiles: int, tile: int) -> int | None:
    """Last position of ``tile`` (1-based), or None when that tile is empty."""
    q, m = divmod(total, tiles)
    if q == 0 and tile > m:
        return None
    return tile * q + min(tile, m)


def ntile(df: DataFrame, order: list[Column], tiles: int, ws: Workspace, out: str = "tile") -> DataFrame:
    """Exact ``NTILE(tiles) OVER (ORDER BY order)`` for the whole table, computed
    in parallel.  ``order`` must be a total order (end in a unique column)."""
    positioned, total = with_positions(df, order, ws)
    return positioned.withColumn(out, tile_of_position(F.col(POSITION), total, tiles).cast("int")).drop(POSITION)


def values_at_positions(positioned: DataFrame, value: str, wanted: dict[str, int | None]) -> DataFrame:
    """One row with, for each name in ``wanted``, ``value`` at that position
    (NULL for a None position).  The filter reads only the wanted rows."""
    positions = [p for p in wanted.values() if p is not None]
    picked = positioned.where(F.col(POSITION).isin(positions)) if positions else positioned.limit(0)
    aggs = [
        (F.max(F.when(F.col(POSITION) == F.lit(p), F.col(value))) if p is not None else F.lit(None))
        .cast(positioned.schema[value].dataType)
        .alias(name)
        for name, p in wanted.items()
    ]
    return picked.agg(*aggs)


def group_extents(positioned: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of a table numbered in key order: first position and row count."""
    return positioned.groupBy(*keys).agg(
        F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias(ROWS_COLUMN)
    )


def exact_group_median(df: DataFrame, keys: list[str], value: str, tiebreak: str, ws: Workspace, out: str) -> DataFrame:
    """Exact median of ``value`` per group (NULL values ignored): the middle
    value, or the mean of the two middle values for an even count.  One row per
    group with at least one non-NULL value; NULL keys form their own group.

    No group is ever gathered into one task: rows are numbered in
    (keys, value, tiebreak) order, each group's middle positions are derived
    from its extent, and the values there are fetched by an equi-join on the
    unique position."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, value, tiebreak)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc(), F.col(tiebreak).asc()]
    positioned, _ = with_positions(vals, order, ws)
    extents = group_extents(positioned, keys)
    middle = F.array_distinct(
        F.array(
            F.col("_start") + F.floor((F.col(ROWS_COLUMN) - F.lit(1)) / F.lit(2)),
            F.col("_start") + F.floor(F.col(ROWS_COLUMN) / F.lit(2)),
        )
    )
    targets = extents.select(F.explode(middle).alias(POSITION))
    picked = positioned.join(targets, POSITION)
    return picked.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(out))


def rank_within_groups(
    df: DataFrame, keys: list[str], order: list[Column], ws: Workspace, out: str = "row_num", *, null_safe: bool = True
) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order)`` for groups of
    any size: global numbering in (keys, order), minus the group's first
    position, attached back with the skew-safe lookup."""
    full_order = [F.col(k).asc_nulls_first() for k in keys] + order
    positioned, _ = with_positions(df, full_order, ws)
    extents = group_extents(positioned, keys)
    ranked = attach_by_key(positioned, extents, keys, null_safe=null_safe)
    return ranked.withColumn(out, (F.col(POSITION) - F.col("_start") + F.lit(1)).cast("int")).drop(POSITION, "_start")
