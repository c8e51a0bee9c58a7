"""Tile-based quartiles and interquartile-range outlier reports.

Quartiles follow the tile definition: sort the values with NULLs first, cut
the positions into four equal tiles (the first ``N mod 4`` one larger) and
take the value at the last position of tiles 1 and 3.  They are exact (via
distributed positions) or approximate within a stated rank error (via Spark's
quantile sketch, one bounded-size sketch per partition)."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.ranking import tile_end, values_at_positions, with_positions
from civicframe.session import Workspace

FENCE_FACTOR = Decimal("1.5")
# Relative rank error of the sketch: 1 / SKETCH_ACCURACY of the values.
SKETCH_ACCURACY = 10_000


def tile_quartiles(df: DataFrame, value: str, tiebreak: str, ws: Workspace) -> DataFrame:
    """One row (Q1, Q3), exact, also for empty input."""
    order = [F.col(value).asc_nulls_first(), F.col(tiebreak).asc()]
    positioned, total = with_positions(df.select(value, tiebreak), order, ws)
    return values_at_positions(positioned, value, {"Q1": tile_end(total, 4, 1), "Q3": tile_end(total, 4, 3)})


def approx_tile_quartiles(df: DataFrame, value: str, rank_error: float = 0.01) -> DataFrame:
    """One row (Q1, Q3) whose values sit within ``ceil(rank_error * N)``
    positions of the exact tile ends (NULLs sorted first).

    Two passes over ``value`` only: exact counts of all and of NULL values,
    then Spark's quantile sketch over the non-NULL values at the ranks the
    tile ends fall on.  The sketch's error (1/SKETCH_ACCURACY of the values)
    is far inside the allowed error for any N."""
    spark = df.sparkSession
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("m")).first()
    total, present = int(counts["n"]), int(counts["m"])
    nulls = total - present
    if 1.0 / SKETCH_ACCURACY > rank_error:
        raise ValueError("rank_error is tighter than the sketch accuracy")
    wanted: dict[str, float | None] = {}
    for name, tile in (("Q1", 1), ("Q3", 3)):
        pos = tile_end(total, 4, tile)
        if pos is None or pos <= nulls:
            wanted[name] = None
        else:
            wanted[name] = (pos - nulls) / present
    fractions = [f for f in wanted.values() if f is not None]
    dtype = df.schema[value].dataType
    if not fractions:
        return spark.range(1).select(*[F.lit(None).cast(dtype).alias(n) for n in wanted])
    sketch = df.agg(F.percentile_approx(value, [min(1.0, f) for f in fractions], SKETCH_ACCURACY).alias("_q"))
    cols, i = [], 1
    for name, f in wanted.items():
        if f is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.element_at("_q", i).cast(dtype).alias(name))
            i += 1
    return sketch.select(*cols)


def fences(q1: int | None, q3: int | None, factor: Decimal = FENCE_FACTOR) -> tuple[Decimal, Decimal, float] | None:
    """(low fence, high fence, factor * IQR) or None when a quartile is NULL."""
    if q1 is None or q3 is None:
        return None
    spread = factor * (Decimal(q3) - Decimal(q1))
    return Decimal(q1) - spread, Decimal(q3) + spread, float(spread)


def iqr_outliers(df: DataFrame, value: str, q1: int | None, q3: int | None, factor: Decimal = FENCE_FACTOR) -> DataFrame:
    """Rows whose integer ``value`` lies strictly outside the fences, plus the
    ``IQR`` column (factor times the interquartile range).  The fences are
    turned into integer bounds, so the filter reaches the Parquet scan."""
    f = fences(q1, q3, factor)
    if f is None:
        return df.limit(0).withColumn("IQR", F.lit(None).cast("double"))
    low, high, spread = f
    below = math.ceil(low) - 1  # value < low  <=>  value <= ceil(low) - 1
    above = math.floor(high)  # value > high <=>  value >= floor(high) + 1
    return df.where((F.col(value) <= F.lit(below)) | (F.col(value) > F.lit(above))).withColumn("IQR", F.lit(spread))


def collect_quartiles(quartiles: DataFrame) -> tuple[int | None, int | None]:
    """The two quartiles of a one-row quartile table as Python values."""
    row = quartiles.first()
    return (row["Q1"], row["Q3"]) if row is not None else (None, None)


__all__ = [
    "approx_tile_quartiles",
    "collect_quartiles",
    "fences",
    "iqr_outliers",
    "tile_quartiles",
]
