"""Operators over location-by-day panels.

A panel has an entity column (location), a day column, a parent column whose
NULL marks a pre-aggregated region row, cumulative measures (``total_*``) and
daily increments (``new_*``).  Every operator takes column names as
parameters and is one built-in Spark plan: partial aggregation before each
shuffle, no Python in the row path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.functions.numbers import parse_integer_text, percent, ratio
from civicframe.operators.ranking import UNKNOWN_BYTES, estimated_bytes, range_partitions

#: Stored bytes of a panel that one task sorts.  Panels repeat themselves, so their
#: rows take ten times that in memory, or more.
SORTED_BYTES = 8 << 20


def sorting_tasks(*tables: DataFrame) -> int | None:
    """Tasks to deal ``tables`` over before they are sorted together; None where one
    is enough, or the size is unknown.

    Left alone, Spark merges shuffled partitions by their compressed bytes, and a
    few tasks would hold a whole panel."""
    size = sum(estimated_bytes(t) for t in tables)
    if not SORTED_BYTES < size < UNKNOWN_BYTES:
        return None
    return max(-(-size // SORTED_BYTES), *[range_partitions(t, SORTED_BYTES) for t in tables])


def join_days(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of two panels on ``keys``, each task with a bounded share."""
    tasks = sorting_tasks(left, right)
    if tasks:
        left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    return left.join(right, keys)


def detail_rows(df: DataFrame, parent: str = "continent") -> DataFrame:
    """Rows that are not pre-aggregated regions (parent not NULL)."""
    return df.where(F.col(parent).isNotNull())


def region_rows(df: DataFrame, parent: str = "continent") -> DataFrame:
    """The pre-aggregated region rows (parent NULL)."""
    return df.where(F.col(parent).isNull())


def in_order(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending order on ``cols`` (NULLs first), range-partitioned by Spark."""
    order, tasks = [F.col(c).asc_nulls_first() for c in cols], sorting_tasks(df)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks else df.orderBy(*order)


def name_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` anywhere, ignoring case
    (the meaning of ``LIKE '%needle%'`` under a case-insensitive collation)."""
    return df.where(F.lower(F.col(column)).contains(needle.lower()))


def with_rate(df: DataFrame, numerator: str, denominator: str, out: str, scale: float = 100.0) -> DataFrame:
    """Adds ``out`` = numerator / denominator * scale as a double; NULL on a
    NULL operand or a zero divisor."""
    return df.withColumn(out, ratio(numerator, denominator) * F.lit(float(scale)))


def peak(df: DataFrame, keys: list[str], column: str, out: str) -> DataFrame:
    """Largest ``column`` per group, ranked highest first (NULLs last)."""
    return (
        df.groupBy(*keys)
        .agg(F.max(column).alias(out))
        .orderBy(F.col(out).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def peak_rate(
    df: DataFrame, keys: list[str], numerator: str, denominator: str, peak_out: str, rate_out: str
) -> DataFrame:
    """Per group: the largest numerator and the largest numerator/denominator
    ratio times 100, ranked by that rate (NULLs last)."""
    return (
        df.groupBy(*keys)
        .agg(F.max(numerator).alias(peak_out), (F.max(ratio(numerator, denominator)) * F.lit(100.0)).alias(rate_out))
        .orderBy(F.col(rate_out).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def total(df: DataFrame, keys: list[str], column: str, out: str, peak_by: str | None = None) -> DataFrame:
    """Sum of ``column`` per group, ranked highest first (NULLs last).

    ``column`` is often cumulative; summing it over days overcounts.  With
    ``peak_by`` (e.g. the location) each ``peak_by`` value contributes only its
    largest value within the group, so each location counts once."""
    src = df
    if peak_by is not None:
        src = df.groupBy(*keys, peak_by).agg(F.max(column).alias(column))
    return (
        src.groupBy(*keys)
        .agg(F.sum(column).cast("bigint").alias(out))
        .orderBy(F.col(out).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def pooled_rate(
    df: DataFrame,
    time: str,
    first: str,
    second: str,
    numerator: str,
    denominator: str,
    out: str,
    scale: float = 1.0,
) -> DataFrame:
    """Per ``time``: sums of ``first`` and ``second`` (NULLs skipped) and
    ``out`` = sum(numerator) / sum(denominator) * scale, where numerator and
    denominator each name ``first`` or ``second``.  Ordered by time."""
    sums = df.groupBy(time).agg(
        F.sum(first).cast("bigint").alias(first), F.sum(second).cast("bigint").alias(second)
    )
    return sums.withColumn(out, ratio(numerator, denominator) * F.lit(float(scale))).orderBy(time)


def align(
    left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str = "vac_"
) -> DataFrame:
    """Inner join of two panels on ``keys`` (exact equality).  Keys appear
    once; right-hand columns whose names clash get ``right_prefix``."""
    clash = [c for c in right.columns if c in left.columns and c not in keys]
    r = right.select(*keys, *[F.col(c).alias(right_prefix + c) if c in clash else F.col(c) for c in right.columns if c not in keys])
    return join_days(left, r, keys)


def running_total_of_pairs(
    left: DataFrame,
    right: DataFrame,
    entity: str,
    time: str,
    value: Column,
    out: str,
) -> DataFrame:
    """For the inner join of ``left`` and ``right`` on (entity, time): every
    joined pair plus ``out``, the sum of ``value`` (a column of ``right``) over
    all pairs of the same entity dated on or before the pair's time.

    Pairs sharing entity and time share one total; NULL values are skipped, so
    the total is NULL until the entity's first non-NULL value.

    The panels are joined once; the sum then runs over the pairs of an entity,
    which its days bound (the default frame takes in all pairs of the same
    time)."""
    joined = join_days(left, right, [entity, time])
    tasks = sorting_tasks(left, right)
    joined = joined.repartition(tasks, entity) if tasks else joined
    return joined.withColumn(out, F.sum(value).over(Window.partitionBy(entity).orderBy(time)).cast("bigint"))


def running_vaccinations(
    deaths: DataFrame,
    vaccinations: DataFrame,
    *,
    entity: str = "location",
    time: str = "date",
    parent: str = "continent",
    count_text: str = "new_vaccinations",
    out: str = "rolling_sum_new_vac",
) -> DataFrame:
    """Per joined location-day of the detail rows: continent, location, date,
    population, the vaccination text as stored and the running total of that
    text read as an integer (unreadable text is skipped).  Unordered."""
    d = detail_rows(deaths, parent).select(parent, entity, time, "population")
    v = vaccinations.select(entity, time, count_text)
    joined = running_total_of_pairs(d, v, entity, time, parse_integer_text(F.col(count_text)), out)
    return joined.select(parent, entity, time, "population", count_text, out)


COVERAGE_COLUMNS = ["Continent", "Location", "Date", "Population", "New_Vaccinations", "RollingPeopleVaccinated"]
COVERAGE_PCT = "Rolling_pct_Vaccinated"


def coverage(running: DataFrame) -> DataFrame:
    """Running vaccinations renamed to the coverage layout, plus the running
    total as a percentage of population (not capped at 100)."""
    return running.toDF(*COVERAGE_COLUMNS).withColumn(
        COVERAGE_PCT, percent("RollingPeopleVaccinated", "Population")
    )


def duplicate_keys(df: DataFrame, keys: list[str], label: str, label_column: str = "table_name") -> DataFrame:
    """Keys found on more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(label).alias(label_column), *keys, "row_count")
    )


def one_sided_keys(
    left: DataFrame, right: DataFrame, keys: list[str], left_label: str, right_label: str
) -> DataFrame:
    """Distinct keys present in exactly one input, with the side that has them
    and their row count there.  Both sides are first reduced to one row per
    key, so the outer join never meets a repeated key."""
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    both = lc.join(rc, keys, "full_outer")
    return both.where(F.col("_l").isNull() | F.col("_r").isNull()).select(
        F.when(F.col("_r").isNull(), F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        *keys,
        F.coalesce(F.col("_l"), F.col("_r")).alias("row_count"),
    )


def latest_per_entity(df: DataFrame, entity: str, time: str, values: dict[str, Column]) -> DataFrame:
    """Per entity, ``values`` aggregated over the rows of its latest ``time``.

    Two partial aggregations (per entity and time, then per entity with the
    maximum of a struct led by time), so no entity's rows meet in one task and
    no join is needed."""
    per_time = df.groupBy(entity, time).agg(*[expr.alias(name) for name, expr in values.items()])
    latest = per_time.groupBy(entity).agg(F.max(F.struct(time, *values)).alias("_latest"))
    return latest.select(entity, *[F.col(f"_latest.{c}").alias(c) for c in [time, *values]])


def trailing_average(
    df: DataFrame, entity: str, time: str, measures: dict[str, str], days: int = 7
) -> DataFrame:
    """Per entity and day: each measure summed over the day's rows and its
    trailing average over the days from ``time - days + 1`` to ``time`` that
    report it (NULL when none does).

    Exact repeated rows are removed first.  The window runs over one row per
    entity and day, so its size is bounded by the calendar, not by repeats."""
    daily = df.distinct().groupBy(entity, time).agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])
    w = Window.partitionBy(entity).orderBy(F.unix_date(F.col(time))).rangeBetween(-(days - 1), 0)
    return daily.select(
        entity,
        time,
        *[F.col(c) for c in measures],
        *[F.avg(c).over(w).alias(out) for c, out in measures.items()],
    )
