"""Cleaning operators for a sales register: each takes a DataFrame and column
names and returns the table's next state.

Group statistics are always computed with partial (map-side) aggregation and
attached back with the skew-safe lookup of ``operators.skew``, so a parcel or
land-use class holding a large share of the rows never lands in one task.
Rows that need no change bypass the lookup entirely."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.functions import text as tx
from civicframe.functions.numbers import to_plain_date
from civicframe.operators.ranking import exact_group_median, rank_within_groups
from civicframe.operators.skew import DEFAULT_MIN_HOT_ROWS, ROWS_COLUMN, attach_by_key
from civicframe.operators.table_changes import update_from_join, update_set
from civicframe.session import Workspace

YES_NO_CODES = {"Y": "Yes", "N": "No"}


def standardize_date(df: DataFrame, column: str, out: str, *, truncate_source: bool = False) -> DataFrame:
    """Add ``out``, the calendar date of datetime ``column``.  With
    ``truncate_source`` the source keeps its type but loses its time of day."""
    df = df.withColumn(out, to_plain_date(column))
    if truncate_source:
        dtype = df.schema[column].dataType.simpleString()
        df = df.withColumn(column, F.col(out).cast(dtype))
    return df


def fill_from_peers(df: DataFrame, key: str, column: str, *, min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> DataFrame:
    """Fill a NULL ``column`` with the smallest non-NULL value (binary order)
    among the rows of the same ``key``; NULL keys and keys without a donor
    stay NULL.  Idempotent."""
    donors = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()).select(key, F.col(column).alias("donor"))
    return update_from_join(df, donors, [key], {column: F.col("src_donor")}, only=F.col(column).isNull(), min_hot_rows=min_hot_rows)


def value_conflicts(df: DataFrame, key: str, column: str) -> DataFrame:
    """Keys whose rows carry at least two distinct non-NULL values of
    ``column``: the number of distinct values and the smallest one."""
    distinct_pairs = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()).select(key, column).distinct()
    return (
        distinct_pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("distinct_addresses"), F.min(column).alias("chosen_address"))
        .where(F.col("distinct_addresses") >= 2)
    )


def split_first(df: DataFrame, column: str, into: tuple[str, str], sep: str = ",") -> DataFrame:
    """Split ``column`` at its first ``sep`` into two new columns (untrimmed)."""
    before, after = tx.split_at_first(column, sep)
    return df.withColumns({into[0]: before, into[1]: after})


def split_right(df: DataFrame, column: str, into: tuple[str, ...], separators: str = ",.") -> DataFrame:
    """Split ``column`` into ``into`` counting pieces from the right: the last
    name gets the last piece, the one before it the second-to-last, and so on."""
    n = len(into)
    cut = df.withColumn("_pieces", tx.split_pieces(column, separators))
    return cut.withColumns({name: tx.piece_from_right(F.col("_pieces"), n - i) for i, name in enumerate(into)}).drop(
        "_pieces"
    )


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str] = YES_NO_CODES, out: str | None = None) -> DataFrame:
    """Replace codes by words (case and trailing spaces ignored); other values pass.
    With ``out`` the words go to a new column and ``column`` stays."""
    if out is None:
        return update_set(df, {column: tx.recode(column, mapping)}, where=rows_matching_codes(column, list(mapping)))
    return df.withColumn(out, tx.recode(column, mapping))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct values with the count of their non-NULL occurrences, rarest first."""
    return df.groupBy(column).agg(F.count(column).alias("count")).orderBy(F.col("count").asc(), F.col(column).asc_nulls_first())


def deduplicate(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep, of each group of rows equal on ``keys`` (NULL equal to NULL), the
    row with the smallest ``order_by``.  One shuffle: the minimum row is found
    by partial aggregation, so even a group holding a third of the table is
    reduced inside every map task before it moves."""
    others = [c for c in df.columns if c not in keys and c != order_by]
    kept = df.groupBy(*keys).agg(F.min(F.struct(order_by, *others)).alias("_kept"))
    return kept.select(*keys, "_kept.*").select(*df.columns)


def find_duplicates(df: DataFrame, keys: list[str], order_by: str, ws: Workspace, out: str = "row_num") -> DataFrame:
    """Rows that ``deduplicate`` would drop, with their 1-based position in
    their group by ascending ``order_by`` (2, 3, ...).  Only the rows of groups with
    more than one row are ranked.  Positions come from an exact distributed ranking,
    not from a window over each group."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS_COLUMN)).where(F.col(ROWS_COLUMN) > 1)
    repeated = repeated.withColumn("_repeated", F.lit(True))
    candidates = attach_by_key(df, repeated, keys, null_safe=True).where(F.col("_repeated").isNotNull())
    ranked = rank_within_groups(candidates.select(*df.columns), keys, [F.col(order_by).asc()], ws, out=out)
    return ranked.where(F.col(out) > 1).select(*df.columns, out)


def squeeze_spaces(df: DataFrame, columns: list[str], passes: int | None = 2) -> DataFrame:
    """Shrink runs of spaces and trim ``columns`` (see ``functions.squeeze_spaces``)."""
    return df.withColumns({c: tx.squeeze_spaces(c, passes) for c in columns})


def title_case(df: DataFrame, columns: list[str]) -> DataFrame:
    """Title-case ``columns`` (words start after spaces only)."""
    return df.withColumns({c: tx.title_case(c) for c in columns})


def sentence_case(df: DataFrame, columns: list[str], keep_null: bool = False) -> DataFrame:
    """Upper-case the first character and lower-case the rest of ``columns``."""
    return df.withColumns({c: tx.sentence_case(c, keep_null) for c in columns})


def group_median(df: DataFrame, key: str, column: str, tiebreak: str, ws: Workspace, out: str = "MedianAcre") -> DataFrame:
    """Exact median of ``column`` per ``key`` (NULL keys form a group).  Keys
    with no non-NULL value get a NULL median."""
    medians = exact_group_median(df, [key], column, tiebreak, ws, out).withColumnRenamed(key, "_mkey")
    keys = df.select(key).distinct()
    return keys.join(medians, F.col(key).eqNullSafe(F.col("_mkey")), "left").select(key, out)


def impute_group_median(
    df: DataFrame, key: str, column: str, tiebreak: str, ws: Workspace, *, min_hot_rows: int = DEFAULT_MIN_HOT_ROWS
) -> DataFrame:
    """Fill a NULL ``column`` with the exact median of its ``key`` group; NULL
    keys and groups without values stay NULL.  Non-NULL values never change."""
    med = "_median"
    medians = exact_group_median(df.where(F.col(key).isNotNull()), [key], column, tiebreak, ws, med)
    needing = (
        df.where(F.col(key).isNotNull() & F.col(column).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias(ROWS_COLUMN))
    )
    stats = medians.join(needing, key)
    complete = df.where(F.col(column).isNotNull())
    missing = df.where(F.col(column).isNull())
    filled = attach_by_key(missing, stats, [key], min_hot_rows=min_hot_rows).withColumn(
        column, F.coalesce(F.col(column), F.col(med).cast(df.schema[column].dataType))
    )
    return complete.unionByName(filled.select(*df.columns))


def group_means(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Per ``key`` (NULL forms a group): the mean of each input column as a
    double, named by ``columns`` (input -> output name)."""
    return df.groupBy(key).agg(*[F.avg(F.col(c).cast("double")).alias(o) for c, o in columns.items()])


def impute_group_mean(
    df: DataFrame, key: str, columns: list[str], *, means_of: DataFrame | None = None, min_hot_rows: int = DEFAULT_MIN_HOT_ROWS
) -> DataFrame:
    """Fill each NULL in ``columns`` independently with its ``key`` group mean,
    cast to the column's type (an integer column truncates toward zero).  NULL
    keys and NULL means leave the value NULL.

    ``means_of`` may name a table with the same keys and columns that is cheaper
    to read than ``df``, such as one stored before other columns were filled."""
    means = {c: f"_mean_{c}" for c in columns}
    any_missing = None
    for c in columns:
        any_missing = F.col(c).isNull() if any_missing is None else any_missing | F.col(c).isNull()
    stats = (
        (df if means_of is None else means_of).where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *[F.avg(F.col(c).cast("double")).alias(m) for c, m in means.items()],
            F.count(F.when(any_missing, 1)).alias(ROWS_COLUMN),
        )
        .where(F.col(ROWS_COLUMN) > 0)
    )
    complete = df.where(~any_missing)
    missing = df.where(any_missing)
    filled = attach_by_key(missing, stats, [key], min_hot_rows=min_hot_rows).withColumns(
        {c: F.coalesce(F.col(c), F.col(m).cast(df.schema[c].dataType)) for c, m in means.items()}
    )
    return complete.unionByName(filled.select(*df.columns))


def format_identifier(df: DataFrame, column: str) -> DataFrame:
    """Rewrite numeric identifiers into the dashed digit mask; others unchanged."""
    return df.withColumn(column, tx.format_digit_mask(column))


def rows_matching_codes(column: str, codes: list[str]) -> Column:
    """Predicate: ``column`` equals one of ``codes`` with case and trailing spaces ignored."""
    return F.lower(F.rtrim(F.col(column))).isin([c.lower().rstrip(" ") for c in codes])
