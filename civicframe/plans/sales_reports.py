"""Market and ownership reports over the property-sales register."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.operators.components import connected_components
from civicframe.operators.history import merge_versions, validity
from civicframe.operators.merge import as_state
from civicframe.operators.ranking import POSITION, exact_group_median, with_positions
from civicframe.operators.skew import ROWS_COLUMN, attach_by_key, join_groups
from civicframe.plans.cleaning import clean_sales
from civicframe.plans.sales_sql import CLEAN_PROPERTY_SALES_SQL
from civicframe.plans.upgrade import NOMINAL_PRICE
from civicframe.session import Workspace, finished_folders
from civicframe.sources import read_table

# --- monthly market report ---------------------------------------------------

MONTHLY_MARKET_REPORT_SQL = f"""
WITH report AS (
  SELECT CASE WHEN Address IS NOT NULL THEN trim(City, ' ') END AS city,
    CAST(date_trunc('month', SaleDateConverted) AS DATE) AS month,
    count(*) AS sales, median(SalePrice) AS median_price
  FROM ({CLEAN_PROPERTY_SALES_SQL}) GROUP BY ALL)
SELECT r.*, (r.median_price / nullif(b.median_price, 0) - 1) * 100 AS yearly_change_pct
FROM report r LEFT JOIN report b
  ON r.city IS NOT DISTINCT FROM b.city AND b.month = r.month - INTERVAL 12 MONTH
"""


def market_report(cleaned: DataFrame, ws: Workspace) -> DataFrame:
    """Per city and month of cleaned sales: their number, exact median price and
    its change in percent against the same month a year before.  Sales without
    an address count as one more city, NULL."""
    group = ["city", "month"]
    sales = cleaned.select(
        F.when(F.col("Address").isNotNull(), F.trim("City")).alias("city"),
        F.trunc("SaleDateConverted", "month").alias("month"),
        "SalePrice",
        "UniqueID",
    )
    counts = sales.groupBy(*group).agg(F.count(F.lit(1)).alias("sales"))
    medians = exact_group_median(sales, group, "SalePrice", "UniqueID", ws, "median_price")
    # stacked and added up instead of joined, since the city may be NULL
    both = counts.unionByName(medians, allowMissingColumns=True).groupBy(*group)
    report = both.agg(F.max("sales").alias("sales"), F.max("median_price").alias("median_price"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("city").orderBy(number).rangeBetween(-12, -12)
    ratio = F.try_divide("median_price", F.max("median_price").over(year_before))
    return report.withColumn("yearly_change_pct", (ratio - 1) * 100)


def monthly_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing market by city and month: sales, median price, change over a year."""
    ws = Workspace(spark)
    return market_report(clean_sales(read_table(spark, data_dir, "property_sales"), ws).cleaned, ws)


# --- repeat-sales price index --------------------------------------------------


def _levels(quarters: int, moves: list[tuple[int, int, int, float]]) -> np.ndarray:
    """Least-squares level of each quarter from ``moves`` (earlier quarter, later
    quarter, pairs, summed log price change); 0 for the earliest with a pair,
    NaN for those that no chain of pairs links to it."""
    weights, change = np.zeros((quarters, quarters)), np.zeros(quarters)
    for earlier, later, pairs, total in moves:
        weights[earlier, later] += pairs
        weights[later, earlier] += pairs
        change[later] += total
        change[earlier] -= total
    levels = np.full(quarters, np.nan)
    if not moves:
        return levels
    first = min(m[0] for m in moves)
    linked = np.arange(quarters) == first
    while (more := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    levels[first] = 0.0
    rest = np.flatnonzero(linked & (np.arange(quarters) != first))
    normal = np.diag(weights.sum(axis=1)) - weights
    levels[rest] = np.linalg.solve(normal[np.ix_(rest, rest)], change[rest])
    return levels


def price_index(sales: DataFrame, ws: Workspace) -> DataFrame:
    """Quarterly index of cleaned ``sales`` from properties (parcel and address)
    sold more than once: ``quarter``, ``pairs`` (consecutive sales of a property,
    one of them in that quarter) and ``price_index``, 100 in the earliest quarter
    with a pair and NULL where no chain of pairs leads to it.

    Consecutive sales meet by their global position, so a property with a large
    share of all sales is no burden.  The driver gets sums for each two quarters,
    a number that the calendar bounds."""
    prop = ["ParcelID", "Address"]
    rows = sales.select(*prop, "SaleDateConverted", "UniqueID", F.trunc("SaleDateConverted", "quarter").alias("quarter"), F.ln("SalePrice").alias("level"))
    numbered, _ = with_positions(rows, [F.col(c) for c in (*prop, "SaleDateConverted", "UniqueID")], ws)
    before = numbered.select((F.col(POSITION) + 1).alias(POSITION), *[F.col(c).alias(f"_{c}") for c in (*prop, "quarter", "level")])
    pairs = numbered.join(before, POSITION).where("ParcelID = _ParcelID AND Address = _Address AND quarter <> _quarter")
    sums = pairs.groupBy("_quarter", "quarter").agg(F.count(F.lit(1)), F.sum(F.col("level") - F.col("_level"))).collect()
    quarters = sorted(r[0] for r in numbered.select("quarter").distinct().collect())
    at = {q: i for i, q in enumerate(quarters)}
    moves = [(at[a], at[b], n, total) for a, b, n, total in sums]
    count = np.zeros(len(quarters), dtype=int)
    for earlier, later, n, _ in moves:
        count[[earlier, later]] += n
    levels = _levels(len(quarters), sorted(moves))
    index = [(q, int(n), None if np.isnan(b) else float(100 * np.exp(b))) for q, n, b in zip(quarters, count, levels, strict=True)]
    return sales.sparkSession.createDataFrame(index, "quarter date, pairs bigint, price_index double")


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index from repeated sales, without nominal and outlying prices."""
    ws = Workspace(spark)
    result = clean_sales(read_table(spark, data_dir, "property_sales"), ws)
    usual = result.cleaned.where(F.col("Address").isNotNull() & (F.col("SalePrice") > NOMINAL_PRICE))
    return price_index(usual.join(result.outliers.select("UniqueID"), "UniqueID", "left_anti"), ws)


# --- price estimates -------------------------------------------------------------

#: Sales that a group's mean is balanced with, taken to cost what the wider group's do.
PRIOR_SALES = 5
#: Logarithms of prices are added up as whole millionths, so that taking a sale's
#: own price back leaves no trace of it.
LOG_UNITS = 1_000_000


def estimate_prices(cleaned: DataFrame) -> DataFrame:
    """Market price of every cleaned sale from the other sales: the geometric
    mean of those with the same land use and acreage (within a power of two),
    balanced with that of the land use, and this with that of all sales.  Nominal
    prices are not learned from.  Without any other price the estimate is 1."""
    acres = F.col("Acreage")
    size = F.when((acres > 0) & (acres < F.lit(float("inf"))), F.floor(F.log2(acres)).cast("int"))
    priced = F.coalesce(F.col("SalePrice") > NOMINAL_PRICE, F.lit(False))
    rows = cleaned.select(
        "UniqueID",
        "SalePrice",
        F.col("LandUse").alias("use"),
        size.alias("size"),
        priced.cast("bigint").alias("own_n"),
        F.when(priced, F.round(F.ln("SalePrice") * LOG_UNITS).cast("bigint")).otherwise(F.lit(0)).alias("own_sum"),
    )
    groups = rows.groupBy("use", "size").agg(F.count(F.lit(1)).alias(ROWS_COLUMN), F.sum("own_n").alias("size_n"), F.sum("own_sum").alias("size_sum"))
    of_use = Window.partitionBy("use")
    groups = groups.withColumns({"use_n": F.sum("size_n").over(of_use), "use_sum": F.sum("size_sum").over(of_use)})
    total = rows.agg(F.coalesce(F.sum("own_n"), F.lit(0)), F.coalesce(F.sum("own_sum"), F.lit(0))).first()
    found = attach_by_key(rows, groups, ["use", "size"], null_safe=True)

    others = F.lit(total[0]) - F.col("own_n")
    mean = F.when(others > 0, (F.lit(total[1]) - F.col("own_sum")) / F.greatest(others, F.lit(1))).otherwise(F.lit(0.0))
    for level in ("use", "size"):
        mean = (F.col(f"{level}_sum") - F.col("own_sum") + mean * PRIOR_SALES) / (F.col(f"{level}_n") - F.col("own_n") + PRIOR_SALES)
    return found.select("UniqueID", "SalePrice", F.exp(mean / LOG_UNITS).alias("estimated_price"))


def estimate_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated market price for every cleaned sale, its own price left out."""
    return estimate_prices(clean_sales(read_table(spark, data_dir, "property_sales"), Workspace(spark)).cleaned)


# --- linked owners ---------------------------------------------------------------


def _plain(column: str):
    return F.trim(F.regexp_replace(F.upper(column), " +", " "))


def owner_groups(sales: DataFrame, ws: Workspace) -> DataFrame:
    """Owners connected through shared mailing addresses: ``owner``,
    ``group_name`` (the group's smallest owner), ``group_owners`` and
    ``group_parcels``.  Case and extra spaces don't matter; an address without a
    street (fewer than two commas) connects nobody."""
    rows = sales.select(_plain("OwnerName").alias("owner"), _plain("OwnerAddress").alias("address"), "ParcelID").where("owner <> ''")
    # numbers stand for the names, so that the passes over the links move no text
    owners = ws.materialize(rows.select("owner").distinct().withColumn("node", F.monotonically_increasing_id()), "owners")
    rows = ws.materialize(rows.join(owners, "owner").select("node", "address", "ParcelID"), "holdings")
    held = rows.where(F.size(F.split("address", ",")) > 2).select("node", "address")
    # each address ties its owners to one of them: no pairs are listed
    first = held.groupBy("address").agg(F.min("node").alias("root"))
    groups = connected_components(join_groups(held, first, "address").select("node", "root"), ws)

    def grouped(table: DataFrame, column: str) -> DataFrame:
        return table.join(groups, "node", "left").select(F.coalesce("component", "node").alias("group"), column)

    members = grouped(owners, "owner")
    sizes = members.groupBy("group").agg(F.min("owner").alias("group_name"), F.count(F.lit(1)).alias("group_owners"))
    parcels = grouped(rows, "ParcelID").distinct().groupBy("group").agg(F.count("ParcelID").alias("group_parcels"))
    return join_groups(members, sizes.join(parcels, "group"), "group").select("owner", "group_name", "group_owners", "group_parcels")


def linked_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners grouped by shared mailing addresses, with the parcels of each group."""
    return owner_groups(read_table(spark, data_dir, "property_sales"), Workspace(spark))


# --- history of every sale ---------------------------------------------------------

SALE_HISTORY_SQL = """
WITH changes AS (
  SELECT * FROM sale_updates
  QUALIFY row_number() OVER (PARTITION BY UniqueID, received_at ORDER BY batch_id DESC) = 1),
versions AS (
  SELECT *, 'base' AS change_kind, CAST(NULL AS TIMESTAMP) AS valid_from FROM property_sales
  UNION ALL
  SELECT * EXCLUDE (received_at, batch_id), received_at AS valid_from FROM changes),
dated AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY UniqueID ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
SELECT * EXCLUDE (change_kind, valid_from, valid_to),
  row_number() OVER (PARTITION BY UniqueID ORDER BY valid_from NULLS FIRST) AS version, valid_from, valid_to
FROM dated WHERE change_kind <> 'delete'
"""


def update_sale_history(sales: DataFrame, changes: DataFrame, store: str) -> DataFrame:
    """Add a batch of changes to the history stored in folder ``store`` and return
    all of it.  The register ``sales`` gives the first versions when the store is
    new.  Each run leaves a complete new state (``state=<number>``); one that was
    cut short is never read."""
    spark = sales.sparkSession
    states = finished_folders(spark, store, "state")
    last = max(states, default=0)
    stored = spark.read.parquet(states[last]) if states else as_state(sales)
    path = f"{store}/state={last + 1}"
    merge_versions(stored, changes).write.mode("overwrite").parquet(path)
    return validity(spark.read.parquet(path), sales.columns)


def sale_history(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Every version of each sale with the time it was valid.  Runs that are
    given the same folder ``home`` continue one history."""
    sales, changes = (read_table(spark, data_dir, t) for t in ("property_sales", "sale_updates"))
    return update_sale_history(sales, changes, home or Workspace(spark).path("sale-history"))
