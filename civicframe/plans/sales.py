"""Jobs over the property-sales register and its change feed.

Each job reads the raw tables from ``data_dir`` and returns a DataFrame; the
matching DuckDB statements live in ``plans.sales_sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators import cleaning as cl
from civicframe.operators import merge
from civicframe.operators.outliers import (
    approx_tile_quartiles,
    collect_quartiles,
    iqr_outliers,
    tile_quartiles,
)
from civicframe.operators.ranking import ntile
from civicframe.operators.skew import attach_by_key
from civicframe.plans.cleaning import DEDUP_KEYS, OWNER_PARTS, ROOMS, change_summary, clean_sales
from civicframe.plans.upgrade import upgrade_sales
from civicframe.session import Workspace
from civicframe.sinks.versions import VersionedTable
from civicframe.sources import read_table
from civicframe.sources.tables import table_path
from civicframe.streaming import sales as ss
from civicframe.streaming.panels import StreamRun

ID = "UniqueID"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_sales")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_updates")


# --- row rules --------------------------------------------------------------


def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale datetime beside its plain calendar date."""
    df = cl.standardize_date(_sales(spark, data_dir), "SaleDate", "SaleDateConverted")
    return df.select(ID, "SaleDate", "SaleDateConverted")


def fill_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing property addresses filled from another sale of the same parcel."""
    df = _sales(spark, data_dir).select(ID, "ParcelID", "PropertyAddress")
    return cl.fill_from_peers(df, "ParcelID", "PropertyAddress")


def parcel_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose sales disagree on the address, and the address a fill would use."""
    return cl.value_conflicts(_sales(spark, data_dir), "ParcelID", "PropertyAddress")


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property address split at its first comma into street and city."""
    df = _sales(spark, data_dir).select(ID, "PropertyAddress")
    return cl.split_first(df, "PropertyAddress", ("Address", "City"))


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner address split into street, city and state, counted from the right."""
    df = _sales(spark, data_dir).select(ID, "OwnerAddress")
    return cl.split_right(df, "OwnerAddress", OWNER_PARTS)


def squeeze_address_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both addresses with runs of spaces reduced by the two-pass rule."""
    df = _sales(spark, data_dir).select(ID, "PropertyAddress", "OwnerAddress")
    return cl.squeeze_spaces(df, ["PropertyAddress", "OwnerAddress"])


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner name, land use and both addresses in title case."""
    cols = ["OwnerName", "LandUse", "PropertyAddress", "OwnerAddress"]
    return cl.title_case(_sales(spark, data_dir).select(ID, *cols), cols)


def sentence_case_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner names with only the first character upper-cased (NULL becomes '')."""
    return cl.sentence_case(_sales(spark, data_dir).select(ID, "OwnerName"), ["OwnerName"])


def format_parcel_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric parcel IDs rewritten to 000-00-0-000.00; others unchanged."""
    return cl.format_identifier(_sales(spark, data_dir).select(ID, "ParcelID"), "ParcelID")


# --- sold-as-vacant codes ---------------------------------------------------


def distinct_sold_as_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stored sold-as-vacant codes."""
    return _sales(spark, data_dir).select("SoldAsVacant").distinct()


def sold_as_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold-as-vacant code with its count, rarest first."""
    return cl.value_counts(_sales(spark, data_dir), "SoldAsVacant")


def sold_as_vacant_recode_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-letter codes and the words they would become; nothing changes."""
    df = _sales(spark, data_dir).where(cl.rows_matching_codes("SoldAsVacant", list(cl.YES_NO_CODES)))
    return cl.recode_values(df.select(ID, "SoldAsVacant"), "SoldAsVacant", out="new_SoldAsVacant")


def recode_sold_as_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with Y/N codes replaced by Yes/No."""
    return cl.recode_values(_sales(spark, data_dir), "SoldAsVacant")


# --- duplicates -------------------------------------------------------------


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table without business duplicates (earliest UniqueID kept)."""
    return cl.deduplicate(_sales(spark, data_dir), DEDUP_KEYS, ID)


def find_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate records deduplication would delete, with their position in their group."""
    return cl.find_duplicates(_sales(spark, data_dir), DEDUP_KEYS, ID, Workspace(spark))


def sales_sorted_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales ordered by parcel (UniqueID breaks ties, so a parcel with many
    sales is still spread over several range partitions)."""
    return _sales(spark, data_dir).orderBy(F.col("ParcelID").asc_nulls_first(), F.col(ID).asc())


# --- imputation -------------------------------------------------------------


def parcel_median_acreage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median acreage per parcel."""
    return cl.group_median(_sales(spark, data_dir), "ParcelID", "Acreage", ID, Workspace(spark))


def impute_acreage_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing acreage filled with the parcel's exact median."""
    df = _sales(spark, data_dir).select(ID, "ParcelID", "Acreage")
    return cl.impute_group_median(df, "ParcelID", "Acreage", ID, Workspace(spark))


# Allowed rank error of the approximate median, as a share of the group's values.
MEDIAN_RANK_ERROR = 0.01
MEDIAN_SKETCH_ACCURACY = 10_000


def approx_impute_acreage_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing acreage filled with an approximate parcel median (rank error far
    below 1% of the parcel's values).  One bounded-size quantile sketch per
    parcel and map task; no sort of the acreage values."""
    df = _sales(spark, data_dir).select(ID, "ParcelID", "Acreage")
    stats = (
        df.where(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(
            F.percentile_approx("Acreage", 0.5, MEDIAN_SKETCH_ACCURACY).alias("_median"),
            F.count(F.when(F.col("Acreage").isNull(), 1)).alias("_rows"),
        )
        .where(F.col("_median").isNotNull() & (F.col("_rows") > 0))
    )
    missing = df.where(F.col("Acreage").isNull())
    filled = attach_by_key(missing, stats, ["ParcelID"]).withColumn(
        "Acreage", F.coalesce(F.col("Acreage"), F.col("_median"))
    )
    return df.where(F.col("Acreage").isNotNull()).unionByName(filled.select(*df.columns))


def land_use_room_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bedrooms, full and half baths per land use."""
    return cl.group_means(
        _sales(spark, data_dir), "LandUse", {"Bedrooms": "AvgBedrooms", "FullBath": "AvgFullBath", "HalfBath": "AvgHalfBath"}
    )


def impute_rooms_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing room counts filled with the land-use mean, truncated."""
    df = _sales(spark, data_dir).select(ID, "LandUse", *ROOMS)
    return cl.impute_group_mean(df, "LandUse", ROOMS)


# --- prices -----------------------------------------------------------------


def sale_price_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale's equal-count price tile (1-4), exact and deterministic."""
    df = _sales(spark, data_dir).select(ID, "SalePrice")
    order = [F.col("SalePrice").asc_nulls_first(), F.col(ID).asc()]
    return ntile(df, order, 4, Workspace(spark), out="Quartile")


def sale_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 and Q3: the last prices of the first and third of four equal tiles."""
    return tile_quartiles(_sales(spark, data_dir), "SalePrice", ID, Workspace(spark))


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced outside 1.5 interquartile ranges of the tile quartiles."""
    sales = _sales(spark, data_dir)
    q1, q3 = collect_quartiles(tile_quartiles(sales, "SalePrice", ID, Workspace(spark)))
    return iqr_outliers(sales, "SalePrice", q1, q3)


def approx_sale_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile quartiles within 1% rank error, from a quantile sketch."""
    return approx_tile_quartiles(_sales(spark, data_dir), "SalePrice", rank_error=0.01)


def approx_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price outliers against fences from the approximate quartiles."""
    sales = _sales(spark, data_dir)
    q1, q3 = collect_quartiles(approx_tile_quartiles(sales, "SalePrice", rank_error=0.01))
    dtype = sales.schema["SalePrice"].dataType
    out = iqr_outliers(sales, "SalePrice", q1, q3)
    return out.select(*sales.columns, F.lit(q1).cast(dtype).alias("Q1"), F.lit(q3).cast(dtype).alias("Q3"), "IQR")


# --- whole jobs -------------------------------------------------------------


def clean_property_sales(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The whole cleaning job; returns the cleaned table as written.  Runs given
    the same folder ``home`` replace its table and outlier report."""
    outputs = (f"{home}/clean_sales", f"{home}/price_outliers") if home else ()
    return clean_sales(_sales(spark, data_dir), Workspace(spark), *outputs).cleaned


def price_outliers_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier report the cleaning job writes before reformatting parcel IDs."""
    return clean_sales(_sales(spark, data_dir), Workspace(spark)).outliers


def cleaning_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule, how many sales it changed (rows in and out,
    duplicates removed, addresses filled, values imputed, codes and IDs
    rewritten), from the raw table and the cleaning job's output."""
    raw = _sales(spark, data_dir)
    cleaned = clean_sales(raw, Workspace(spark)).cleaned
    return change_summary(raw, cleaned)


def upsert_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with the change feed merged in (latest version wins),
    written as a new version and returned as read back."""
    merged = merge.apply_changes(_sales(spark, data_dir), _feed(spark, data_dir))
    ws = Workspace(spark)
    path = ws.path("sales_merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job rerun over the merged sales table."""
    merged = merge.apply_changes(_sales(spark, data_dir), _feed(spark, data_dir))
    ws = Workspace(spark)
    scratch = Workspace(spark, ws.root)
    merged = scratch.materialize(merged, "sales_merged")
    cleaned = clean_sales(merged, ws).cleaned
    scratch.discard()
    return cleaned


def migrate_sales_table(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The stored sales table upgraded to the typed layout of market statistics.
    ``home`` holds the table; a folder without one gets the raw register first.  Later
    runs leave an upgraded table as it is."""
    home = home or Workspace(spark).path("sales-table")
    table = VersionedTable(spark, home)
    if not table.exists():
        table.replace(_sales(spark, data_dir))
    return upgrade_sales(table, f"{home}/unconverted")


def stream_upsert_sales(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The sales table kept current by streaming the change feed into a log.
    Runs given the same folder ``home`` go on where the last one stopped."""
    home = home or Workspace(spark).path("stream_upsert_sales")
    run, versions = StreamRun.within(home), f"{home}/state"
    base = _sales(spark, data_dir)
    ss.run_sale_feed(ss.read_feed_stream(spark, table_path(data_dir, "sale_updates")), run)
    ss.compact(spark, base, run, versions)
    return ss.current_sales(spark, base, run, versions)
