"""The property-sales cleaning pipeline.

Order matters: each step sees the previous step's table.

 1. standardize the sale date (new date column; the datetime loses its time)
 2. fill missing property addresses from other sales of the parcel
 3. split the property address into street and city
 4. split the owner address into street, city and state (from the right)
 5. recode single-letter sold-as-vacant codes
 6. remove business duplicates (keys use the filled address and plain date;
    steps 3-5 are applied after this one, which gives the same rows)
 7. drop the raw address columns, the tax district and the datetime
 8. squeeze spaces in the street address
 9. title-case owner name and land use
10. fill missing acreage with the parcel's exact median
11. sentence-case the owner name
12. fill missing room counts with the land-use mean (truncated)
13. report sale-price outliers (before identifiers are reformatted)
14. rewrite parcel identifiers into the dashed layout

The table is written to the workspace after step 9 and after step 12: both
points feed several passes (statistics and the rows they are attached to),
and writing them once keeps every later pass from recomputing the chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators import cleaning as cl
from civicframe.operators.table_changes import drop_columns
from civicframe.operators.outliers import collect_quartiles, iqr_outliers, tile_quartiles
from civicframe.session import Workspace
from civicframe.sinks.tables import overlaps

DEDUP_KEYS = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
DROPPED = ["OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate"]
OWNER_PARTS = ("OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState")
ROOMS = ["Bedrooms", "FullBath", "HalfBath"]
CLEAN_COLUMNS = [
    "UniqueID",
    "ParcelID",
    "LandUse",
    "SalePrice",
    "LegalReference",
    "SoldAsVacant",
    "OwnerName",
    "Acreage",
    "Bedrooms",
    "FullBath",
    "HalfBath",
    "SaleDateConverted",
    "Address",
    "City",
    "OwnerSplitAddress",
    "OwnerSplitCity",
    "OwnerSplitState",
]


def prepare(sales: DataFrame) -> DataFrame:
    """Steps 1-9: row-level rules, the address fill and deduplication.

    The splits and the recode (steps 3-5) read only columns of the row they
    rewrite and never touch the deduplication key, so applying them after
    step 6 gives the same table; it runs them after the shuffle, in parallel
    and on the surviving rows only."""
    df = cl.standardize_date(sales, "SaleDate", "SaleDateConverted", truncate_source=True)
    df = cl.fill_from_peers(df, "ParcelID", "PropertyAddress")
    df = cl.deduplicate(df, DEDUP_KEYS, "UniqueID")
    df = cl.split_first(df, "PropertyAddress", ("Address", "City"))
    df = cl.split_right(df, "OwnerAddress", OWNER_PARTS)
    df = cl.recode_values(df, "SoldAsVacant")
    df = drop_columns(df, *DROPPED)
    df = cl.squeeze_spaces(df, ["Address"])
    return cl.title_case(df, ["OwnerName", "LandUse"])


def impute(prepared: DataFrame, ws: Workspace) -> DataFrame:
    """Steps 10-12: group imputations over the surviving rows."""
    df = cl.impute_group_median(prepared, "ParcelID", "Acreage", "UniqueID", ws)
    df = cl.sentence_case(df, ["OwnerName"])
    return cl.impute_group_mean(df, "LandUse", ROOMS, means_of=prepared)


@dataclass
class CleanResult:
    cleaned: DataFrame
    outliers: DataFrame
    cleaned_path: str
    outliers_path: str


def clean_sales(sales: DataFrame, ws: Workspace, output_path: str | None = None, outliers_path: str | None = None) -> CleanResult:
    """Run the whole pipeline on a raw sales DataFrame; write the cleaned table
    and the outlier report (replacing earlier output at those paths) and
    return both as read back."""
    spark = sales.sparkSession
    output_path = output_path or ws.path("clean_sales")
    outliers_path = outliers_path or ws.path("price_outliers")
    for p in (output_path, outliers_path):
        if overlaps(sales, p):
            raise ValueError(f"output {p} overlaps the input")

    # Intermediate tables live in their own workspace and are deleted once
    # both outputs are committed.
    scratch = Workspace(spark, ws.root)
    prepared = scratch.materialize(prepare(sales), "clean_prepared")
    imputed = scratch.materialize(impute(prepared, scratch).select(*CLEAN_COLUMNS), "clean_imputed")

    q1, q3 = collect_quartiles(tile_quartiles(imputed, "SalePrice", "UniqueID", scratch))
    iqr_outliers(imputed, "SalePrice", q1, q3).write.mode("overwrite").parquet(outliers_path)

    final = cl.format_identifier(imputed, "ParcelID").select(*CLEAN_COLUMNS)
    final.write.mode("overwrite").parquet(output_path)
    scratch.discard()
    return CleanResult(
        cleaned=spark.read.parquet(output_path),
        outliers=spark.read.parquet(outliers_path),
        cleaned_path=output_path,
        outliers_path=outliers_path,
    )


def change_summary(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """How much each cleaning rule changed: one row per measure with its count.

    Raw and cleaned rows are matched on UniqueID (unique on both sides, so the
    join cannot skew) and every measure is one conditional count in a single
    aggregation."""
    r = raw.alias("r")
    c = cleaned.alias("c")
    joined = r.join(c, F.col("r.UniqueID") == F.col("c.UniqueID"), "left")
    kept = F.col("c.UniqueID").isNotNull()

    def count_if(cond):
        return F.count(F.when(cond, 1))

    measures = {
        "rows_in": F.count(F.lit(1)),
        "rows_out": count_if(kept),
        "duplicates_removed": count_if(~kept),
        "addresses_filled": count_if(kept & F.col("r.PropertyAddress").isNull() & F.col("c.City").isNotNull()),
        "sale_dates_with_time_dropped": count_if(kept & (F.col("r.SaleDate") != F.col("r.SaleDate").cast("date").cast("timestamp_ntz"))),
        "sold_as_vacant_recoded": count_if(kept & ~F.col("r.SoldAsVacant").eqNullSafe(F.col("c.SoldAsVacant"))),
        "acreage_imputed": count_if(kept & F.col("r.Acreage").isNull() & F.col("c.Acreage").isNotNull()),
        "bedrooms_imputed": count_if(kept & F.col("r.Bedrooms").isNull() & F.col("c.Bedrooms").isNotNull()),
        "full_baths_imputed": count_if(kept & F.col("r.FullBath").isNull() & F.col("c.FullBath").isNotNull()),
        "half_baths_imputed": count_if(kept & F.col("r.HalfBath").isNull() & F.col("c.HalfBath").isNotNull()),
        "owner_names_rewritten": count_if(kept & ~F.col("r.OwnerName").eqNullSafe(F.col("c.OwnerName"))),
        "land_uses_rewritten": count_if(kept & ~F.col("r.LandUse").eqNullSafe(F.col("c.LandUse"))),
        "parcel_ids_reformatted": count_if(kept & ~F.col("r.ParcelID").eqNullSafe(F.col("c.ParcelID"))),
    }
    wide = joined.agg(*[e.cast("bigint").alias(n) for n, e in measures.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in measures)
    return wide.selectExpr(f"stack({len(measures)}, {stack}) AS (measure, row_count)")


__all__ = ["CLEAN_COLUMNS", "CleanResult", "change_summary", "clean_sales", "impute", "prepare"]
