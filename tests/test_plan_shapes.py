"""Physical plans stay on the JVM, never form a cartesian product, never run
an unpartitioned window over a table, and push price fences into the scan."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicframe.operators import panel
from civicframe.operators.cleaning import format_identifier
from civicframe.plans import panel_outputs, panels, sales
from tests.conftest import data_dir

D = data_dir("sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        panels.vaccination_coverage,
        panels.global_new_by_date,
        sales.deduplicate_sales,
        sales.sale_price_tiles,
        sales.find_duplicate_sales,
        sales.impute_acreage_median,
        sales.fill_property_address,
        sales.upsert_property_sales,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_no_cartesian_no_single_partition(spark, fn):
    text = plan_text(fn(spark, D))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"):
        assert bad not in text, bad


def test_outlier_fences_reach_the_scan(spark):
    df = sales.sale_price_outliers(spark, D)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(LessThanOrEqual(SalePrice" in text


def test_flagship_reads_only_needed_columns(spark):
    text = plan_text(panels.vaccination_coverage(spark, D))
    assert "total_cases" not in text and "iso_code" not in text


def test_the_view_joins_the_panels_once(spark):
    text = plan_text(panel_outputs.vaccination_view(spark, D))
    assert text.count("FileScan parquet") == 2
    assert text.count("Join") == 1


def test_listing_duplicates_needs_no_join_by_record_number(spark):
    text = plan_text(sales.find_duplicate_sales(spark, D))
    assert not any("Join" in line and "UniqueID" in line for line in text.splitlines())


def test_parcel_ids_are_rewritten_with_few_patterns(spark):
    ids = spark.range(1).select(F.col("id").cast("string").alias("ParcelID"))
    text = format_identifier(ids, "ParcelID")._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("regexp_") <= 16


@pytest.fixture()
def small_panels(spark, scratch):
    """Two invented panels: 40 countries of 50 days, some days twice."""
    days = spark.range(2100).select(
        F.concat(F.lit("Land "), F.col("id") % 40).alias("location"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.floor(F.col("id") / 40) % 50).cast("int")).alias("date"),
    )
    cases = days.select(F.lit("AAA").alias("iso_code"), F.lit("East").alias("continent"), "location", "date", F.lit(1000).cast("bigint").alias("population"))
    cases = cases.select("*", *[F.lit(1).cast("bigint").alias(c) for c in ("total_cases", "new_cases", "total_deaths", "new_deaths")])
    doses = days.select(F.lit("AAA").alias("iso_code"), F.lit("East").alias("continent"), "location", "date", F.lit("3").alias("new_vaccinations"))
    cases.coalesce(1).write.parquet(f"{scratch}/covid_deaths.parquet")
    doses.coalesce(1).write.parquet(f"{scratch}/covid_vaccinations.parquet")
    return scratch


LARGE_PANEL_JOBS = [panels.running_vaccinations, panel_outputs.vaccination_view, panels.align_panels]


@pytest.mark.parametrize("job", LARGE_PANEL_JOBS, ids=lambda f: f.__name__)
def test_no_task_sorts_a_whole_large_panel(spark, small_panels, monkeypatch, job):
    plain = job(spark, small_panels)
    want = sorted(map(str, plain.collect()))
    monkeypatch.setattr(panel, "SORTED_BYTES", 500)
    dealt = job(spark, small_panels)
    rows = dealt.withColumn("part", F.spark_partition_id()).collect()
    assert max(Counter(r["part"] for r in rows).values()) < len(rows) / 2
    got = dealt.collect()
    assert sorted(map(str, got)) == want
    if job is panels.running_vaccinations:
        keys = [(r["location"], r["date"]) for r in got]
        assert keys == sorted(keys)
