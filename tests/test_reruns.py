"""Jobs that keep something between runs: a second run replaces or continues it."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from civicframe.plans import panel_outputs, panels, sales, sales_reports
from tests.conftest import data_dir
from tests.helpers import rows_of

KEPT = [
    panel_outputs.ingest_case_panel,
    panel_outputs.ingest_vaccination_panel,
    panel_outputs.vaccination_coverage_snapshot,
    panel_outputs.stream_global_new_by_date,
    panel_outputs.stream_peak_deaths_by_location,
    panel_outputs.stream_deaths_by_continent,
    panel_outputs.stream_vaccination_coverage,
    sales.clean_property_sales,
    sales.migrate_sales_table,
    sales.stream_upsert_sales,
    sales_reports.sale_history,
]


@pytest.mark.parametrize("job", KEPT, ids=lambda job: job.__name__)
def test_second_run_leaves_one_output(spark, scratch, job):
    folder = data_dir("sf0.001")
    first = rows_of(job(spark, folder, scratch).toArrow())
    tops = {n for n in os.listdir(scratch) if not n.startswith("state=")}
    assert rows_of(job(spark, folder, scratch).toArrow()) == first
    assert {n for n in os.listdir(scratch) if not n.startswith("state=")} == tops


def test_a_day_more_rewrites_only_that_day(spark, scratch):
    folder, home = f"{scratch}/in", f"{scratch}/home"
    source = data_dir("sf0.001")
    for table in ("covid_deaths", "covid_vaccinations"):
        os.makedirs(f"{folder}/{table}.parquet")
        rows = pq.read_table(f"{source}/{table}.parquet").to_pandas()
        last = rows["date"].max()
        for name, part in (("a", rows[rows["date"] < last]), ("b", rows[rows["date"] == last])):
            schema = pq.read_schema(f"{source}/{table}.parquet")
            part.to_parquet(f"{scratch}/{table}-{name}.parquet", schema=schema, index=False)
        shutil.copy(f"{scratch}/{table}-a.parquet", f"{folder}/{table}.parquet/a.parquet")
    panel_outputs.stream_vaccination_coverage(spark, folder, home)
    batches = set(os.listdir(f"{home}/log"))
    for table in ("covid_deaths", "covid_vaccinations"):
        shutil.copy(f"{scratch}/{table}-b.parquet", f"{folder}/{table}.parquet/b.parquet")
    got = panel_outputs.stream_vaccination_coverage(spark, folder, home)
    assert rows_of(got.toArrow()) == rows_of(panels.vaccination_coverage(spark, source).toArrow())
    new = [f"{home}/log/{b}" for b in set(os.listdir(f"{home}/log")) - batches]
    assert new and spark.read.parquet(*new).select("Date").distinct().count() <= 1
