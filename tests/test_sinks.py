"""Snapshots stay fixed, views follow their tables, ingestion reruns replace."""

import shutil

import pyarrow.parquet as pq
import pytest

from civicframe.plans import panel_outputs, panels
from civicframe.sources import ingest
from civicframe.sources.tables import read_table
from tests.conftest import data_dir

D = data_dir("sf0.001")


def _copy_panels(dst):
    for t in ("covid_deaths", "covid_vaccinations", "property_sales"):
        shutil.copy(f"{D}/{t}.parquet", f"{dst}/{t}.parquet")


def _append_copy_of_rows(path_file, folder, n):
    """Turn a one-file table into a folder holding the file plus a copy of its first n rows."""
    table = pq.read_table(path_file)
    import os

    os.remove(path_file)
    os.makedirs(path_file)
    pq.write_table(table, f"{path_file}/part-0.parquet")
    pq.write_table(table.slice(0, n), f"{path_file}/part-1.parquet")


def test_snapshot_is_fixed_and_view_is_live(spark, scratch):
    _copy_panels(scratch)
    snap = panel_outputs.build_coverage_snapshot(panels.vaccination_coverage(spark, scratch), f"{scratch}/snap")
    view = panel_outputs.publish_vaccination_view(spark, scratch, name="coverage_test_view")
    before_snap, before_view = snap.count(), view.count()
    assert before_snap == before_view
    # Repeat some vaccination rows: their pairs multiply in the view only.
    _append_copy_of_rows(f"{scratch}/covid_vaccinations.parquet", scratch, 500)
    assert spark.table("coverage_test_view").count() > before_view
    assert spark.read.parquet(f"{scratch}/snap").count() == before_snap


def test_snapshot_types_and_values(spark):
    snap = panel_outputs.vaccination_coverage_snapshot(spark, D)
    types = dict(snap.dtypes)
    assert types["Population"] == "decimal(18,0)" and types["New_Vaccinations"] == "decimal(18,0)"
    assert types["Rolling_pct_Vaccinated"] == "double"
    rows = snap.count()
    again = panel_outputs.vaccination_coverage_snapshot(spark, D)
    assert again.count() == rows


def test_ingest_rerun_replaces(spark, scratch):
    out = f"{scratch}/deaths"
    first = ingest.ingest_case_panel(spark, D, out).count()
    second = ingest.ingest_case_panel(spark, D, out).count()
    assert first == second == read_table(spark, D, "covid_deaths").distinct().count()


def test_ingest_vaccinations_quarantines_bad_text(spark, scratch):
    res = ingest.ingest_vaccination_panel(spark, D, f"{scratch}/v", f"{scratch}/q")
    bad = res.quarantine.collect()
    assert bad and all(r.new_vaccinations is None and r.new_vaccinations_text is not None for r in bad)
    assert res.typed.count() == read_table(spark, D, "covid_vaccinations").distinct().count()


def test_schema_mismatch_is_rejected(spark, scratch):
    spark.createDataFrame([(1, "x")], "iso_code long, location string").write.parquet(f"{scratch}/covid_deaths.parquet")
    with pytest.raises(ValueError):
        read_table(spark, scratch, "covid_deaths")


def test_replace_refuses_own_input(spark, scratch):
    from civicframe.sinks.tables import replace_table

    spark.range(5).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(f"{scratch}/t"), f"{scratch}/t")


def test_report_lists_every_output(spark):
    index = {r.result_set: r.row_count for r in panel_outputs.covid_exploration_report(spark, D).collect()}
    assert set(panel_outputs.REPORT_RESULT_SETS) <= set(index)
    assert index["vaccination_coverage"] == index["vaccination_coverage_snapshot"] == index["running_vaccinations"]
