"""The command-line runner lists and runs jobs."""

from civicframe.__main__ import jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    names = set(jobs())
    assert {"vaccination_coverage", "clean_property_sales", "stream_upsert_sales", "ingest_case_panel"} <= names
    assert "parsed_vaccinations" not in names


def test_runs_a_job(spark, scratch):
    out = f"{scratch}/out"
    assert main(["global_new_by_date", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["date", "new_cases", "new_deaths", "perc_death"]
