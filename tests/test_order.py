"""Row order of the jobs whose order is part of their result."""

from civicframe.plans import panels, sales
from tests.conftest import data_dir
from tests.helpers import duck, ordered_rows_of

D = data_dir("sf0.001")


def _keys(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_series_in_location_date_order(spark):
    for fn in (panels.detail_rows, panels.vaccination_series, panels.case_death_series, panels.fatality_rate, panels.running_vaccinations, panels.weekly_average_cases_deaths):
        keys = _keys(fn(spark, D), ["location", "date"])
        assert keys == sorted(keys)


def test_rankings_descending_nulls_last(spark):
    for fn, col in (
        (panels.peak_infection_rate, "Infected_pct"),
        (panels.peak_deaths_by_location, "highest_death_cnt"),
        (panels.deaths_by_continent, "total_deaths"),
        (panels.peak_death_rate_per_population, "death_pct_of_population"),
    ):
        vals = [r[0] for r in fn(spark, D).select(col).collect()]
        present = [v for v in vals if v is not None]
        assert present == sorted(present, reverse=True)
        assert all(v is None for v in vals[len(present):])


def test_counts_rarest_first(spark):
    counts = [r[0] for r in sales.sold_as_vacant_counts(spark, D).select("count").collect()]
    assert counts == sorted(counts)


def test_sales_sorted_by_parcel(spark):
    got = [r[0] for r in sales.sales_sorted_by_parcel(spark, D).select("ParcelID").collect()]
    want = [r[0] for r in ordered_rows_of(duck("SELECT ParcelID FROM property_sales ORDER BY ParcelID NULLS FIRST", D))]
    assert got == want


def test_daily_figures_by_date(spark):
    for fn in (panels.global_new_by_date, panels.global_cumulative_by_date):
        dates = [r[0] for r in fn(spark, D).select("date").collect()]
        assert dates == sorted(dates)
