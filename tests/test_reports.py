"""Reports whose results plain SQL does not state: against small models in
Python, on the delivered tables and on rows made up here."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicframe.plans import panel_reports, sales_reports
from civicframe.session import Workspace
from civicframe.sources import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def cleaned(spark):
    return sales_reports.clean_sales(read_table(spark, data_dir("sf0.01"), "property_sales"), Workspace(spark)).cleaned


def test_estimates_beat_the_median_price(cleaned):
    rows = sales_reports.estimate_prices(cleaned).toPandas()
    assert len(rows) == cleaned.count() and (rows["estimated_price"] > 0).all() and np.isfinite(rows["estimated_price"]).all()
    rows = rows[rows["SalePrice"] > 1000]
    errors = np.abs(np.log(rows["estimated_price"] / rows["SalePrice"])).mean()
    assert errors <= 0.9 * np.abs(np.log(rows["SalePrice"].median() / rows["SalePrice"])).mean()


@pytest.mark.parametrize("price", [None, 1, 90_000_000])
def test_own_price_does_not_enter_the_estimate(cleaned, price):
    some = [r[0] for r in cleaned.select("UniqueID").orderBy("UniqueID").limit(2).collect()]
    for one in some:
        changed = cleaned.withColumn("SalePrice", F.when(F.col("UniqueID") == one, F.lit(price)).otherwise(F.col("SalePrice")))
        before, after = (sales_reports.estimate_prices(t).where(F.col("UniqueID") == one).first() for t in (cleaned, changed))
        assert before["estimated_price"] == after["estimated_price"]


def test_estimates_without_any_price(spark):
    rows = spark.createDataFrame([(1, None, None, None), (2, 500, "HOUSE", float("nan"))], "UniqueID long, SalePrice long, LandUse string, Acreage double")
    assert [r["estimated_price"] for r in sales_reports.estimate_prices(rows).collect()] == [1.0, 1.0]


def _index(pairs, quarters):
    """Least squares over one equation for each pair, the first level fixed."""
    at = {q: i for i, q in enumerate(quarters)}
    a = np.zeros((len(pairs) + 1, len(quarters)))
    y = np.zeros(len(pairs) + 1)
    for i, (q0, p0, q1, p1) in enumerate(pairs):
        a[i, at[q0]], a[i, at[q1]], y[i] = -1, 1, math.log(p1 / p0)
    a[-1, at[min(q0 for q0, *_ in pairs)]] = 1
    return 100 * np.exp(np.linalg.lstsq(a, y, rcond=None)[0])


def test_price_index_equals_plain_least_squares(spark, cleaned):
    priced = cleaned.where("Address IS NOT NULL AND SalePrice > 1000")
    got = sorted(sales_reports.price_index(priced, Workspace(spark)).collect())
    rows = sorted((r["ParcelID"], r["Address"], r["SaleDateConverted"], r["UniqueID"], r["SalePrice"]) for r in priced.toLocalIterator())
    quarter = {r[2]: dt.date(r[2].year, (r[2].month - 1) // 3 * 3 + 1, 1) for r in rows}
    pairs = [(quarter[a[2]], a[4], quarter[b[2]], b[4]) for a, b in zip(rows, rows[1:]) if a[:2] == b[:2] and quarter[a[2]] != quarter[b[2]]]
    quarters = sorted(set(quarter.values()))
    assert [r["quarter"] for r in got] == quarters
    assert [r["pairs"] for r in got] == [sum(q in (a, b) for a, _, b, _ in pairs) for q in quarters]
    np.testing.assert_allclose([r["price_index"] for r in got], _index(pairs, quarters), rtol=1e-8)


def test_price_index_of_unlinked_quarters_is_null(spark):
    days = [dt.date(2020, m, 1) for m in (1, 4, 7, 10)]
    rows = [(1, "A", "x", days[0], 2000), (2, "A", "x", days[1], 3000), (3, "B", "x", days[2], 2000), (4, "B", "x", days[3], 2500), (5, "C", "x", dt.date(2021, 1, 1), 9000)]
    sales = spark.createDataFrame(rows, "UniqueID long, ParcelID string, Address string, SaleDateConverted date, SalePrice long")
    got = sorted(sales_reports.price_index(sales, Workspace(spark)).collect())
    assert [r["pairs"] for r in got] == [1, 1, 1, 1, 0]
    assert got[0]["price_index"] == 100 and got[1]["price_index"] == pytest.approx(150)
    assert [r["price_index"] for r in got[2:]] == [None] * 3


def _owner_groups(rows):
    def plain(s):
        return None if s is None else " ".join(w for w in s.upper().split(" ") if w)

    rows = [(plain(o), plain(a), p) for o, a, p in rows if plain(o)]
    group = {o: o for o, _, _ in rows}

    def top(o):
        while group[o] != o:
            o = group[o]
        return o

    at = {}
    for o, a, _ in rows:
        if a is not None and a.count(",") >= 2:
            one, two = sorted((top(o), top(at.setdefault(a, o))))
            group[two] = one
    parcels = {}
    for o, _, p in rows:
        parcels.setdefault(top(o), set()).add(p)
    names = [top(o) for o in group]
    return sorted((o, top(o), names.count(top(o)), len(parcels[top(o)])) for o in group)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_linked_owners_equal_plain_union(spark, dataset):
    rows = read_table(spark, data_dir(dataset), "property_sales").select("OwnerName", "OwnerAddress", "ParcelID").collect()
    assert sorted(map(tuple, sales_reports.linked_owners(spark, data_dir(dataset)).collect())) == _owner_groups(rows)


def test_owners_are_linked_by_chains(spark):
    # names and addresses made up for the test
    rows = [("a", "1 Elm, Kes, KV", "p1"), ("B ", "1  ELM, KES, KV", "p2"), ("b", "2 Oak, Kes, KV", "p2"), ("C", "2 oak, kes, kv", "p3"), ("D", "KES, KV", "p4"), ("E", "Kes, KV", "p4"), ("F", None, "p5"), (" ", "1 Elm, Kes, KV", "p9")]
    sales = spark.createDataFrame(rows, "OwnerName string, OwnerAddress string, ParcelID string")
    got = sorted(map(tuple, sales_reports.owner_groups(sales, Workspace(spark)).collect()))
    assert got == [("A", "A", 3, 3), ("B", "A", 3, 3), ("C", "A", 3, 3), ("D", "D", 1, 1), ("E", "E", 1, 1), ("F", "F", 1, 1)]


def test_passes_over_linked_owners_move_no_text(spark, monkeypatch):
    links, find = [], sales_reports.connected_components
    monkeypatch.setattr(sales_reports, "connected_components", lambda table, ws: links.append(table) or find(table, ws))
    # names and addresses made up for the test
    sales = spark.createDataFrame([("A", "1 Elm, Kes, KV", "p1"), ("B", "1 Elm, Kes, KV", None)], "OwnerName string, OwnerAddress string, ParcelID string")
    assert sorted(map(tuple, sales_reports.owner_groups(sales, Workspace(spark)).collect())) == [("A", "A", 2, 1), ("B", "A", 2, 1)]
    assert {kind for table in links for _, kind in table.dtypes} == {"bigint"}


def test_history_in_several_runs_equals_one(spark, scratch):
    sales, feed = (read_table(spark, data_dir("odd"), t) for t in ("property_sales", "sale_updates"))
    once = sales_reports.update_sale_history(sales, feed, f"{scratch}/once")
    late_first = [feed.where("batch_id % 3 = 2"), feed.where("batch_id % 3 < 2"), feed]
    for part in late_first:
        several = sales_reports.update_sale_history(sales, part, f"{scratch}/several")
    assert sorted(map(str, once.collect())) == sorted(map(str, several.collect()))


def test_history_ignores_a_state_cut_short(spark, scratch):
    sales, feed = (read_table(spark, data_dir("sf0.001"), t) for t in ("property_sales", "sale_updates"))
    want = sales_reports.update_sale_history(sales, feed, scratch).count()
    os.makedirs(f"{scratch}/state=2/_temporary")
    assert sales_reports.update_sale_history(sales, feed, scratch).count() == want


def test_other_sessions_read_the_daily_panel(spark):
    for _ in range(2):
        table = panel_reports.clean_daily_panels(spark, data_dir("sf0.001"), "daily_panels_test")
    assert spark.newSession().table("daily_panels_test").count() == table.count()


def test_delay_of_a_short_series(spark):
    day = dt.date(2021, 3, 1)
    rows = [("X", day + dt.timedelta(i), c, d) for i, (c, d) in enumerate([(100, 0), (200, 1), (300, 2)])]
    df = spark.createDataFrame(rows, "location string, date date, new_cases long, new_deaths long")
    got = panel_reports.delays(df, "location", "date", "new_cases", "new_deaths", 28)
    assert sorted((r["cause"], r["effect"]) for r in got.where("delay_days = 1").collect()) == [(100, 1), (200, 2)]
