"""The approximate jobs checked on the real tables against brute force: the
chosen quartiles lie within the stated rank error of the exact tile ends, the
outlier rows are exactly those outside that pair's fences, and each filled
acreage satisfies the rank rule within its parcel."""

import math

import pytest

from civicframe.plans import sales
from tests.conftest import data_dir
from tests.helpers import duck


@pytest.fixture(params=["sf0.001", "odd"])
def dataset(request):
    return data_dir(request.param)


def _sorted_prices(d):
    rows = duck("SELECT SalePrice FROM property_sales", d).to_pylist()
    vals = [r["SalePrice"] for r in rows]
    return sorted(vals, key=lambda v: (v is not None, v if v is not None else 0))


def _allowed(ordered, tile):
    n = len(ordered)
    q, m = divmod(n, 4)
    pos = tile * q + min(tile, m)
    err = math.ceil(0.01 * n)
    lo, hi = max(1, pos - err), min(n, pos + err)
    return set(ordered[lo - 1 : hi])


def test_approx_quartiles_within_rank_error(spark, dataset):
    row = sales.approx_sale_price_quartiles(spark, dataset).collect()
    assert len(row) == 1
    ordered = _sorted_prices(dataset)
    assert row[0]["Q1"] in _allowed(ordered, 1)
    assert row[0]["Q3"] in _allowed(ordered, 3)


def test_approx_outliers_exact_for_their_pair(spark, dataset):
    out = sales.approx_price_outliers(spark, dataset)
    rows = out.collect()
    ordered = _sorted_prices(dataset)
    if not rows:
        return
    q1, q3 = rows[0]["Q1"], rows[0]["Q3"]
    assert q1 in _allowed(ordered, 1) and q3 in _allowed(ordered, 3)
    assert {r["Q1"] for r in rows} == {q1} and {r["IQR"] for r in rows} == {1.5 * (q3 - q1)}
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    expected = duck(
        f"SELECT UniqueID FROM property_sales WHERE SalePrice < {low} OR SalePrice > {high}", dataset
    ).to_pylist()
    assert sorted(r["UniqueID"] for r in rows) == sorted(r["UniqueID"] for r in expected)


def test_approx_median_fill_meets_rank_rule(spark, dataset):
    got = {r["UniqueID"]: r["Acreage"] for r in sales.approx_impute_acreage_median(spark, dataset).collect()}
    raw = duck("SELECT UniqueID, ParcelID, Acreage FROM property_sales", dataset).to_pylist()
    assert len(got) == len(raw)
    by_parcel = {}
    for r in raw:
        if r["ParcelID"] is not None and r["Acreage"] is not None:
            by_parcel.setdefault(r["ParcelID"], []).append(r["Acreage"])
    for r in raw:
        v = got[r["UniqueID"]]
        if r["Acreage"] is not None:
            assert v == r["Acreage"]
            continue
        vals = by_parcel.get(r["ParcelID"]) if r["ParcelID"] is not None else None
        if not vals:
            assert v is None
            continue
        n = len(vals)
        need = math.floor((0.5 - 0.01) * n)
        assert min(vals) <= v <= max(vals)
        assert sum(x <= v for x in vals) >= need and sum(x >= v for x in vals) >= need
