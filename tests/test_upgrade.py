"""Upgrading a stored table: all at once, once only, and again after a stop."""

import os

import pytest

from civicframe.plans import sales, upgrade
from civicframe.sinks.versions import VersionedTable
from civicframe.sources import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture()
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "property_sales")


def test_texts_that_are_no_code_are_counted(spark, scratch, raw):
    texts = [" yes ", "N", "maybe", "maybe", "", None]
    rows = [r.asDict() | {"SoldAsVacant": text} for r, text in zip(raw.limit(6).collect(), texts, strict=True)]
    table = VersionedTable(spark, f"{scratch}/sales")
    table.replace(spark.createDataFrame(rows, raw.schema))
    upgrade.upgrade_sales(table, f"{scratch}/report")
    assert sorted(VersionedTable(spark, f"{scratch}/report").read().collect()) == [("", 1), ("maybe", 2)]


def test_an_upgraded_table_stays_as_it_is(spark, scratch):
    first = rows_of(sales.migrate_sales_table(spark, data_dir("sf0.001"), scratch).toArrow())
    versions = sorted(os.listdir(scratch))
    assert rows_of(sales.migrate_sales_table(spark, data_dir("sf0.001"), scratch).toArrow()) == first
    assert sorted(os.listdir(scratch)) == versions


def test_a_table_of_another_layout_is_refused(spark, scratch, raw):
    table = VersionedTable(spark, scratch)
    table.replace(raw.drop("Acreage"))
    with pytest.raises(ValueError, match="declared schema"):
        upgrade.upgrade_sales(table, f"{scratch}/report")
