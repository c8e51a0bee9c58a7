"""Upgrade of a stored sales table from the raw layout to one for market statistics.

Each change sees the one before:

1. the sale date loses its time of day and becomes a date
2. missing property addresses are filled from other sales of the parcel
3. the city of the property becomes a column of its own
4. the sold-as-vacant code becomes a boolean; texts that are no such code are reported
5. business duplicates are deleted
6. sales at nominal prices are deleted; those without a price stay
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.functions.text import split_at_first
from civicframe.operators import cleaning as cl
from civicframe.operators import table_changes as tc
from civicframe.plans.cleaning import DEDUP_KEYS
from civicframe.sinks.versions import VersionedTable
from civicframe.sources.tables import PROPERTY_SALES_SCHEMA, check_schema

#: Sales up to this price are nominal (gifts, transfers within a family).
NOMINAL_PRICE = 1000
VACANT_CODES = {"y": True, "yes": True, "n": False, "no": False}


def vacant_flag(column: str):
    """A sold-as-vacant code as a boolean; case and outer spaces don't matter."""
    code = F.lower(F.trim(column))
    yes, no = ([c for c, flag in VACANT_CODES.items() if flag is value] for value in (True, False))
    return F.when(code.isin(yes), True).when(code.isin(no), False)


def upgraded(sales: DataFrame) -> DataFrame:
    """The raw sales table after all six changes."""
    df = tc.alter_column_type(sales, "SaleDate", "date")
    df = cl.fill_from_peers(df, "ParcelID", "PropertyAddress")
    df = tc.add_column(df, "City", "string")
    street, city = split_at_first("PropertyAddress")
    df = tc.update_set(df, {"City": F.trim(city)}, where=street.isNotNull())
    df = tc.alter_column_type(df, "SoldAsVacant", "boolean", using=vacant_flag("SoldAsVacant"))
    df = cl.deduplicate(df, DEDUP_KEYS, "UniqueID")
    return tc.delete_where(df, F.col("SalePrice") <= NOMINAL_PRICE)


def upgrade_sales(table: VersionedTable, report: str) -> DataFrame:
    """Upgrade the stored ``table`` and return it.

    All changes become visible at once, as one new version; a run that was cut short
    is simply repeated.  An upgraded table stays as it is.  The folder ``report`` gets
    each sold-as-vacant text that is no code, with its number of rows, before readers
    see the new version."""
    stored = table.read()
    if dict(stored.dtypes).get("SoldAsVacant") == "boolean":  # all changes come together, so one shows them
        return stored
    check_schema(stored.schema, PROPERTY_SALES_SCHEMA, table.folder)
    VersionedTable(table.spark, report).replace(tc.unconverted_values(stored, "SoldAsVacant", "boolean", using=vacant_flag("SoldAsVacant")))
    return table.replace(upgraded(stored))
