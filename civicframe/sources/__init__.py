"""Declared schemas of the raw tables and strict readers."""

from civicframe.sources.tables import (
    COVID_DEATHS_SCHEMA,
    COVID_VACCINATIONS_SCHEMA,
    PROPERTY_SALES_SCHEMA,
    SALE_UPDATES_SCHEMA,
    SCHEMAS,
    read_table,
    table_path,
)

__all__ = [
    "COVID_DEATHS_SCHEMA",
    "COVID_VACCINATIONS_SCHEMA",
    "PROPERTY_SALES_SCHEMA",
    "SALE_UPDATES_SCHEMA",
    "SCHEMAS",
    "read_table",
    "table_path",
]
