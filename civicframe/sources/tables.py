"""The four raw tables: property sales, their change feed, and the two daily
panels.  Each is read with its declared schema; a file whose columns or types
differ is rejected instead of being silently coerced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SALE_FIELDS = [
    T.StructField("UniqueID", T.LongType()),
    T.StructField("ParcelID", T.StringType()),
    T.StructField("LandUse", T.StringType()),
    T.StructField("PropertyAddress", T.StringType()),
    T.StructField("SaleDate", T.TimestampNTZType()),
    T.StructField("SalePrice", T.LongType()),
    T.StructField("LegalReference", T.StringType()),
    T.StructField("SoldAsVacant", T.StringType()),
    T.StructField("OwnerName", T.StringType()),
    T.StructField("OwnerAddress", T.StringType()),
    T.StructField("Acreage", T.DoubleType()),
    T.StructField("TaxDistrict", T.StringType()),
    T.StructField("Bedrooms", T.IntegerType()),
    T.StructField("FullBath", T.IntegerType()),
    T.StructField("HalfBath", T.IntegerType()),
]

PROPERTY_SALES_SCHEMA = T.StructType(_SALE_FIELDS)

SALE_UPDATES_SCHEMA = T.StructType(
    _SALE_FIELDS
    + [
        T.StructField("change_kind", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

COVID_DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("population", T.LongType()),
        T.StructField("total_cases", T.LongType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("total_deaths", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
    ]
)

COVID_VACCINATIONS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_vaccinations", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "property_sales": PROPERTY_SALES_SCHEMA,
    "sale_updates": SALE_UPDATES_SCHEMA,
    "covid_deaths": COVID_DEATHS_SCHEMA,
    "covid_vaccinations": COVID_VACCINATIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise if ``found`` differs from ``declared`` in column names, order or types."""
    if _shape(found) != _shape(declared):
        raise ValueError(
            f"{what}: columns or types differ from the declared schema\n"
            f"  declared: {_shape(declared)}\n  found:    {_shape(found)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str, *, strict: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    With ``strict`` the file footer is compared with the declared schema first
    (a metadata read, no data scan) and a mismatch raises ``ValueError``.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
