"""Loading the raw daily panels into typed tables.

Exact repeated deliveries are dropped (rows differing in any column, even by
case or spaces, stay apart).  Outputs replace earlier runs at the same path,
so a rerun never doubles rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions.numbers import parse_integer_text
from civicframe.sinks.tables import replace_table
from civicframe.sources.tables import COVID_DEATHS_SCHEMA, read_table


def ingest_case_panel(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """covid_deaths, checked against its declared schema, deduplicated and
    written partitioned by date (so date filters prune whole folders)."""
    panel = read_table(spark, data_dir, "covid_deaths", strict=True).distinct()
    back = replace_table(panel, output_path, partition_by=["date"])
    return back.select(*[F.col(f.name).cast(f.dataType) for f in COVID_DEATHS_SCHEMA.fields])


@dataclass
class VaccinationIngest:
    typed: DataFrame
    quarantine: DataFrame


def parse_vaccination_panel(raw: DataFrame) -> DataFrame:
    """The panel with the count text kept as ``new_vaccinations_text`` and read
    as an integer in ``new_vaccinations`` (NULL when it is not an integer)."""
    return raw.select(
        "iso_code",
        "continent",
        "location",
        "date",
        F.col("new_vaccinations").alias("new_vaccinations_text"),
        parse_integer_text("new_vaccinations").alias("new_vaccinations"),
    )


def ingest_vaccination_panel(
    spark: SparkSession, data_dir: str, output_path: str, quarantine_path: str
) -> VaccinationIngest:
    """covid_vaccinations deduplicated, with the count parsed; rows whose
    non-NULL text is not an integer are also written to a quarantine table.
    No row is dropped for bad text."""
    raw = read_table(spark, data_dir, "covid_vaccinations", strict=True).distinct()
    typed = replace_table(parse_vaccination_panel(raw), output_path)
    bad = typed.where(F.col("new_vaccinations_text").isNotNull() & F.col("new_vaccinations").isNull())
    quarantine = replace_table(bad, quarantine_path)
    return VaccinationIngest(typed=typed, quarantine=quarantine)
