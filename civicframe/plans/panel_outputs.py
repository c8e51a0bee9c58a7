"""Panel jobs that persist or publish results: typed ingestion, the coverage
snapshot, the live coverage view and the whole exploration report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicframe.functions.numbers import INTEGER_TEXT_PATTERN, parse_decimal_text, percent
from civicframe.plans import panels
from civicframe.session import Workspace
from civicframe.sinks.tables import create_table, insert_into, read_snapshot
from civicframe.sinks.views import parquet_relation, publish_view
from civicframe.sources import ingest
from civicframe.sources.tables import COVID_DEATHS_SCHEMA, COVID_VACCINATIONS_SCHEMA, table_path
from civicframe.streaming import panels as sp

# Declared layout of the coverage snapshot table.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("Continent", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Population", T.DecimalType(18, 0)),
        T.StructField("New_Vaccinations", T.DecimalType(18, 0)),
        T.StructField("RollingPeopleVaccinated", T.DecimalType(18, 0)),
    ]
)

INGEST_CASE_PANEL_SQL = "SELECT DISTINCT * FROM covid_deaths"

INGEST_VACCINATION_PANEL_SQL = """
SELECT DISTINCT iso_code, continent, location, date, new_vaccinations AS new_vaccinations_text,
  CASE WHEN regexp_full_match(trim(new_vaccinations, ' '), '-?[0-9]+')
       THEN TRY_CAST(trim(new_vaccinations, ' ') AS BIGINT) END
  AS new_vaccinations
FROM covid_vaccinations
"""


# Jobs that store something take ``home``, a folder of their own.  Runs given the
# same one replace the stored table, or go on where the stream stopped.  Without
# it each run gets a new folder, so that results of earlier ones stay readable.


def ingest_case_panel(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The case panel as a typed, deduplicated table partitioned by date."""
    home = home or Workspace(spark).path("ingest-covid_deaths")
    return ingest.ingest_case_panel(spark, data_dir, f"{home}/table")


def ingest_vaccination_panel(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The vaccination panel with its count parsed; bad text also quarantined."""
    home = home or Workspace(spark).path("ingest-covid_vaccinations")
    return ingest.ingest_vaccination_panel(spark, data_dir, f"{home}/table", f"{home}/quarantine").typed


VACCINATION_COVERAGE_SNAPSHOT_SQL = f"""
SELECT Continent, Location, Date, CAST(Population AS DECIMAL(18,0)) AS Population,
  CASE WHEN regexp_full_match(trim(New_Vaccinations, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN TRY_CAST(trim(New_Vaccinations, ' ') AS DECIMAL(18,0)) END AS New_Vaccinations,
  CAST(RollingPeopleVaccinated AS DECIMAL(18,0)) AS RollingPeopleVaccinated,
  CAST(RollingPeopleVaccinated AS DOUBLE) / NULLIF(CAST(Population AS DOUBLE), 0) * 100 AS Rolling_pct_Vaccinated
FROM ({panels.VACCINATION_COVERAGE_SQL})
"""


def build_coverage_snapshot(coverage: DataFrame, path: str) -> DataFrame:
    """Store coverage rows in a typed snapshot at ``path`` (dropping an older
    one) and compute the percentage on the rows read back."""
    spark = coverage.sparkSession
    create_table(spark, path, SNAPSHOT_SCHEMA)
    insert_into(
        coverage.select(*panels.panel.COVERAGE_COLUMNS),
        path,
        SNAPSHOT_SCHEMA,
        converters={"New_Vaccinations": parse_decimal_text("New_Vaccinations")},
    )
    stored = read_snapshot(spark, path, SNAPSHOT_SCHEMA)
    return stored.withColumn(panels.panel.COVERAGE_PCT, percent("RollingPeopleVaccinated", "Population"))


def vaccination_coverage_snapshot(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Vaccination coverage persisted as a typed snapshot and read back."""
    home = home or Workspace(spark).path("snapshot-vaccination_coverage")
    return build_coverage_snapshot(panels.vaccination_coverage(spark, data_dir), f"{home}/table")


def running_vaccinations_sql(deaths: str, vaccinations: str, tasks: int | None = None) -> str:
    """Spark SQL text of the running vaccinations over two relations: the panels
    are joined once, and a window sums over the days of each location.  Large panels
    are dealt over ``tasks`` for both."""

    def dealt(*keys: str) -> str:
        return f"/*+ REPARTITION({', '.join([str(tasks), *keys])}) */ " if tasks else ""

    stripped = "trim(new_vaccinations)"
    parsed = f"CASE WHEN {stripped} RLIKE '{_sql_escape(INTEGER_TEXT_PATTERN)}' THEN try_cast({stripped} AS BIGINT) END"
    return f"""
WITH d AS (SELECT {dealt("location", "date")}continent, location, date, population FROM {deaths} WHERE continent IS NOT NULL),
v AS (SELECT {dealt("location", "date")}location, date, new_vaccinations FROM {vaccinations}),
pairs AS (SELECT {dealt("location")}* FROM d JOIN v USING (location, date))
SELECT continent, location, date, population, new_vaccinations,
  CAST(sum({parsed}) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_sum_new_vac
FROM pairs
"""


def _sql_escape(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


VIEW_NAME = "running_vaccinations"


def publish_vaccination_view(spark: SparkSession, data_dir: str, name: str = VIEW_NAME) -> DataFrame:
    """Publish the running vaccinations as view ``name`` over the panel files.  Its
    number of tasks follows their size now; publish again once they have grown much."""
    paths = [table_path(data_dir, t) for t in ("covid_deaths", "covid_vaccinations")]
    tasks = panels.panel.sorting_tasks(*[spark.read.parquet(p) for p in paths])
    sql = running_vaccinations_sql(*[parquet_relation(p) for p in paths], tasks)
    return publish_view(spark, name, sql)


def vaccination_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A read of the published running-vaccinations view."""
    return publish_vaccination_view(spark, data_dir)


VACCINATION_VIEW_SQL = panels.VACCINATION_VIEW_SQL

# The exploration script's result sets, in script order.
REPORT_RESULT_SETS = [
    "detail_rows",
    "vaccination_series",
    "case_death_series",
    "fatality_rate",
    "fatality_rate_matching_state",
    "infection_rate_india",
    "peak_infection_rate",
    "peak_deaths_by_location",
    "peak_deaths_aggregate_rows",
    "deaths_by_continent",
    "global_cumulative_by_date",
    "global_new_by_date",
    "align_panels",
    "running_vaccinations",
]


def covid_exploration_report(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Run the whole exploration: every result set written under the report
    folder, plus the coverage snapshot and the view of running vaccinations.
    Returns one row per output: its name, kind, row count and location.

    The panels' join and running totals are computed once: coverage and its
    snapshot start from the stored running vaccinations, whose rows are also those
    of the view."""
    root = home or Workspace(spark).path("report")
    index = []

    def store(name: str, rows: DataFrame) -> None:
        path = f"{root}/{name}"
        rows.write.mode("overwrite").parquet(path)
        index.append((name, "result", spark.read.parquet(path).count(), path))

    for name in REPORT_RESULT_SETS:
        store(name, getattr(panels, name)(spark, data_dir))
    running = spark.read.parquet(f"{root}/running_vaccinations")
    coverage = panels.panel.coverage(running)
    store("vaccination_coverage", coverage)
    snap_path = f"{root}/snapshot_vaccination_coverage"
    index.append(("vaccination_coverage_snapshot", "snapshot", build_coverage_snapshot(coverage, snap_path).count(), snap_path))
    publish_vaccination_view(spark, data_dir)
    index.append((VIEW_NAME, "view", running.count(), VIEW_NAME))
    return spark.createDataFrame(index, "result_set string, kind string, row_count bigint, location string").withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )


# --- streams -----------------------------------------------------------------


def _case_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.read_panel_stream(spark, table_path(data_dir, "covid_deaths"), COVID_DEATHS_SCHEMA)


def stream_global_new_by_date(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """global_new_by_date kept current by a stream over the case panel."""
    run = sp.StreamRun.within(home or Workspace(spark).path("stream_global_new_by_date"))
    sp.run_global_new_by_date(_case_stream(spark, data_dir), run)
    return sp.current_global_new_by_date(spark, run)


def stream_peak_deaths_by_location(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """peak_deaths_by_location kept current by a stream over the case panel."""
    run = sp.StreamRun.within(home or Workspace(spark).path("stream_peak_deaths_by_location"))
    sp.run_peak_deaths_by_location(_case_stream(spark, data_dir), run)
    return sp.current_peak_deaths_by_location(spark, run)


def stream_deaths_by_continent(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """deaths_by_continent kept current by a stream over the case panel."""
    run = sp.StreamRun.within(home or Workspace(spark).path("stream_deaths_by_continent"))
    sp.run_deaths_by_continent(_case_stream(spark, data_dir), run)
    return sp.current_deaths_by_continent(spark, run)


def stream_vaccination_coverage(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """vaccination_coverage kept current by streams over both panels."""
    home = home or Workspace(spark).path("stream_vaccination_coverage")
    run = sp.StreamRun.within(home)
    doses = sp.read_panel_stream(spark, table_path(data_dir, "covid_vaccinations"), COVID_VACCINATIONS_SCHEMA)
    sp.run_vaccination_coverage(_case_stream(spark, data_dir), doses, run, f"{home}/landed")
    return sp.current_vaccination_coverage(spark, run)


STREAM_GLOBAL_NEW_BY_DATE_SQL = panels.GLOBAL_NEW_BY_DATE_SQL
STREAM_PEAK_DEATHS_BY_LOCATION_SQL = panels.PEAK_DEATHS_BY_LOCATION_SQL
STREAM_DEATHS_BY_CONTINENT_SQL = panels.DEATHS_BY_CONTINENT_SQL
STREAM_VACCINATION_COVERAGE_SQL = panels.VACCINATION_COVERAGE_SQL
