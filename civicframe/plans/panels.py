"""Exploration of the two daily panels (cases and deaths; vaccinations).

Each job reads the raw tables from ``data_dir``.  Most have a DuckDB SQL
statement beside them (``*_SQL``) stating the same result over views named
after the tables; the test suite compares the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators import panel
from civicframe.sources import read_table

KEYS = ["location", "date"]


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_deaths")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_vaccinations")


# --- row listings -----------------------------------------------------------

DETAIL_ROWS_SQL = "SELECT * FROM covid_deaths WHERE continent IS NOT NULL ORDER BY location, date"


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country rows of the case panel (region rows removed), by location and date."""
    return panel.in_order(panel.detail_rows(_deaths(spark, data_dir)), *KEYS)


AGGREGATE_REGION_ROWS_SQL = "SELECT * FROM covid_deaths WHERE continent IS NULL"


def aggregate_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-aggregated region rows (continent NULL) that totals exclude."""
    return panel.region_rows(_deaths(spark, data_dir))


VACCINATION_SERIES_SQL = "SELECT * FROM covid_vaccinations ORDER BY location, date"


def vaccination_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccination panel in location and date order."""
    return panel.in_order(_vaccinations(spark, data_dir), *KEYS)


CASE_DEATH_SERIES_SQL = (
    "SELECT location, date, total_cases, new_cases, total_deaths, population FROM covid_deaths ORDER BY location, date"
)


def case_death_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, deaths and population per location and day, in order."""
    df = _deaths(spark, data_dir).select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
    return panel.in_order(df, *KEYS)


# --- rates ------------------------------------------------------------------

FATALITY_RATE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(CAST(total_cases AS DOUBLE), 0) * 100 AS Death_pct
FROM covid_deaths ORDER BY location, date
"""


def _fatality(df: DataFrame) -> DataFrame:
    rated = panel.with_rate(df.select("location", "date", "total_cases", "total_deaths"), "total_deaths", "total_cases", "Death_pct")
    return panel.in_order(rated, *KEYS)


def fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths as a percentage of cases for every location and day."""
    return _fatality(_deaths(spark, data_dir))


FATALITY_RATE_MATCHING_STATE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(CAST(total_cases AS DOUBLE), 0) * 100 AS Death_pct
FROM covid_deaths WHERE lower(location) LIKE '%state%' ORDER BY location, date
"""


def fatality_rate_matching_state(spark: SparkSession, data_dir: str, needle: str = "state") -> DataFrame:
    """The fatality rate for locations whose name contains ``needle``, any case."""
    return _fatality(panel.name_contains(_deaths(spark, data_dir), "location", needle))


INFECTION_RATE_INDIA_SQL = """
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS InfectedPercentage
FROM covid_deaths WHERE lower(location) LIKE '%india%'
"""


def infection_rate_india(spark: SparkSession, data_dir: str, needle: str = "India") -> DataFrame:
    """Cases as a percentage of population per day, for locations named like ``needle``."""
    df = panel.name_contains(_deaths(spark, data_dir), "location", needle)
    return panel.with_rate(
        df.select("location", "date", "population", "total_cases"), "total_cases", "population", "InfectedPercentage"
    )


PEAK_INFECTION_RATE_SQL = """
SELECT location, population, max(total_cases) AS HighestInf_cnt,
       max(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100 AS Infected_pct
FROM covid_deaths GROUP BY location, population ORDER BY Infected_pct DESC NULLS LAST
"""


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by their highest share of population infected."""
    return panel.peak_rate(
        _deaths(spark, data_dir), ["location", "population"], "total_cases", "population", "HighestInf_cnt", "Infected_pct"
    )


PEAK_DEATH_RATE_PER_POPULATION_SQL = """
SELECT location, population, max(total_deaths) AS highest_death_cnt,
       max(CAST(total_deaths AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100 AS death_pct_of_population
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY death_pct_of_population DESC NULLS LAST
"""


def peak_death_rate_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by their highest cumulative deaths per population."""
    return panel.peak_rate(
        panel.detail_rows(_deaths(spark, data_dir)),
        ["location", "population"],
        "total_deaths",
        "population",
        "highest_death_cnt",
        "death_pct_of_population",
    )


# --- peaks and totals -------------------------------------------------------

PEAK_DEATHS_BY_LOCATION_SQL = """
SELECT location, max(total_deaths) AS highest_death_cnt FROM covid_deaths
WHERE continent IS NOT NULL GROUP BY location ORDER BY highest_death_cnt DESC NULLS LAST
"""


def peak_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by their highest cumulative death count."""
    return panel.peak(panel.detail_rows(_deaths(spark, data_dir)), ["location"], "total_deaths", "highest_death_cnt")


PEAK_DEATHS_AGGREGATE_ROWS_SQL = """
SELECT continent, max(total_deaths) AS total_deaths FROM covid_deaths WHERE continent IS NULL GROUP BY continent
"""


def peak_deaths_aggregate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative deaths among region rows, grouped by their (NULL) continent."""
    return panel.peak(panel.region_rows(_deaths(spark, data_dir)), ["continent"], "total_deaths", "total_deaths")


DEATHS_BY_CONTINENT_SQL = """
SELECT continent, CAST(sum(total_deaths) AS BIGINT) AS total_deaths FROM covid_deaths
WHERE continent IS NOT NULL GROUP BY continent ORDER BY total_deaths DESC NULLS LAST
"""


def deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the cumulative death column summed over every day (overcounts by design)."""
    return panel.total(panel.detail_rows(_deaths(spark, data_dir)), ["continent"], "total_deaths", "total_deaths")


DEATHS_BY_CONTINENT_PEAK_SQL = """
SELECT continent, CAST(sum(peak) AS BIGINT) AS total_deaths FROM (
  SELECT continent, location, max(total_deaths) AS peak FROM covid_deaths
  WHERE continent IS NOT NULL GROUP BY continent, location)
GROUP BY continent ORDER BY total_deaths DESC NULLS LAST
"""


def deaths_by_continent_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the sum of each location's highest cumulative deaths."""
    return panel.total(
        panel.detail_rows(_deaths(spark, data_dir)), ["continent"], "total_deaths", "total_deaths", peak_by="location"
    )


PEAK_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, max(total_deaths) AS highest_total_deaths FROM covid_deaths
WHERE continent IS NOT NULL GROUP BY continent ORDER BY highest_total_deaths DESC NULLS LAST
"""


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count of any location-day per continent."""
    return panel.peak(panel.detail_rows(_deaths(spark, data_dir)), ["continent"], "total_deaths", "highest_total_deaths")


# --- global daily figures ---------------------------------------------------

GLOBAL_CUMULATIVE_BY_DATE_SQL = """
SELECT date, CAST(sum(total_cases) AS BIGINT) AS total_cases, CAST(sum(total_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(total_cases) AS DOUBLE) / NULLIF(CAST(sum(total_deaths) AS DOUBLE), 0) AS perc_death
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""


def global_cumulative_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, summed cumulative cases and deaths and cases per death (unscaled)."""
    return panel.pooled_rate(
        panel.detail_rows(_deaths(spark, data_dir)),
        "date", "total_cases", "total_deaths", "total_cases", "total_deaths", "perc_death", scale=1.0,
    )


GLOBAL_DEATH_RATE_BY_DATE_CORRECTED_SQL = """
SELECT date, CAST(sum(total_cases) AS BIGINT) AS total_cases, CAST(sum(total_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(total_deaths) AS DOUBLE) / NULLIF(CAST(sum(total_cases) AS DOUBLE), 0) * 100 AS perc_death
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""


def global_death_rate_by_date_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, summed cumulative cases and deaths and deaths as a percentage of cases."""
    return panel.pooled_rate(
        panel.detail_rows(_deaths(spark, data_dir)),
        "date", "total_cases", "total_deaths", "total_deaths", "total_cases", "perc_death", scale=100.0,
    )


GLOBAL_NEW_BY_DATE_SQL = """
SELECT date, CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(CAST(sum(new_cases) AS DOUBLE), 0) * 100 AS perc_death
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""


def global_new_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, new cases and deaths over all countries and deaths as a percentage of cases."""
    return panel.pooled_rate(
        panel.detail_rows(_deaths(spark, data_dir)),
        "date", "new_cases", "new_deaths", "new_deaths", "new_cases", "perc_death", scale=100.0,
    )


# --- joined panels ----------------------------------------------------------

ALIGN_PANELS_SQL = """
SELECT d.location, d.date, d.iso_code, d.continent, d.population, d.total_cases, d.new_cases,
       d.total_deaths, d.new_deaths, v.iso_code AS vac_iso_code, v.continent AS vac_continent, v.new_vaccinations
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
"""


def align_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both panels joined on location and date; repeated rows multiply."""
    return panel.align(_deaths(spark, data_dir), _vaccinations(spark, data_dir), KEYS)


# Vaccination text read as an integer, in DuckDB.
_DUCKDB_STRIPPED = "trim(v.new_vaccinations, ' ')"
_DUCKDB_PARSED_VACCINATIONS = (
    f"CASE WHEN regexp_full_match({_DUCKDB_STRIPPED}, '-?[0-9]+') THEN TRY_CAST({_DUCKDB_STRIPPED} AS BIGINT) END"
)

_RUNNING_PAIRS_SQL = f"""
WITH pairs AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         {_DUCKDB_PARSED_VACCINATIONS} AS n
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL)
SELECT continent, location, date, population, new_vaccinations,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_sum_new_vac
FROM pairs
"""

RUNNING_VACCINATIONS_SQL = _RUNNING_PAIRS_SQL + " ORDER BY location, date"


def _running(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.running_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def running_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined country location-day: vaccinations reported and their running total, in order."""
    return panel.in_order(_running(spark, data_dir), *KEYS)


VACCINATION_COVERAGE_SQL = f"""
SELECT continent AS Continent, location AS Location, date AS Date, population AS Population,
       new_vaccinations AS New_Vaccinations, rolling_sum_new_vac AS RollingPeopleVaccinated,
       CAST(rolling_sum_new_vac AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS Rolling_pct_Vaccinated
FROM ({_RUNNING_PAIRS_SQL})
"""


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations with the running total as a share of population. Unordered."""
    return panel.coverage(_running(spark, data_dir))


VACCINATION_VIEW_SQL = _RUNNING_PAIRS_SQL


# --- audits -----------------------------------------------------------------

PANEL_DUPLICATE_KEYS_SQL = """
SELECT 'covid_deaths' AS table_name, location, date, count(*) AS row_count
FROM covid_deaths GROUP BY location, date HAVING count(*) > 1
UNION ALL
SELECT 'covid_vaccinations' AS table_name, location, date, count(*) AS row_count
FROM covid_vaccinations GROUP BY location, date HAVING count(*) > 1
"""


def panel_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days found on more than one row of either panel."""
    return panel.duplicate_keys(_deaths(spark, data_dir), KEYS, "covid_deaths").unionByName(
        panel.duplicate_keys(_vaccinations(spark, data_dir), KEYS, "covid_vaccinations")
    )


UNMATCHED_PANEL_ROWS_SQL = """
WITH d AS (SELECT location, date, count(*) AS n FROM covid_deaths GROUP BY location, date),
     v AS (SELECT location, date, count(*) AS n FROM covid_vaccinations GROUP BY location, date)
SELECT 'deaths_only' AS side, d.location, d.date, d.n AS row_count FROM d ANTI JOIN v USING (location, date)
UNION ALL
SELECT 'vaccinations_only' AS side, v.location, v.date, v.n AS row_count FROM v ANTI JOIN d USING (location, date)
"""


def unmatched_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days the panel join drops because only one panel has them."""
    return panel.one_sided_keys(
        _deaths(spark, data_dir), _vaccinations(spark, data_dir), KEYS, "deaths_only", "vaccinations_only"
    )


# --- added summaries ----------------------------------------------------------

LATEST_VACCINATION_COVERAGE_SQL = f"""
WITH cov AS ({VACCINATION_COVERAGE_SQL}),
per_day AS (
  SELECT Location, Date, min(Continent) AS Continent, max(Population) AS Population,
         max(RollingPeopleVaccinated) AS RollingPeopleVaccinated, max(Rolling_pct_Vaccinated) AS Rolling_pct_Vaccinated
  FROM cov GROUP BY Location, Date)
SELECT p.Location, p.Date, p.Continent, p.Population, p.RollingPeopleVaccinated, p.Rolling_pct_Vaccinated
FROM per_day p JOIN (SELECT Location, max(Date) AS Date FROM per_day GROUP BY Location) m
  ON p.Location = m.Location AND p.Date = m.Date
"""


def latest_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, its coverage on the latest day both panels report: the
    running total and its share of population (a last-known-value table for
    dashboards)."""
    cov = panel.coverage(_running(spark, data_dir))
    return panel.latest_per_entity(
        cov,
        "Location",
        "Date",
        {
            "Continent": F.min("Continent"),
            "Population": F.max("Population"),
            "RollingPeopleVaccinated": F.max("RollingPeopleVaccinated"),
            "Rolling_pct_Vaccinated": F.max("Rolling_pct_Vaccinated"),
        },
    )


WEEKLY_AVERAGE_CASES_DEATHS_SQL = """
WITH daily AS (
  SELECT location, date, CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
  FROM (SELECT DISTINCT * FROM covid_deaths WHERE continent IS NOT NULL) GROUP BY location, date)
SELECT location, date, new_cases, new_deaths,
  avg(new_cases) OVER w AS new_cases_7day_avg,
  avg(new_deaths) OVER w AS new_deaths_7day_avg
FROM daily
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
ORDER BY location, date
"""


def weekly_average_cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: new cases and deaths and their trailing 7-day
    averages (exact repeated rows counted once), in location and date order."""
    df = panel.detail_rows(_deaths(spark, data_dir))
    avg = panel.trailing_average(
        df, "location", "date", {"new_cases": "new_cases_7day_avg", "new_deaths": "new_deaths_7day_avg"}
    )
    return panel.in_order(avg, *KEYS)
