"""Tables and reports that combine the days of the two panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions.numbers import parse_integer_text, percent
from civicframe.operators import panel
from civicframe.plans.panels import RUNNING_VACCINATIONS_SQL
from civicframe.session import Workspace
from civicframe.sinks.views import parquet_relation, publish_view
from civicframe.sources import read_table

# --- coverage by continent -----------------------------------------------------

COVERAGE_BY_CONTINENT_AND_DATE_SQL = f"""
SELECT continent, date, CAST(sum(population) AS BIGINT) AS population,
  CAST(sum(rolling_sum_new_vac) AS BIGINT) AS rolling_sum_new_vac,
  CAST(sum(rolling_sum_new_vac) AS DOUBLE) / nullif(sum(population), 0) * 100 AS Rolling_pct_Vaccinated
FROM ({RUNNING_VACCINATIONS_SQL}) GROUP BY continent, date
"""


def coverage_by_group(running: DataFrame, group: list[str]) -> DataFrame:
    """Summed running vaccinations as a share of summed population, per group."""
    sums = running.groupBy(*group).agg(*[F.sum(c).alias(c) for c in ("population", "rolling_sum_new_vac")])
    return sums.withColumn(panel.COVERAGE_PCT, percent("rolling_sum_new_vac", "population"))


def coverage_by_continent_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination coverage per continent and day.  A country counts with its
    population before its first vaccination, and not at all on days that only
    one panel has."""
    deaths, vaccinations = (read_table(spark, data_dir, t) for t in ("covid_deaths", "covid_vaccinations"))
    return coverage_by_group(panel.running_vaccinations(deaths, vaccinations), ["continent", "date"])


# --- delay between cases and deaths ---------------------------------------------

LONGEST_DELAY = 28

CASE_DEATH_DELAY_SQL = f"""
WITH days AS (SELECT DISTINCT location, date, new_cases, new_deaths FROM covid_deaths WHERE continent IS NOT NULL),
pairs AS (
  SELECT c.location, CAST(d.date - c.date AS INTEGER) AS delay_days, c.new_cases AS x, d.new_deaths AS y
  FROM days c JOIN days d ON c.location = d.location AND d.date - c.date BETWEEN 0 AND {LONGEST_DELAY}
  WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL)
SELECT location, delay_days, count(*) AS days,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
  CAST(sum(y) AS DOUBLE) / nullif(sum(x), 0) * 100 AS fatality_pct
FROM pairs GROUP BY location, delay_days
"""


def delays(df: DataFrame, entity: str, time: str, cause: str, effect: str, longest: int) -> DataFrame:
    """Every day's ``cause`` beside the ``effect`` of that day and of up to
    ``longest`` days later: the entity, ``delay_days`` and both values.  Days
    without a value give no row.  One shuffle by the entity, whose days the
    calendar bounds; the aggregation that follows needs no other."""
    near = Window.partitionBy(entity).orderBy(F.unix_date(time)).rangeBetween(0, longest)
    later = F.collect_list(F.when(F.col(effect).isNotNull(), F.struct(F.col(time).alias("at"), F.col(effect).alias("effect"))))
    rows = df.select(entity, time, cause, later.over(near).alias("later")).where(F.col(cause).isNotNull())
    rows = rows.select(entity, time, F.col(cause).alias("cause"), F.explode("later").alias("then"))
    return rows.select(entity, F.datediff("then.at", time).alias("delay_days"), "cause", F.col("then.effect").alias("effect"))


def case_death_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and delay of 0 to 28 days: how closely new deaths follow new
    cases, and the share of cases that end in death once the delay is allowed for."""
    days = panel.detail_rows(read_table(spark, data_dir, "covid_deaths")).select("location", "date", "new_cases", "new_deaths").distinct()
    varied = (F.min("cause") < F.max("cause")) & (F.min("effect") < F.max("effect"))
    sums = delays(days, "location", "date", "new_cases", "new_deaths", LONGEST_DELAY).groupBy("location", "delay_days").agg(
        F.count(F.lit(1)).alias("days"),
        varied.alias("varied"),
        (F.covar_pop("cause", "effect")).alias("together"),
        (F.stddev_pop("cause") * F.stddev_pop("effect")).alias("apart"),
        F.sum("cause").alias("cases"),
        F.sum("effect").alias("deaths"),
    )
    correlation = F.when(F.col("varied"), F.try_divide("together", "apart"))
    return sums.select("location", "delay_days", "days", correlation.alias("correlation"), percent("deaths", "cases").alias("fatality_pct"))


# --- one clean table of both panels ----------------------------------------------

CLEAN_DAILY_PANELS_SQL = """
WITH d AS (
  SELECT trim(location, ' ') AS location, date, max(trim(continent, ' ')) AS continent, max(population) AS population,
    max(new_cases) AS new_cases, max(total_cases) AS total_cases, max(new_deaths) AS new_deaths, max(total_deaths) AS total_deaths
  FROM covid_deaths GROUP BY ALL),
v AS (
  SELECT trim(location, ' ') AS location, date, max(CASE WHEN regexp_full_match(trim(new_vaccinations, ' '), '-?[0-9]+')
    THEN TRY_CAST(trim(new_vaccinations, ' ') AS BIGINT) END) AS new_vaccinations
  FROM covid_vaccinations GROUP BY ALL),
countries AS (
  SELECT location, arg_max(continent, date) AS continent, arg_max(population, date) FILTER (population IS NOT NULL) AS population
  FROM d GROUP BY location HAVING count(continent) > 0),
spans AS (
  SELECT location, min(date) AS a, max(date) AS b
  FROM (SELECT location, date FROM d UNION ALL SELECT location, date FROM v) GROUP BY location),
days AS (
  SELECT location, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT c.location, y.date, c.continent, c.population,
  d.new_cases, last_value(d.total_cases IGNORE NULLS) OVER w AS total_cases,
  d.new_deaths, last_value(d.total_deaths IGNORE NULLS) OVER w AS total_deaths,
  v.new_vaccinations, CAST(sum(v.new_vaccinations) OVER w AS BIGINT) AS total_vaccinations,
  d.location IS NOT NULL AS has_cases, v.location IS NOT NULL AS has_vaccinations
FROM countries c JOIN days y ON c.location = y.location
LEFT JOIN d ON d.location = y.location AND d.date = y.date
LEFT JOIN v ON v.location = y.location AND v.date = y.date
WINDOW w AS (PARTITION BY c.location ORDER BY y.date)
"""

DAILY_PANEL_COLUMNS = [
    "location",
    "date",
    "continent",
    "population",
    "new_cases",
    "total_cases",
    "new_deaths",
    "total_deaths",
    "new_vaccinations",
    "total_vaccinations",
    "has_cases",
    "has_vaccinations",
]


def daily_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Both panels as one, with a row for each country and calendar day.

    Rows of a day are merged before anything else, each column taking its largest
    value; then the days of a country, which the calendar bounds, are completed
    and carried forward.  Locations without a continent are left out."""
    key = [F.trim("location").alias("location"), "date"]
    measures = ["population", "new_cases", "total_cases", "new_deaths", "total_deaths"]
    cases = deaths.select(*key, F.trim("continent").alias("continent"), *measures, F.lit(True).alias("has_cases"))
    doses = vaccinations.select(*key, parse_integer_text("new_vaccinations").alias("new_vaccinations"), F.lit(True).alias("has_vaccinations"))
    rows = cases.unionByName(doses, allowMissingColumns=True)
    days = rows.groupBy("location", "date").agg(*[F.max(c).alias(c) for c in rows.columns if c not in ("location", "date")])

    of_country = Window.partitionBy("location")
    by_day = of_country.orderBy("date")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.withColumns({c: F.last(c, ignorenulls=True).over(whole) for c in ("continent", "population")} | {"next": F.lead("date").over(by_day)})
    days = days.where(F.col("continent").isNotNull())
    # each row also stands for the days up to the next one, without their values
    until = F.coalesce(F.date_sub("next", 1), F.col("date"))
    own = F.col("day") == F.col("date")
    filled = days.withColumn("day", F.explode(F.sequence("date", until)))
    filled = filled.withColumns({c: F.when(own, F.col(c)) for c in (*measures[1:], "new_vaccinations")} | {f"has_{s}": own & F.coalesce(f"has_{s}", F.lit(False)) for s in ("cases", "vaccinations")})
    filled = filled.drop("date").withColumnRenamed("day", "date")
    carried = {c: F.last(c, ignorenulls=True).over(by_day) for c in ("total_cases", "total_deaths")}
    return filled.withColumns(carried | {"total_vaccinations": F.sum("new_vaccinations").over(by_day)}).select(*DAILY_PANEL_COLUMNS)


def clean_daily_panels(spark: SparkSession, data_dir: str, name: str = "daily_panels") -> DataFrame:
    """Store the daily panel and publish it as view ``name``.

    Each run writes a table of its own and then points the view to it, so readers
    see the old table or the new one, whole."""
    path = Workspace(spark).path("daily-panels")
    daily_panel(read_table(spark, data_dir, "covid_deaths"), read_table(spark, data_dir, "covid_vaccinations")).write.parquet(path)
    publish_view(spark, name, f"SELECT * FROM {parquet_relation(path)}")
    return spark.read.parquet(path)
