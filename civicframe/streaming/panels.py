"""Streaming panel figures kept current as rows arrive, late rows included.

Aggregations use Spark's streaming state store without a watermark, so a row
for an old date still updates its group (the state holds one small row per
group: per date, per location or per continent).  Coverage needs running
totals that a late pair changes for every later day of its location, so it
lands raw rows and revises each touched location from its earliest changed day."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions.numbers import ratio
from civicframe.operators import panel
from civicframe.sources.tables import COVID_DEATHS_SCHEMA, COVID_VACCINATIONS_SCHEMA
from civicframe.streaming.log import BATCH, latest_batch_rows, latest_per_key, read_log, write_batch


@dataclass
class StreamRun:
    """Where a stream keeps its progress and its output log."""

    checkpoint: str
    output: str

    @classmethod
    def within(cls, home: str) -> StreamRun:
        return cls(f"{home}/checkpoint", f"{home}/log")


def stream_source(spark: SparkSession, source: str) -> str:
    """The path to give a file stream for ``source``: a folder as it is; a
    single file as a glob matching only that file (a file stream needs a
    folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def read_parquet_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files (or one file) read as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def read_panel_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A panel folder (or file) read as a stream of Parquet files in order."""
    return read_parquet_stream(spark, source, schema, max_files_per_trigger)


def _run(stream: DataFrame, run: StreamRun, handle: Callable[[DataFrame, int], None], output_mode: str) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _aggregate_stream(stream: DataFrame, run: StreamRun, keys: list[str], aggs: list, finish: Callable[[DataFrame], DataFrame]) -> None:
    updates = stream.groupBy(*keys).agg(*aggs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch), run.output, batch_id)

    _run(updates, run, handle, "update")


def run_global_new_by_date(deaths: DataFrame, run: StreamRun) -> None:
    """Per-date sums of new cases and deaths over detail rows."""
    _aggregate_stream(
        panel.detail_rows(deaths),
        run,
        ["date"],
        [F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")],
        lambda b: b.withColumn("perc_death", ratio("new_deaths", "new_cases") * F.lit(100.0)),
    )


def current_global_new_by_date(spark: SparkSession, run: StreamRun) -> DataFrame:
    cols = ["date", "new_cases", "new_deaths", "perc_death"]
    return latest_per_key(read_log(spark, run.output), ["date"], cols).orderBy("date")


def run_peak_deaths_by_location(deaths: DataFrame, run: StreamRun) -> None:
    """Per-location highest cumulative deaths over detail rows."""
    _aggregate_stream(
        panel.detail_rows(deaths), run, ["location"], [F.max("total_deaths").alias("highest_death_cnt")], lambda b: b
    )


def current_peak_deaths_by_location(spark: SparkSession, run: StreamRun) -> DataFrame:
    cols = ["location", "highest_death_cnt"]
    return latest_per_key(read_log(spark, run.output), ["location"], cols).orderBy(
        F.col("highest_death_cnt").desc_nulls_last(), "location"
    )


def run_deaths_by_continent(deaths: DataFrame, run: StreamRun) -> None:
    """Per-continent sum of the cumulative death column over detail rows."""
    _aggregate_stream(
        panel.detail_rows(deaths), run, ["continent"], [F.sum("total_deaths").alias("total_deaths")], lambda b: b
    )


def current_deaths_by_continent(spark: SparkSession, run: StreamRun) -> DataFrame:
    cols = ["continent", "total_deaths"]
    return latest_per_key(read_log(spark, run.output), ["continent"], cols).orderBy(
        F.col("total_deaths").desc_nulls_last(), "continent"
    )


# --- coverage ----------------------------------------------------------------

_SIDE = "_side"
_LANDED_COLUMNS = [f.name for f in COVID_DEATHS_SCHEMA.fields] + ["new_vaccinations"]


def _tagged(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        F.lit(side).alias(_SIDE),
        *[(F.col(c) if c in df.columns else F.lit(None).cast(_type_of(c))).alias(c) for c in _LANDED_COLUMNS],
    )


def _type_of(name: str):
    for schema in (COVID_DEATHS_SCHEMA, COVID_VACCINATIONS_SCHEMA):
        if name in schema.fieldNames():
            return schema[name].dataType
    raise KeyError(name)


_MONTH = "month"


def _month(date):
    return F.year(date) * 12 + F.month(date)


def _totals_before(log: DataFrame, changed: DataFrame) -> DataFrame:
    """Per location of ``changed``, its running total just before ``since``."""
    old = log.join(changed, F.col("Location") == F.col("location_changed")).where(F.col("Date") < F.col("since"))
    total = F.max_by("RollingPeopleVaccinated", F.struct("Date", BATCH))
    return old.groupBy("location_changed").agg(total.alias("before"))


def run_vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame, run: StreamRun, landed: str) -> None:
    """Land both panels' rows and, per batch, revise the coverage of the
    locations it touches from their earliest changed day on.

    Earlier days keep their logged result, whose last total the revised days
    build on.  Landed rows are filed by month, so a batch that brings recent days
    reads and writes only those."""
    spark = deaths.sparkSession
    both = _tagged(deaths, "d").unionByName(_tagged(vaccinations, "v"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(_MONTH, _month("date")).write.mode("overwrite").partitionBy(_MONTH).parquet(f"{landed}/batch={batch_id}")
        changed = batch.groupBy(F.col("location").alias("location_changed")).agg(F.min("date").alias("since"))
        first = changed.agg(F.min(_month("since"))).first()[0]
        rows = batch
        if first is not None:
            stored = spark.read.option("basePath", landed).parquet(landed).where(F.col(_MONTH) >= first)
            rows = stored.join(changed, (F.col("location") == F.col("location_changed")) & (F.col("date") >= F.col("since")), "left_semi")
        d = rows.where(F.col(_SIDE) == "d").select(*COVID_DEATHS_SCHEMA.fieldNames())
        v = rows.where(F.col(_SIDE) == "v").select(*COVID_VACCINATIONS_SCHEMA.fieldNames())
        running = panel.running_vaccinations(d, v)
        log = read_log(spark, run.output, before=batch_id)
        if log is not None:
            total = running.columns[-1]
            known = running.join(_totals_before(log, changed), F.col("location") == F.col("location_changed"), "left")
            summed = F.coalesce(F.col(total) + F.col("before"), total, "before")
            running = known.withColumn(total, summed).select(*running.columns)
        write_batch(panel.coverage(running), run.output, batch_id)

    _run(both, run, handle, "append")


def current_vaccination_coverage(spark: SparkSession, run: StreamRun) -> DataFrame:
    cols = [*panel.COVERAGE_COLUMNS, panel.COVERAGE_PCT]
    return latest_batch_rows(read_log(spark, run.output), ["Location", "Date"], cols)
