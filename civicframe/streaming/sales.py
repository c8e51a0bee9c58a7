"""The sales change feed applied as it arrives.

Each micro-batch of feed rows is appended to a change log (one folder per
batch, replaced on replay).  ``compact`` periodically folds the log into a
new version of the merge state (the sales rows plus, per sale, the winning
change time, kind and delivery; deleted sales stay as markers).  The current
table is the newest state with the batches after it folded in, so a read
only re-decides the sales those batches touched.  The latest ``received_at``
wins per sale whatever order batches arrive in: a late, older change never
overrides a newer one, and re-deliveries change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicframe.operators.merge import as_state, current_rows, merge_state
from civicframe.session import finished_folders
from civicframe.sources.tables import SALE_UPDATES_SCHEMA
from civicframe.streaming.log import BATCH, read_log, write_batch
from civicframe.streaming.panels import StreamRun, _run, read_parquet_stream

THROUGH = "through"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_parquet_stream(spark, source, SALE_UPDATES_SCHEMA, max_files_per_trigger)


def run_sale_feed(feed: DataFrame, run: StreamRun) -> None:
    """Append every arriving feed batch to the change log at ``run.output``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.output, batch_id)

    _run(feed, run, handle, "append")


def _newest_state(spark: SparkSession, base: DataFrame, versions: str | None) -> tuple[DataFrame, int]:
    finished = finished_folders(spark, versions, THROUGH) if versions else {}
    if finished:
        through = max(finished)
        return spark.read.parquet(finished[through]), through
    return as_state(base), -1


def _log_after(spark: SparkSession, run: StreamRun, through: int) -> DataFrame | None:
    log = read_log(spark, run.output, through)
    return None if log is None else log.drop(BATCH)


def compact(spark: SparkSession, base: DataFrame, run: StreamRun, versions: str) -> int | None:
    """Fold the batches logged since the newest state version into a new
    version ``versions/through=<last batch>``; returns that batch id (None
    when there was nothing new).  A compaction that dies half way leaves no
    finished version, and the next one redoes it."""
    state, through = _newest_state(spark, base, versions)
    last = max(finished_folders(spark, run.output, BATCH), default=-1)
    if last <= through:
        return None
    changes = _log_after(spark, run, through)
    merge_state(state, changes).write.mode("overwrite").parquet(f"{versions}/{THROUGH}={last}")
    return last


def current_sales(spark: SparkSession, base: DataFrame, run: StreamRun, versions: str | None = None) -> DataFrame:
    """The sales table as of the last completed batch."""
    state, through = _newest_state(spark, base, versions)
    changes = _log_after(spark, run, through)
    if changes is not None:
        state = merge_state(state, changes)
    return current_rows(state, base.columns)
