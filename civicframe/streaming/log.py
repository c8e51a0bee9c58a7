"""An append-only log of per-batch results with a "latest per key" read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.session import finished_folders

BATCH = "batch"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``; a replay of the
    same batch replaces the folder instead of adding to it."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, root: str, after: int = -1, before: float = float("inf")) -> DataFrame | None:
    """The finished batches numbered between ``after`` and ``before``; None when there are none.
    A batch whose write was cut short is left to its replay."""
    paths = [path for number, path in finished_folders(spark, root, BATCH).items() if after < number < before]
    return spark.read.option("basePath", root).parquet(*paths) if paths else None


def latest_per_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch (partial
    aggregation: one shuffle of the log, no join)."""
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def latest_batch_rows(log: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """All rows of, for each ``group`` value, the latest batch that wrote that
    group (a batch rewrites every row of the groups it touches)."""
    newest = log.groupBy(*group).agg(F.max(BATCH).alias("_newest"))
    return log.join(newest, group).where(F.col(BATCH) == F.col("_newest")).select(*columns)
