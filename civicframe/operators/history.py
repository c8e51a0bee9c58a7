"""Every version of a row with the time it was valid.

Versions are stored as they were delivered: the key, the change time (NULL for
the row of the original table), the delivery, the kind of change and the values.
When each one was valid follows from the others of its key, so deliveries may
come late, repeatedly and in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicframe.operators.merge import DELETE


def merge_versions(
    stored: DataFrame,
    changes: DataFrame,
    key: str = "UniqueID",
    time: str = "received_at",
    delivery: str = "batch_id",
) -> DataFrame:
    """``stored`` versions with ``changes`` added, both with the same columns.

    Of versions equal in key and time the one with the largest delivery stays.
    Only those that ``changes`` names are decided again."""
    moment = [key, time]
    named = changes.select(*moment).distinct()
    values = [c for c in stored.columns if c not in (*moment, delivery)]
    rivals = stored.join(named, moment, "left_semi").unionByName(changes.select(*stored.columns))
    latest = rivals.groupBy(*moment).agg(F.max(F.struct(delivery, *values)).alias("_v"))
    decided = latest.select(*moment, *[F.col(f"_v.{c}").alias(c) for c in (delivery, *values)])
    return stored.join(named, moment, "left_anti").unionByName(decided.select(*stored.columns))


def validity(versions: DataFrame, columns: list[str], key: str = "UniqueID", time: str = "received_at", kind: str = "change_kind") -> DataFrame:
    """One row per version that is not a deletion: ``columns``, ``version``
    (1, 2, ... per key), ``valid_from`` and ``valid_to`` (the next version's or
    deletion's time; NULL for the current one).

    A key's versions are ordered in one task; there is one for each time it
    changed, however often that was delivered."""
    by_time = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first())
    dated = versions.withColumns({"valid_from": F.col(time), "valid_to": F.lead(time).over(by_time)})
    shown = dated.where(F.col(kind) != F.lit(DELETE))
    return shown.withColumn("version", F.row_number().over(by_time).cast("bigint")).select(*columns, "version", "valid_from", "valid_to")
