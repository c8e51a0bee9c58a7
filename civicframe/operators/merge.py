"""Applying a change feed (insert / update / delete versions of rows) to a table.

For every key in the feed the version with the latest change time wins,
whatever order the versions were delivered in; a winning delete removes the
key.  Keys absent from the feed keep their table row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE = "delete"


def latest_versions(
    feed: DataFrame, columns: list[str], key: str, time: str, kind: str, delivery: str | None = "batch_id"
) -> DataFrame:
    """One row per key: the version with the latest ``time``; between versions
    with the same time the later ``delivery`` (batch) wins, so the choice never
    depends on file order.  Found by partial aggregation, so a key repeated on
    a large share of the feed is reduced inside each map task."""
    order = [time] + ([delivery] if delivery and delivery in feed.columns else [])
    others = [c for c in columns if c != key and c not in order and c != kind]
    latest = feed.groupBy(key).agg(F.max(F.struct(*order, kind, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [*order, kind, *others]])


def apply_changes(
    table: DataFrame,
    feed: DataFrame,
    key: str = "UniqueID",
    time: str = "received_at",
    kind: str = "change_kind",
) -> DataFrame:
    """The table after the feed: untouched rows of ``table`` plus the winning
    non-delete version of every key in the feed, in the table's columns.

    Only the feed is aggregated; the table is anti-joined against the feed's
    keys (broadcast by adaptive execution when the feed is small, a shuffle
    join otherwise), so an unchanged row is never re-sorted."""
    columns = table.columns
    winners = latest_versions(feed, columns, key, time, kind)
    untouched = table.join(winners.select(key), key, "left_anti")
    current = winners.where(F.col(kind) != F.lit(DELETE)).select(*columns)
    return untouched.unionByName(current)


BASE_KIND = "base"


def as_state(table: DataFrame, time: str = "received_at", kind: str = "change_kind", delivery: str = "batch_id") -> DataFrame:
    """A plain table as merge state: every row a version older than any change."""
    return table.select(
        *table.columns,
        F.lit(BASE_KIND).alias(kind),
        F.lit(None).cast("timestamp_ntz").alias(time),
        F.lit(None).cast("bigint").alias(delivery),
    )


def merge_state(
    state: DataFrame,
    changes: DataFrame,
    key: str = "UniqueID",
    time: str = "received_at",
    kind: str = "change_kind",
    delivery: str = "batch_id",
) -> DataFrame:
    """Fold ``changes`` into a state table that keeps, per key, the winning
    version with its change time, kind and delivery (deletes stay as markers),
    so later folds still reject older changes that arrive late.

    Only the keys present in ``changes`` are re-decided; the rest of the state
    passes through an anti-join (broadcast when the changes are few)."""
    columns = state.columns
    winners = latest_versions(changes.select(*columns), [c for c in columns if c not in (kind,)], key, time, kind, delivery)
    winners = winners.select(*columns)
    keys = winners.select(key)
    untouched = state.join(keys, key, "left_anti")
    touched = state.join(keys, key, "left_semi")
    decided = latest_versions(touched.unionByName(winners), [c for c in columns if c != kind], key, time, kind, delivery)
    return untouched.unionByName(decided.select(*columns))


def current_rows(state: DataFrame, columns: list[str], kind: str = "change_kind") -> DataFrame:
    """The live rows of a merge state: delete markers removed, table columns only."""
    return state.where(F.col(kind) != F.lit(DELETE)).select(*columns)
