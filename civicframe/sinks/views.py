"""Named views.

A view is published from SQL text, which Spark stores and re-analyzes on
every read: each read lists the source files again, so it reflects the
tables as they are at read time.  Publishing again replaces the definition.
The session's catalog keeps the view: with a lasting catalog (a Hive metastore,
say) later sessions read it too, with the built-in one all sessions of the
application."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace view ``name`` as ``sql``; return a read of it."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain view name: {name!r}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def parquet_relation(path: str) -> str:
    """SQL text naming the Parquet table at ``path``."""
    if "`" in path:
        raise ValueError("path must not contain a backtick")
    return f"parquet.`{path}`"
