"""A stored table that changes as a whole.

Parquet files can't be updated in place, so each change writes the table's next
version beside the last one.  Readers take the newest version whose write
finished: they see the table before a change or after it, never in between, and
a change that was cut short leaves no trace in what they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicframe.session import finished_folders, path_exists


class VersionedTable:
    """The table whose versions lie in ``folder`` as ``version=<number>``.
    Older versions stay, so a reader that has begun can go on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def exists(self) -> bool:
        return bool(finished_folders(self.spark, self.folder, "version"))

    def read(self) -> DataFrame:
        versions = finished_folders(self.spark, self.folder, "version")
        if not versions:
            raise ValueError(f"no finished version of a table in {self.folder}")
        return self.spark.read.parquet(versions[max(versions)])

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df``, which may read this table, its next version.  Of two changes
        made at the same time the second fails instead of undoing the first."""
        number = max(finished_folders(self.spark, self.folder, "version"), default=0) + 1
        while path_exists(self.spark, f"{self.folder}/version={number}"):
            number += 1  # left by a change that was cut short
        df.write.mode("errorifexists").parquet(f"{self.folder}/version={number}")
        return self.read()
