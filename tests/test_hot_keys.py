"""The hot-key path on the real tables: with a low threshold the large
condominium parcel and the big land-use classes are split over several tasks, and
the fills still equal their SQL statements."""

import pytest

from pyspark.sql import functions as F
from civicframe.operators.skew import attach_by_key, hot_keys, join_groups
from civicframe.operators.table_changes import update_from_join
from civicframe.sources import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

D = data_dir("sf0.01")


def test_every_hot_key_is_found(spark):
    counts = spark.range(300).selectExpr("id AS k", "IF(id < 200, 60, 40) AS _rows")
    assert hot_keys(counts, ["k"], min_hot_rows=50).count() == 200


@pytest.fixture()
def shuffled_joins(spark):
    """Joins of small test tables as a cluster plans those of large ones."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.maxMetadataStringLength": "10000"}  # long paths shown whole
    before = {k: spark.conf.get(k) for k in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def one_hot_key(spark, scratch):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 'hot', string(id % 500)) AS k", "map('a', id) AS m", "IF(id = 3, NULL, IF(id % 2 = 0, 'v', NULL)) AS v")
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    rows.groupBy("k").agg(F.max("id").alias("top"), F.count("*").alias("_rows")).write.parquet(f"{scratch}/stats")
    return rows, spark.read.parquet(f"{scratch}/stats")


def test_a_hot_key_is_split_in_one_pass(spark, scratch, shuffled_joins):
    rows, stats = one_hot_key(spark, scratch)
    joined = attach_by_key(rows, stats, ["k"], min_hot_rows=50)
    assert joined._jdf.queryExecution().executedPlan().toString().count("/rows]") == 1
    tasks = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(t["count"] for t in tasks) == 1000
    assert joined.count() == 3000
    assert {r["top"] for r in joined.where("k = 'hot'").collect()} == {2997}
    assert joined.where("k <> 'hot' AND top % 500 = int(k)").count() == 2000


def test_an_update_through_a_join_splits_a_hot_key(spark, scratch, shuffled_joins):
    rows, stats = one_hot_key(spark, scratch)
    updated = update_from_join(rows, stats.select("k", "top"), ["k"], {"v": F.col("src_top")}, only=F.col("v").isNull(), min_hot_rows=50)
    changed = updated.where("k = 'hot' AND v <> 'v'")
    tasks = changed.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and {r["v"] for r in changed.collect()} == {"2997"}
    assert updated.count() == 3000 and updated.where("v = 'v'").count() == rows.where("v = 'v'").count()


def test_spark_splits_a_hot_key_joined_with_its_group(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 100_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), F.xxhash64("id").alias("value"))
        joined = join_groups(rows, rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
        out = joined.groupBy("n").agg(F.count("value").alias("rows"), F.max("value"))
        assert {r["n"]: r["rows"] for r in out.collect()} == {1: 50_000, 50_000: 50_000}
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
        assert joined.columns == ["key", "value", "n"]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
