"""Operators on small rows built here, checked against hand-written answers
and against brute-force versions (native single-partition windows, pandas)."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicframe.operators import cleaning as cl
from civicframe.operators import merge, panel
from civicframe.operators.outliers import approx_tile_quartiles, collect_quartiles, iqr_outliers, tile_quartiles
from civicframe.operators.ranking import exact_group_median, ntile, rank_within_groups, with_positions
from civicframe.operators.skew import attach_by_key
from civicframe.session import Workspace


@pytest.fixture()
def ws(spark):
    return Workspace(spark)


def test_fill_from_peers(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", "B"), (3, "P", "A"), (4, None, None), (5, None, "A"), (6, "Q", None)],
        "id long, parcel string, addr string",
    )
    got = dict(cl.fill_from_peers(df, "parcel", "addr").select("id", "addr").collect())
    assert got == {1: "A", 2: "B", 3: "A", 4: None, 5: "A", 6: None}
    twice = cl.fill_from_peers(cl.fill_from_peers(df, "parcel", "addr"), "parcel", "addr")
    assert dict(twice.select("id", "addr").collect()) == got


def test_deduplicate_and_find_duplicates(spark, ws):
    rows = [(7, "P", None, "x"), (3, "P", None, "y"), (9, "P", None, "z"), (4, "Q", "a", "w"), (5, "Q", "b", "v")]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string, other string")
    kept = cl.deduplicate(df, ["k1", "k2"], "id")
    assert sorted(r.id for r in kept.collect()) == [3, 4, 5]
    assert kept.where("id = 3").first().other == "y"
    dups = cl.find_duplicates(df, ["k1", "k2"], "id", ws)
    assert sorted((r.id, r.row_num) for r in dups.collect()) == [(7, 2), (9, 3)]
    assert cl.find_duplicates(kept, ["k1", "k2"], "id", ws).count() == 0


def test_group_median_and_impute(spark, ws):
    df = spark.createDataFrame(
        [(1, "P", 1.0), (2, "P", 2.0), (3, "P", None), (4, "Q", None), (5, None, None), (6, None, 4.0)],
        "id long, parcel string, acre double",
    )
    med = dict(cl.group_median(df, "parcel", "acre", "id", ws).collect())
    assert med == {"P": 1.5, "Q": None, None: 4.0}
    got = dict(cl.impute_group_median(df, "parcel", "acre", "id", ws).select("id", "acre").collect())
    assert got == {1: 1.0, 2: 2.0, 3: 1.5, 4: None, 5: None, 6: 4.0}


def test_impute_group_mean_truncates(spark):
    df = spark.createDataFrame(
        [(1, "L", 2, 1), (2, "L", 3, 0), (3, "L", 3, 1), (4, "L", None, None), (5, None, None, 1), (6, "M", None, None)],
        "id long, use string, beds int, half int",
    )
    got = {r.id: (r.beds, r.half) for r in cl.impute_group_mean(df, "use", ["beds", "half"]).collect()}
    assert got == {1: (2, 1), 2: (3, 0), 3: (3, 1), 4: (2, 0), 5: (None, 1), 6: (None, None)}


@pytest.mark.parametrize(
    "prices,q1,q3,reported",
    [
        ([1, 2, 3, 4, 5, 6, 12, 13], 2, 6, [13]),
        ([None, 1, 2, 1000], None, 2, []),
        ([1, 1000], 1, None, []),
        ([], None, None, []),
    ],
)
def test_quartiles_and_outliers(spark, ws, prices, q1, q3, reported):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "id long, price long")
    got = collect_quartiles(tile_quartiles(df, "price", "id", ws))
    assert got == (q1, q3)
    out = iqr_outliers(df, "price", *got)
    assert sorted(r.price for r in out.collect()) == reported
    if reported:
        assert out.first().IQR == 1.5 * (q3 - q1)


def test_ntile_matches_native(spark, ws):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, *range(20)])) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, v long")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    for tiles in (4, 7):
        mine = dict(ntile(df, order, tiles, ws, out="t").select("id", "t").collect())
        native = dict(df.select("id", F.ntile(tiles).over(Window.orderBy(*order)).alias("t")).collect())
        assert mine == native
    small = spark.createDataFrame([(i, v) for i, v in enumerate([None, 1, 2, 3, 4, 5])], "id long, v long")
    assert [r.t for r in ntile(small, order, 4, ws, out="t").orderBy("id").collect()] == [1, 1, 2, 2, 3, 4]


def test_positions_are_dense_with_a_hot_value(spark, ws):
    # One value on 60% of the rows: positions stay a permutation of 1..N.
    rows = [(i, 5 if i % 5 < 3 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long")
    positioned, total = with_positions(df, [F.col("v").asc(), F.col("id").asc()], ws, partitions=16)
    assert total == 2000
    got = positioned.orderBy("_pos").select("id").collect()
    assert [r.id for r in got] == [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_rank_within_groups_matches_row_number(spark, ws):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([1, 2, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g1 string, g2 long")
    mine = dict(rank_within_groups(df, ["g1", "g2"], [F.col("id").asc()], ws).select("id", "row_num").collect())
    w = Window.partitionBy("g1", "g2").orderBy("id")
    native = dict(df.select("id", F.row_number().over(w)).collect())
    assert mine == native


def test_exact_group_median_with_a_hot_group(spark, ws):
    rng = random.Random(11)
    rows = [(i, "hot" if i % 3 else f"g{i % 17}", rng.choice([None, rng.random() * 10])) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = dict(exact_group_median(df, ["g"], "v", "id", ws, "m").collect())
    expected = {}
    for g in {r[1] for r in rows}:
        vals = [r[2] for r in rows if r[1] == g and r[2] is not None]
        if vals:
            expected[g] = statistics.median(vals)
    assert got.keys() == expected.keys()
    for g, m in expected.items():
        assert got[g] == pytest.approx(m, rel=1e-12)


def test_attach_by_key_hot_path_equals_join(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 2 else f"k{i % 7}") for i in range(300)] + [(999, None)], "id long, k string")
    stats = rows.groupBy("k").agg(F.count(F.lit(1)).alias("_rows"), F.max("id").alias("top"))
    forced = attach_by_key(rows, stats, ["k"], min_hot_rows=50)
    plain = rows.join(stats.drop("_rows"), "k", "left")
    assert sorted(forced.select("id", "top").collect()) == sorted(plain.select("id", "top").collect())
    assert forced.count() == rows.count()


def test_running_total_shares_ties(spark):
    left = spark.createDataFrame([("L", d) for d in (0, 1, 2, 3)], "loc string, day int")
    right = spark.createDataFrame([("L", 0, None), ("L", 1, 1), ("L", 2, 2), ("L", 2, 3), ("L", 3, None)], "loc string, day int, v long")
    out = panel.running_total_of_pairs(left, right, "loc", "day", F.col("v"), "run")
    assert [r.run for r in out.orderBy("day", "v").collect()] == [None, 1, 6, 6, 6]


def test_total_with_peak_by(spark):
    df = spark.createDataFrame([("C", "L", 1), ("C", "L", 2), ("C", "L", 3)], "c string, loc string, d long")
    assert panel.total(df, ["c"], "d", "t").first().t == 6
    assert panel.total(df, ["c"], "d", "t", peak_by="loc").first().t == 3


def test_sum_does_not_overflow_32_bits(spark):
    df = spark.createDataFrame([("C", 2147483647), ("C", 1)], "c string, d long")
    assert panel.total(df, ["c"], "d", "t").first().t == 2147483648


def test_apply_changes_latest_wins(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    feed = spark.createDataFrame(
        [
            (1, "a2", "update", "2020-01-02 00:00:00", 5),
            (1, "a1", "update", "2020-01-01 00:00:00", 9),  # older change delivered later
            (2, None, "delete", "2020-01-03 00:00:00", 1),
            (2, "b2", "update", "2020-01-01 00:00:00", 1),
            (4, "d", "insert", "2020-01-01 00:00:00", 2),
            (4, "d", "insert", "2020-01-01 00:00:00", 3),  # re-delivery
        ],
        "id long, v string, change_kind string, received_at string, batch_id long",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    got = dict(merge.apply_changes(base, feed, key="id").collect())
    assert got == {1: "a2", 3: "c", 4: "d"}


def test_approx_quartiles_within_rank_error(spark, ws):
    rng = random.Random(5)
    vals = [rng.choice([None] + list(range(1000))) for _ in range(5000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, price long")
    q1, q3 = collect_quartiles(approx_tile_quartiles(df, "price"))
    ordered = sorted(vals, key=lambda v: (v is not None, v if v is not None else 0))
    n = len(ordered)
    err = -(-n // 100)
    for q, p in ((q1, n // 4 + min(1, n % 4)), (q3, 3 * (n // 4) + min(3, n % 4))):
        window = ordered[max(0, p - 1 - err) : min(n, p + err)]
        assert q in window


def test_apply_changes_same_time_later_delivery_wins(spark):
    base = spark.createDataFrame([(1, "a")], "id long, v string")
    feed = spark.createDataFrame(
        [
            (1, "late", "update", "2020-01-02 00:00:00", 9),
            (1, "early", "update", "2020-01-02 00:00:00", 3),
        ],
        "id long, v string, change_kind string, received_at string, batch_id long",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    assert dict(merge.apply_changes(base, feed, key="id").collect()) == {1: "late"}


def test_results_do_not_depend_on_partitioning(spark, ws):
    rng = random.Random(2)
    rows = [(i, rng.choice(["p", "q", "r", None]), rng.choice([None, 1.0, 2.5, 4.0]), rng.choice([1, 2, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string, v double, n long")
    shuffled = df.repartition(7)
    for fn in (
        lambda d: cl.fill_from_peers(d.withColumn("a", F.col("v").cast("string")), "k", "a").select("id", "a"),
        lambda d: cl.deduplicate(d, ["k", "n"], "id").select("id"),
        lambda d: cl.impute_group_median(d, "k", "v", "id", ws).select("id", "v"),
        lambda d: ntile(d, [F.col("v").asc_nulls_first(), F.col("id").asc()], 4, ws, "t").select("id", "t"),
    ):
        assert sorted(fn(df).collect()) == sorted(fn(shuffled).collect())
