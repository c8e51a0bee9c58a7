"""Property tests: the column rules against plain-Python statements of the
same rules on generated text, and partition/idempotence laws of the row
operators on generated rows (small alphabets so collisions and NULLs occur)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicframe.functions import format_digit_mask, split_from_right, squeeze_spaces
from civicframe.operators import cleaning as cl
from civicframe.session import Workspace

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ADDRESS_TEXT = st.one_of(st.none(), st.text(alphabet=" ab.,\u00a0", max_size=12))
ID_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789 .-X", max_size=14))


def model_squeeze(s):
    if s is None:
        return None
    for _ in range(2):
        s = s.replace("  ", " ").strip(" ")
    return s


def model_piece(s, part):
    if s is None:
        return None
    pieces = s.replace(",", ".").split(".")
    if len(pieces) > 4 or len(pieces) < part:
        return None
    return pieces[-part] or None


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


@SETTINGS
@given(st.lists(ADDRESS_TEXT, min_size=1, max_size=20))
def test_squeeze_matches_model(spark, values):
    assert _apply(spark, values, squeeze_spaces) == [model_squeeze(v) for v in values]


@SETTINGS
@given(st.lists(ADDRESS_TEXT, min_size=1, max_size=20), st.sampled_from([1, 2, 3]))
def test_split_from_right_matches_model(spark, values, part):
    assert _apply(spark, values, lambda c: split_from_right(c, part)) == [model_piece(v, part) for v in values]


@SETTINGS
@given(st.lists(ID_TEXT, min_size=1, max_size=20))
def test_digit_mask_idempotent_and_shaped(spark, values):
    once = _apply(spark, values, format_digit_mask)
    assert _apply(spark, once, format_digit_mask) == once
    for raw, out in zip(values, once):
        if raw is None:
            assert out is None
        elif out != raw:
            digits = out.split(".")[0].split("-")
            assert [len(d) for d in digits[1:]] == [2, 1, 3] and len(digits[0]) >= 3
            assert len(out.split(".")[1]) == 2


ROWS = st.lists(
    st.tuples(st.sampled_from(["p", "q", None]), st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
    min_size=0,
    max_size=25,
)


@SETTINGS
@given(ROWS)
def test_dedup_and_duplicates_partition_input(spark, rows):
    ws = Workspace(spark)
    df = spark.createDataFrame([(i * 7 % 101, *r) for i, r in enumerate(rows)], "id long, k1 string, k2 string, k3 long")
    keys = ["k1", "k2", "k3"]
    kept = {r.id for r in cl.deduplicate(df, keys, "id").collect()}
    dropped = {r.id: r.row_num for r in cl.find_duplicates(df, keys, "id", ws).collect()}
    assert kept.isdisjoint(dropped) and kept | set(dropped) == {r.id for r in df.collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault((r.k1, r.k2, r.k3), []).append(r.id)
    assert kept == {min(ids) for ids in groups.values()}
    for ids in groups.values():
        for pos, i in enumerate(sorted(ids), start=1):
            if pos > 1:
                assert dropped[i] == pos
    assert {r.id for r in cl.deduplicate(cl.deduplicate(df, keys, "id"), keys, "id").collect()} == kept


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.one_of(st.none(), st.floats(0, 50))), max_size=25))
def test_fills_keep_rows_and_present_values(spark, rows):
    ws = Workspace(spark)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, k string, v double")
    out = {r.id: r.v for r in cl.impute_group_median(df, "k", "v", "id", ws).collect()}
    assert len(out) == len(rows)
    for i, (k, v) in enumerate(rows):
        if v is not None:
            assert out[i] == v
        else:
            vals = sorted(x for kk, x in rows if kk == k and x is not None)
            if k is None or not vals:
                assert out[i] is None
            else:
                n = len(vals)
                med = (vals[(n - 1) // 2] + vals[n // 2]) / 2
                assert math.isclose(out[i], med, rel_tol=1e-12, abs_tol=1e-12)
