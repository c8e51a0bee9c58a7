"""Table changes keep types and row counts as a row-updating database does."""

import pytest
from pyspark.sql import functions as F

from civicframe.operators import table_changes as tc


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(1, "a", 2), (2, None, 3), (3, "c", None)], "id long, s string, n int")


def test_update_set_keeps_type_and_where(df):
    out = tc.update_set(df, {"n": F.col("n") * F.lit(1.9)}, where=F.col("s") == "a")
    assert dict(out.select("id", "n").collect()) == {1: 3, 2: 3, 3: None}
    assert dict(out.dtypes)["n"] == "int"


def test_update_from_join_never_multiplies(spark, df):
    src = spark.createDataFrame([(1, "x"), (1, "w"), (3, "y")], "id long, v string")
    out = tc.update_from_join(df, src, ["id"], {"s": F.col("src_v")}, where=F.col("s").isNotNull())
    assert out.count() == 3
    assert dict(out.select("id", "s").collect()) == {1: "w", 2: None, 3: "y"}


def test_delete_keeps_unknown(df):
    assert sorted(r.id for r in tc.delete_where(df, F.col("n") > 2).collect()) == [1, 3]


def test_schema_changes_validate(df):
    assert tc.add_column(df, "d", "date").dtypes[-1] == ("d", "date")
    with pytest.raises(ValueError):
        tc.add_column(df, "S", "string")
    assert tc.alter_column_type(df, "s", "int").select("s").collect()[0][0] is None
    with pytest.raises(ValueError):
        tc.drop_columns(df, "nope")
    assert tc.drop_columns(df, "s", "n").columns == ["id"]
