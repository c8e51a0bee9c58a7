"""Comparison helpers: run DuckDB SQL over the raw tables and compare row
multisets with a Spark result."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["property_sales", "sale_updates", "covid_deaths", "covid_vaccinations"]


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.sql(sql).arrow()
    return res.read_all() if hasattr(res, "read_all") else res


def _norm_value(x):
    if isinstance(x, float):
        return None if math.isnan(x) else float(f"{x:.10g}")
    if isinstance(x, decimal.Decimal):
        return str(x)
    return x


def rows_of(table) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r.values()) for r in table.to_pylist()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def ordered_rows_of(table) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r.values()) for r in table.to_pylist()]


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toArrow()
    want = duck(sql, data_dir)
    assert got.column_names == want.column_names
    assert got.num_rows == want.num_rows
    g, w = rows_of(got), rows_of(want)
    if g != w:
        only_g = [r for r in g if r not in set(w)][:3]
        only_w = [r for r in w if r not in set(g)][:3]
        raise AssertionError(f"rows differ; only in Spark {only_g}; only in DuckDB {only_w}")
