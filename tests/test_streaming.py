"""Streams fed file by file, stopped and restarted on the same checkpoint,
must end equal to the batch job over the whole table."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from civicframe.plans import panels
from civicframe.operators import merge
from civicframe.sources.tables import COVID_DEATHS_SCHEMA, COVID_VACCINATIONS_SCHEMA, read_table
from civicframe.streaming import panels as sp
from civicframe.streaming import sales as ss
from civicframe.streaming.panels import StreamRun
from tests.conftest import data_dir
from tests.helpers import rows_of

D = data_dir("odd")


def _split(src_file, folder, parts, start=0, stop=None):
    """Write rows of one table as numbered files, in file order (late rows stay at the end)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src_file)
    n = table.num_rows
    size = -(-n // parts)
    for i in range(parts)[start:stop]:
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def _same(a, b):
    assert rows_of(a.toArrow()) == rows_of(b.toArrow())


def test_stream_aggregates_survive_restart(spark, scratch):
    src = f"{scratch}/deaths"
    _split(f"{D}/covid_deaths.parquet", src, 6, 0, 3)
    runs = {
        "new": StreamRun(f"{scratch}/ck_new", f"{scratch}/out_new"),
        "peak": StreamRun(f"{scratch}/ck_peak", f"{scratch}/out_peak"),
        "cont": StreamRun(f"{scratch}/ck_cont", f"{scratch}/out_cont"),
    }

    def feed():
        stream = sp.read_panel_stream(spark, src, COVID_DEATHS_SCHEMA, max_files_per_trigger=1)
        sp.run_global_new_by_date(stream, runs["new"])
        sp.run_peak_deaths_by_location(sp.read_panel_stream(spark, src, COVID_DEATHS_SCHEMA, 1), runs["peak"])
        sp.run_deaths_by_continent(sp.read_panel_stream(spark, src, COVID_DEATHS_SCHEMA, 2), runs["cont"])

    feed()
    _split(f"{D}/covid_deaths.parquet", src, 6, 3, None)
    feed()
    feed()  # nothing new: nothing may be counted twice
    _same(sp.current_global_new_by_date(spark, runs["new"]), panels.global_new_by_date(spark, D))
    _same(sp.current_peak_deaths_by_location(spark, runs["peak"]), panels.peak_deaths_by_location(spark, D))
    _same(sp.current_deaths_by_continent(spark, runs["cont"]), panels.deaths_by_continent(spark, D))


def test_stream_coverage_revises_late_pairs(spark, scratch):
    dsrc, vsrc = f"{scratch}/d", f"{scratch}/v"
    _split(f"{D}/covid_deaths.parquet", dsrc, 4, 0, 2)
    _split(f"{D}/covid_vaccinations.parquet", vsrc, 4, 0, 1)
    run = StreamRun(f"{scratch}/ck", f"{scratch}/out")

    def feed():
        sp.run_vaccination_coverage(
            sp.read_panel_stream(spark, dsrc, COVID_DEATHS_SCHEMA, 1),
            sp.read_panel_stream(spark, vsrc, COVID_VACCINATIONS_SCHEMA, 1),
            run,
            f"{scratch}/landed",
        )

    feed()
    _split(f"{D}/covid_deaths.parquet", dsrc, 4, 2, None)
    _split(f"{D}/covid_vaccinations.parquet", vsrc, 4, 1, None)
    feed()
    _same(sp.current_vaccination_coverage(spark, run), panels.vaccination_coverage(spark, D))


def test_stream_upsert_applies_each_change_once(spark, scratch):
    src = f"{scratch}/feed"
    feed_file = f"{D}/sale_updates.parquet"
    _split(feed_file, src, 5, 0, 2)
    run = StreamRun(f"{scratch}/ck", f"{scratch}/log")
    versions = f"{scratch}/state"
    base = read_table(spark, D, "property_sales")
    ss.run_sale_feed(ss.read_feed_stream(spark, src, 1), run)
    assert ss.compact(spark, base, run, versions) is not None
    # The rest arrives later, newest files first: delivery order must not matter.
    table = pq.read_table(feed_file)
    size = -(-table.num_rows // 5)
    for i in (4, 3, 2):
        pq.write_table(table.slice(i * size, size), f"{src}/part-late-{4 - i}.parquet")
    ss.run_sale_feed(ss.read_feed_stream(spark, src, 1), run)
    ss.run_sale_feed(ss.read_feed_stream(spark, src, 1), run)
    expected = merge.apply_changes(base, read_table(spark, D, "sale_updates"))
    got = ss.current_sales(spark, base, run, versions)
    _same(got, expected)
    _same(ss.current_sales(spark, base, run), expected)
    ss.compact(spark, base, run, versions)
    assert ss.compact(spark, base, run, versions) is None
    _same(ss.current_sales(spark, base, run, versions), expected)
    assert got.groupBy("UniqueID").count().where(F.col("count") > 1).count() == 0


def test_unfinished_versions_and_batches_are_not_read(spark, scratch):
    src = f"{scratch}/feed"
    _split(f"{D}/sale_updates.parquet", src, 3, 0, 3)
    run, versions = StreamRun(f"{scratch}/ck", f"{scratch}/log"), f"{scratch}/state"
    base = read_table(spark, D, "property_sales")
    expected = merge.apply_changes(base, read_table(spark, D, "sale_updates"))
    ss.run_sale_feed(ss.read_feed_stream(spark, src, 1), run)
    os.makedirs(f"{versions}/through=0/_temporary")  # a version that died before its first file
    _same(ss.current_sales(spark, base, run, versions), expected)
    last = ss.compact(spark, base, run, versions)
    # the newest version loses its end, as if its write had been cut short
    os.rename(f"{versions}/through={last}/_SUCCESS", f"{versions}/through={last}/_PARTLY")
    _same(ss.current_sales(spark, base, run, versions), expected)
    assert ss.compact(spark, base, run, versions) == last
    _same(ss.current_sales(spark, base, run, versions), expected)
    # a batch cut short is neither read nor folded in, and its replay counts
    os.makedirs(f"{scratch}/log/batch={last + 1}")
    assert ss.compact(spark, base, run, versions) is None
    _same(ss.current_sales(spark, base, run, versions), expected)
