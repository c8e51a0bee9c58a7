import random

import numpy as np
import pytest

from civicframe.llm.id_store import KeyIndex, arrow_uri, lookup, read_store, shared_uri, write_store
from civicframe.llm.tokens import TextEncoder, tokenizer_file


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 20000])
def test_index_is_minimal_and_knows_its_keys(n):
    keys = np.random.default_rng(n).permutation(np.arange(-n, n, dtype=np.int64))[:n]
    index = KeyIndex.from_bytes(KeyIndex.build(keys, np.arange(n), np.arange(n) + 5).to_bytes())
    found, start, end = index.find(keys)
    assert found.all() and np.array_equal(start, np.arange(n)) and np.array_equal(end, start + 5)
    assert len(index.entries) == n
    assert index.find(np.arange(10**12, 10**12 + 5000))[0].sum() <= 1


def test_store_gives_back_every_document(spark, scratch):
    rng = random.Random(6)
    definition = tokenizer_file("word_bpe_49k.json")
    rows = [(i * 3 - 100, " ".join(rng.choice(["one", "Two,", "été", "3"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(5000, None), (5001, ""), (None, "no key"), (5002, "twice"), (5002, "twice")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(4)
    write_store(docs, definition, f"{scratch}/store", end_id=1)
    coder = TextEncoder(definition)
    expected, at = {}, 0
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = coder.encode_whole(text or "") + b"\1\0\0\0"
        start, before = expected.get(key, (at, b""))
        expected[key] = (start, before + ids)
        at += len(ids) // 4
    out = {r["key"]: (r["start"], bytes(r["ids"])) for r in read_store(spark, f"{scratch}/store").collect()}
    assert out == expected
    some = lookup(spark, f"{scratch}/store", [-100, 5002, 7, None])
    assert {k: v.tobytes() for k, v in some.items()} == {k: expected[k][1] for k in (-100, 5002, None)}


def test_empty_store(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_store(docs, tokenizer_file("word_bpe_49k.json"), f"{scratch}/store", end_id=1)
    assert read_store(spark, f"{scratch}/store").count() == 0
    assert lookup(spark, f"{scratch}/store", [1]) == {}


def test_paths_are_those_of_spark(spark):
    assert arrow_uri("s3a://bucket/store") == "s3://bucket/store"
    assert arrow_uri("hdfs://host:8020/store") == "hdfs://host:8020/store"
    assert shared_uri(spark, "/data/store") == shared_uri(spark, "file:/data/store") == "file:///data/store"


def test_a_path_without_scheme_lies_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./data", "file:///data")
    try:
        assert shared_uri(spark, "/data/store") == "viewfs://cluster/data/store"
    finally:
        conf.set("fs.defaultFS", before)
        conf.unset("fs.viewfs.mounttable.cluster.link./data")
