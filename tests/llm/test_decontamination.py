import re

import numpy as np
import pytest

from civicframe.llm.decontamination import find_benchmark_text, without_benchmark_text
from civicframe.session import Workspace


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, benchmark, window):
    words, hit, items, longest = words_of(text), set(), set(), (0, 0)
    for item, content in benchmark:
        other = words_of(content)
        size = min(window, len(other))
        for i in range(len(other) - size + 1 if other else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == other[i : i + size]:
                    hit |= set(range(p, p + size))
                    items |= {str(item)} if item is not None else set()
        for i in range(len(other)):
            for p in range(len(words)):
                n = 0
                while i + n < len(other) and p + n < len(words) and words[p + n] == other[i + n]:
                    n += 1
                longest = max(longest, (n, -p))
    return len(words), len(hit), sorted(items), longest[0], -longest[1] if longest[0] else None


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)

    def made(n):
        return " ".join(rng.choice(["One", "two,", "Three", "ÄÖ", "5"], n))

    benchmark = [(i, made(int(rng.integers(1, 14)))) for i in range(30)] + [(3, made(6)), (None, made(7)), (40, None), (41, ""), (42, "?!"), (43, "One"), (44, "nowhere else")]
    docs = [(i % 20 or None, made(int(rng.integers(0, 40)))) for i in range(60)]
    docs += [(90, None), (91, ""), (92, "..."), (93, "absent words only"), (94, benchmark[5][1] + " x " + benchmark[6][1]), (94, benchmark[5][1]), (95, "one " * 2000)]
    return docs, benchmark


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_plain_search(spark, tables, block_bytes):
    docs, benchmark = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    for window in (4, 10):
        found = find_benchmark_text(frame, items, Workspace(spark), window=window, carry=("doc_id", "text"), block_bytes=block_bytes)
        rows = found.collect()
        assert len(rows) == len(docs)
        for row in rows:
            if len(row["text"] or "") < 1000:
                assert tuple(row)[2:] == expected(row["text"], benchmark, window)


def test_hit_documents_are_removed_whole(spark, tables):
    docs, benchmark = tables[0][:-1], tables[1]
    frame = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, n_hit long")
    long_items = [b for b in benchmark if len(words_of(b[1])) >= 4]
    clean = without_benchmark_text(frame, spark.createDataFrame(long_items, "item_id long, text string"), Workspace(spark), window=4)
    assert clean.columns == frame.columns
    kept = {r["n_hit"] for r in clean.collect()}
    assert kept == {i for i, d in enumerate(docs) if not expected(d[1], long_items, 4)[1]}


def test_an_empty_benchmark_hits_nothing(spark, tables):
    frame = spark.createDataFrame(tables[0], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    rows = find_benchmark_text(frame, none, Workspace(spark)).collect()
    assert len(rows) == len(tables[0]) and {r["n_hit"] for r in rows} == {0}
    assert find_benchmark_text(frame.limit(0), none, Workspace(spark)).count() == 0
