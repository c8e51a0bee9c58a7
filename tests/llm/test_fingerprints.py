import hashlib
import random

import numpy as np
import pyarrow as pa

from civicframe.llm import fingerprints as module
from civicframe.llm.fingerprints import fingerprint_edits, fingerprints, likeness, near_fingerprints
from civicframe.llm.queries import document_fingerprints
from civicframe.session import Workspace


def test_edits_follow_descending_keys(spark):
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(500)]
    rows = [(i * 7, " ".join(rng.choice(words) for _ in range(rng.randint(1, 300)))) for i in range(60)] + [(3, None), (4, ""), (5, rng.choice(words)), (1000, "😀" * 9001)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, part int").repartition(3)
    out = {r["doc_id"]: r for r in fingerprint_edits(docs, Workspace(spark)).collect()}
    order = sorted(((k, t or "") for k, t in rows), reverse=True)
    assert len(out) == len(order)
    for (key, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, other, following = fingerprints(pa.array([text, edited, after]))[:, None]
        assert out[key]["n_chars"] == len(text)
        assert out[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (out[key]["fingerprint"], out[key]["edited_fingerprint"]) == (own.tobytes().hex(), other.tobytes().hex())
        assert (out[key]["near_edited"], out[key]["near_next"]) == (likeness(own, other)[0], likeness(own, following)[0])
    assert fingerprint_edits(docs.limit(0), Workspace(spark)).count() == 0
    assert fingerprint_edits(docs.limit(1), Workspace(spark)).count() == 1


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    one, two = ([str(rng.random()) for _ in range(2000)] for _ in range(2))
    texts = [" ".join(one[:n] + two[n:]) for n in (0, 500, 1000, 1500, 2000)]
    prints = fingerprints(pa.array(texts))
    near = likeness(np.repeat(prints[-1:], 5, axis=0), prints)
    assert near[-1] == 1
    assert np.allclose(near, [0, 0.25, 0.5, 0.75, 1], atol=0.25)


def test_block_tables_find_all_within_the_radius(spark):
    rng = np.random.default_rng(3)
    prints = []
    for _ in range(30):
        base = rng.integers(0, 2, 128)
        for flips in (0, 0, 3, 6, 7, 9):
            near = base.copy()
            near[rng.choice(128, flips, replace=False)] ^= 1
            prints.append(near)
    prints = np.array(prints)
    rows = [(i, np.packbits(p).tobytes().hex()) for i, p in enumerate(prints)] + [(9999, None)]
    out = {r["doc_id"]: r["n_links"] for r in near_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint string"), Workspace(spark), radius=6, blocks=8).collect()}
    distance = (prints[:, None] != prints[None]).sum(axis=2)
    assert out == {i: int(n) - 1 for i, n in enumerate((distance <= 6).sum(axis=1))} | {9999: 0}


def test_near_copies_are_found(spark, monkeypatch):
    monkeypatch.setattr(module, "ROW_PRINTS", 10)  # several tables, some rows in parts
    rng = random.Random(4)
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        edited = list(words)
        for at in (20, 90, 160):  # 15 of 196 5-grams change: a similarity of 0.86
            edited[at] = "changed"
        texts += [" ".join(words), " ".join(edited)]
    prints = fingerprints(pa.array(texts))
    rows = [(i, p.tobytes().hex()) for i, p in enumerate(prints)]
    out = {r["doc_id"]: r for r in near_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint string"), Workspace(spark)).collect()}
    assert len(module.permuted_tables(module.RADIUS, len(rows))) > 1
    assert sum(out[i]["class_id"] == out[i + 1]["class_id"] == i for i in range(0, 600, 2)) >= 0.97 * 300
    assert sum(r["n_links"] for r in out.values()) <= 600


def test_fingerprints_of_repeated_and_missing_ids(spark, scratch):
    rows = [(1, "same text here"), (1, "same text here"), (1, "other words"), (None, "same text here"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    out = document_fingerprints(spark, scratch).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"], r["n_near"]) for r in out) == [("1", 11, 0), ("1", 14, 2), ("1", 14, 2), ("None", 0, 0), ("None", 14, 2)]
