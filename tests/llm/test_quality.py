import os
import tracemalloc
import zlib

import numpy as np
from pyspark.sql import functions as F

from civicframe.llm import quality
from tests.conftest import data_dir


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    bags = [rng.standard_normal((n, quality.FEATURES)).astype(np.float32) for n in (1, 3, 5)]
    y = np.array([0, 1, 1], dtype=np.float32)
    model = quality.fit(bags, y, epochs=1)
    model.parts = {k: v.astype(np.float64) for k, v in model.parts.items()}
    x, first = np.concatenate(bags).astype(np.float64), np.array([0, 1, 4, 9])
    loss = lambda: -np.mean(np.where(y == 1, np.log(p := model._forward(x, first)["p"]), np.log(1 - p)))
    for name, gradient in model._gradient(x, first, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, step = model.parts[name][at], 1e-5
        model.parts[name][at] = old + step
        up = loss()
        model.parts[name][at] = old - step
        down = loss()
        model.parts[name][at] = old
        assert np.isclose(gradient[at], (up - down) / (2 * step), rtol=1e-3, atol=1e-7), name


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels, usable=~held)
    rows = quality.score(docs, model).join(labels.filter(held), "doc_id").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    good, bad = (np.array([r["score"] for r in rows if r["quality"] == q]) for q in (1, 0))
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.95


def test_odd_texts_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "fine words here", 0), (2, None, 0), (3, "", 0), (4, " \n", 0), (4, "x " * 90000, 0), (None, "y", 0)], "doc_id long, text string, score int")
    model = quality.train(docs, labels)
    rows = quality.score(docs, model).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (2, 3)}) == 1
    unlearned = quality.train(docs.limit(0), labels)
    assert quality.score(docs, unlearned).count() == 6
    assert quality.score(docs.limit(0), model).count() == 0


def test_every_passage_of_a_long_document_is_learned_from(spark, monkeypatch):
    texts = {1: " ".join(f"w{i}" for i in range(10_000)), 2: "a short one", 3: "word " * 200}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "fit", lambda bags, known: seen.append(sorted((len(b), float(y)) for b, y in zip(bags, known, strict=True))))
    quality.train(docs, labels)
    quality.train(docs, labels, sample_passages=5)
    assert seen[0] == [(1, 0.0), (4, 0.0), (157, 1.0)]
    assert seen[1] == [(1, 0.0), (4, 0.0)]  # the long one is left out whole


def test_the_sample_stays_out_of_memory(spark, monkeypatch):
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(64 * 40)), i % 2) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int").repartition(40)
    seen = []
    monkeypatch.setattr(quality, "fit", lambda bags, labels: seen.append((tracemalloc.get_traced_memory()[0], sum(b.nbytes for b in bags), float(labels.sum()), np.concatenate(bags[:3]))))
    del texts
    tracemalloc.start()
    try:
        quality.train(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    finally:
        tracemalloc.stop()
    (held, sample, good, first), = seen
    assert sample == 400 * 40 * quality.FEATURES * 4 and good == 200
    assert held < sample / 4
    assert np.allclose((first[:, :256] ** 2).sum(axis=1), 1, atol=1e-3)
