"""Score the quality of documents by attention over their passages.

A document is a bag of passages of 64 words.  Each passage is encoded as shares
of bytes and byte pairs and as measures of repetition and word length.  A gated
attention layer, learned from document labels alone, weighs the passages; the
score is read off the weighted mean of their representations (attention-based
multiple-instance learning), so one bad passage can decide about a long document.

A null or empty text, or one without words, has a single passage of zeros and is
scored like any other.  Repeated rows and keys each get a row; labels that are
null are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.text_arrays import hash_words, mix, text_slices
from civicframe.session import Workspace

PASSAGE_WORDS = 64
PAIR_BINS = 128
MEASURES = 6
FEATURES = 256 + PAIR_BINS + MEASURES
HIDDEN = 32
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 5000
#: Their passages, at most: 156 MB in a temporary file of the driver.
SAMPLE_PASSAGES = 100_000


def passages(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode all passages of consecutive texts: the matrix, and per text the
    first of its rows (with the end after the last)."""
    words = hash_words(data, borders)
    counts = np.diff(words.first)
    many = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(many)])
    n = int(first[-1])
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if not len(words.starts):
        return out, first
    text = words.text
    passage = first[text] + (np.arange(len(text)) - words.first[text]) // PASSAGE_WORDS
    begins = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    cuts = words.starts[begins]
    here = np.repeat(passage[begins], np.diff(np.append(cuts, len(data))))
    body = data[cuts[0] :].astype(np.int64)
    size = np.maximum(1, np.bincount(here, minlength=n))[:, None]
    out[:, :256] = np.bincount(here * 256 + body, minlength=n * 256).reshape(n, 256) / size
    pairs = (body[:-1] * 31 + body[1:] * 17) % PAIR_BINS
    out[:, 256 : 256 + PAIR_BINS] = np.bincount(here[:-1] * PAIR_BINS + pairs, minlength=n * PAIR_BINS).reshape(n, PAIR_BINS) / size
    out[:, : 256 + PAIR_BINS] = np.sqrt(out[:, : 256 + PAIR_BINS])

    in_passage = np.maximum(1, np.bincount(passage, minlength=n))
    own = np.unique(mix(words.hashes ^ mix(passage.astype(np.uint64))), return_index=True)[1]
    same = np.append((words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1]), False)
    length = words.ends - words.starts
    mean = np.bincount(passage, weights=length, minlength=n) / in_passage
    out[:, -MEASURES] = np.bincount(passage[own], minlength=n) / in_passage
    out[:, -MEASURES + 1] = np.bincount(passage, weights=same, minlength=n) / in_passage
    out[:, -MEASURES + 2] = np.log1p(mean)
    out[:, -MEASURES + 3] = np.log1p(np.sqrt(np.maximum(0, np.bincount(passage, weights=length**2, minlength=n) / in_passage - mean**2)))
    out[:, -MEASURES + 4] = np.log1p(in_passage)
    out[:, -MEASURES + 5] = np.log1p(np.repeat(counts, many))
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Gated attention over passages; ``parts`` are its weights."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, many = self.parts, first[:-1], np.diff(first)
        h = np.maximum(0, x @ w["encode"] + w["encode_bias"])
        t, s = np.tanh(h @ w["gate_a"]), _sigmoid(h @ w["gate_b"])
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), many))
        a = e / np.repeat(np.add.reduceat(e, starts), many)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["score_bias"][0])}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, first)["p"]

    def _gradient(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, many, f = self.parts, first[:-1], np.diff(first), self._forward(x, first)
        error = (f["p"] - y) / len(y)
        dz = np.repeat(error[:, None] * w["score"], many, axis=0)
        da = (f["h"] * dz).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), many))
        dg = de[:, None] * w["attend"]
        dt, ds = dg * f["s"] * (1 - f["t"] ** 2), dg * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ w["gate_a"].T + ds @ w["gate_b"].T) * (f["h"] > 0)
        return {
            "encode": x.T @ dh,
            "encode_bias": dh.sum(axis=0),
            "gate_a": f["h"].T @ dt,
            "gate_b": f["h"].T @ ds,
            "attend": (f["t"] * f["s"]).T @ de,
            "score": f["z"].T @ error,
            "score_bias": np.array([error.sum()]),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, *, epochs: int = 40, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Fit a model on documents' passages and their labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    n = max(1, sum(len(b) for b in bags))
    mean = sum((b.sum(axis=0, dtype=np.float64) for b in bags), np.zeros(FEATURES)) / n
    scale = np.sqrt(sum((((b - mean) ** 2).sum(axis=0) for b in bags), np.zeros(FEATURES)) / n) + 1e-2
    mean, scale = mean.astype(np.float32), scale.astype(np.float32)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "gate_a": (HIDDEN, HIDDEN), "gate_b": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    parts = {k: (rng.standard_normal(s) / np.sqrt(s[0]) if not k.endswith("bias") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    model = AttentionModel(mean, scale, parts)
    if not bags:
        return model
    first, second, step = {k: 0.0 for k in parts}, {k: 0.0 for k in parts}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        now = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
        for i in range(0, len(order), batch):
            some = order[i : i + batch]
            starts = np.concatenate([[0], np.cumsum([len(bags[j]) for j in some])])
            step += 1
            for k, g in model._gradient((np.concatenate([bags[j] for j in some]) - mean) / scale, starts, labels[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                parts[k] -= (now * (move + decay * parts[k])).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", usable: Column | None = None, sample: int = SAMPLE, sample_passages: int = SAMPLE_PASSAGES) -> AttentionModel:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of
    their key.  ``usable`` says which rows of ``labels`` may be learned from.

    Every passage of a document is learned from.  The sample's passages are stored,
    and documents come to the driver whole, in the order of that hash, until one
    doesn't fit into ``sample_passages`` any more.  There they lie in a temporary
    file, of which the fit reads some documents at a time.
    """
    chosen = labels.filter(F.col(label).isNotNull())
    chosen = chosen.filter(usable) if usable is not None else chosen
    chosen = chosen.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("key"), "key").limit(sample)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("key", "text", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                x, first = passages(data, borders)
                bags = [x[a:b].astype("<f4").tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row), pa.array(bags, pa.binary())], names=["key", "label", "bag"])

    kind = rows.schema["key"].dataType.simpleString()
    stored = Workspace(docs.sparkSession).materialize(rows.mapInArrow(encode, f"key {kind}, label double, bag binary"), "passages")
    fits = stored.filter(F.octet_length("bag") <= 4 * FEATURES * sample_passages)
    ends, known = [0], []
    with TemporaryFile() as file:
        for r in fits.orderBy(F.xxhash64("key"), "key", "label", "bag").toLocalIterator():
            end = ends[-1] + len(r["bag"]) // (4 * FEATURES)
            if end > sample_passages or len(known) == sample:
                break
            file.write(r["bag"])
            ends.append(end)
            known.append(r["label"])
        file.flush()
        rows = np.memmap(file, dtype="<f4", mode="r", shape=(ends[-1], FEATURES)).view(np.ndarray) if known else np.zeros((0, FEATURES), dtype=np.float32)
        return fit([rows[a:b] for a, b in pairwise(ends)], np.array(known, dtype=np.float32))


def score(docs: DataFrame, model: AttentionModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key and ``score``, from 0 to 1, higher for better texts."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(model.score(*passages(data, borders)).astype(np.float64))], names=["key", "score"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def keep(docs: DataFrame, model: AttentionModel, least: float, *, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(at)):
                yield batch.slice(row, end - row).filter(pa.array(model.score(*passages(data, borders)) >= least))

    return docs.mapInArrow(run, docs.schema)
