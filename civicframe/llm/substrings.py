"""Remove passages that already stand earlier in the corpus.

A window is ``window`` consecutive words of one document.  Every word is removed
that lies in a window whose words also start earlier: in a document with a
smaller key, or earlier in the same one.

Windows are found level by level.  The first level looks at runs of
``window // 2`` words.  Of the runs inside a window it takes the one with the
smallest hash, which is the same one wherever the window occurs; so about one
run in six is counted and no repeated window is missed.  Windows around runs
that occur once are out.  The others are extended to the full length and each
one's first document is found.  Both levels are aggregations that combine
before the shuffle, so a passage shared by a large part of the corpus costs a
row per task.

Runs are compared by 64-bit hashes: among n different windows about n**2 / 2**65
pairs are taken for equal.

Null and empty texts have no words and stay as they are.  Rows that share a key
count as one document's versions: none removes words from another.  A null key
ranks after all others.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.text_arrays import Words, hash_words, joined_words, mix, run_hashes, text_slices
from civicframe.session import Workspace

WINDOW = 20


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window: its first word, the word its smallest half-length run starts
    at, and that run's hash."""
    half = window // 2
    runs = run_hashes(words.hashes, half)
    n = max(0, len(words.hashes) - window + 1)
    least, at = runs[:n].copy(), np.zeros(n, dtype=np.int64)
    for step in range(1, window - half + 1):
        other = runs[step : step + n]
        less = other < least
        least[less] = other[less]
        at[less] = step
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    inside = np.flatnonzero(np.arange(n) + window <= last)
    return inside, inside + at[inside], least[inside]


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column of hashes, and how many each row has."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), counts


def _first_level(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                words = hash_words(data, borders)
                _, at, least = _anchors(words, window)
                at, where = np.unique(at, return_index=True)
                owner = np.searchsorted(words.first, at, side="right") - 1
                keys = batch.column(0).slice(row, end - row).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(least[where].view(np.int64)), keys], names=["run", "key"])

    return run


def _open_windows(words: Words, once: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that may be repeated: first words and hashes."""
    begins, _, least = _anchors(words, window)
    begins = begins[~np.isin(least, once)]
    return begins, run_hashes(words.hashes, window)[begins]


def _second_level(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                words = hash_words(data, borders)
                once, _ = _values(batch.column("once").slice(row, end - row))
                begins, hashes = _open_windows(words, once, window)
                owner = np.searchsorted(words.first, begins, side="right") - 1
                keys = batch.column(0).slice(row, end - row).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), keys], names=["run", "key"])

    return run


def _removal(window: int, carried: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                words = hash_words(data, borders)
                once, _ = _values(batch.column("once").slice(row, end - row))
                begins, hashes = _open_windows(words, once, window)
                # a window and its text in one value, so that texts don't mix
                salt = mix(np.arange(end - row, dtype=np.uint64) + np.uint64(1))
                own = mix(hashes ^ salt[np.searchsorted(words.first, begins, side="right") - 1])
                firsts, counts = _values(batch.column("first").slice(row, end - row))
                values, where = np.unique(own, return_index=True)
                original = where[np.isin(values, mix(firsts ^ np.repeat(salt, counts)))]
                begins = np.delete(begins, original)
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                change[begins] += 1
                change[begins + window] -= 1
                keep = np.cumsum(change[:-1]) == 0
                total = np.diff(words.first)
                kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(total), pa.array(total - kept), joined_words(words, borders, keep), *(batch.column(c).slice(row, end - row) for c in carried)],
                    names=["key", "n_words", "n_removed", "kept", *carried],
                )

    return run


def remove_repeats(docs: DataFrame, space: Workspace, *, key: str = "doc_id", text: str = "text", window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: its key, ``n_words``, ``n_removed`` and ``kept``, the
    words that stay, joined by one space.  ``key`` is an integer column.  Columns
    named in ``carry`` follow as they are."""
    carried = [f"carried_{i}" for i in range(len(carry))]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *(F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)))
    pairs = "run long, key long"

    # a null key becomes a pair of columns that joins without special cases
    slot = [F.coalesce("key", F.lit(0)).alias("slot"), F.col("key").isNull().alias("none")]

    def per_document(runs: DataFrame, name: str) -> DataFrame:
        return runs.select("run", *slot).groupBy("slot", "none").agg(F.collect_list("run").alias(name))

    def removal_inputs(frame: DataFrame, *lists: str) -> DataFrame:
        return frame.select("key", "text", *carried, *lists)

    counted = rows.select("key", "text").mapInArrow(_first_level(window), pairs).groupBy("run").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n"))
    once = space.materialize(per_document(counted.filter("n = 1"), "once"), "single-runs")

    # the texts are shuffled by key once; both uses below read that shuffle
    texts = rows.select("*", *slot).join(once, ["slot", "none"], "left")
    first = removal_inputs(texts, "once").mapInArrow(_second_level(window), pairs).groupBy("run").agg(F.min("key").alias("key"))
    marked = texts.join(per_document(first, "first"), ["slot", "none"], "left")
    schema = removal_inputs(marked).select("key", *(F.lit(0).cast("long").alias(n) for n in ("n_words", "n_removed")), F.lit("").alias("kept"), *carried).schema
    result = removal_inputs(marked, "once", "first").mapInArrow(_removal(window, carried), schema)
    return result.withColumnsRenamed({"key": key} | dict(zip(carried, carry, strict=True)))
