"""Find text that repeats itself, such as a line or phrase said over and over.

A run is a stretch of words with a smallest period: words that many apart are the
same, and no neighbouring word goes on so.  A crawl's broken pages and looping
model outputs are full of them.

Every run ends in a square (the same words twice) whose first word differs from
the word after it.  Squares of that kind are read off the suffix array: where the
suffixes that share a prefix part into two sides, each suffix of the smaller side
looks for a partner on the other side, as many words on or back as the prefix is
long.  Turning a square back word by word, as long as it stays one, gives its run.

Texts are handled in slices of bounded size.  Null and empty texts have no words
and no runs.  Repeated rows and keys, null keys and further columns don't matter,
as every row is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.suffix_arrays import suffix_array
from civicframe.llm.text_arrays import hash_words, joined_words, mix, text_slices

#: A run has at least so many words and repeats its period so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _sides(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours in the suffix array with ``depth``
    words in common (the first and last border have -1): where the suffixes that
    share those words begin, and where the part right of the border ends."""
    begin, end = np.arange(-1, len(depth) - 1), np.arange(1, len(depth) + 1)
    inner = np.flatnonzero(depth > 0)
    open_ = inner
    while len(open_ := open_[depth[begin[open_]] >= depth[open_]]):
        begin[open_] = begin[begin[open_]]
    open_ = inner
    while len(open_ := open_[depth[end[open_]] > depth[open_]]):
        end[open_] = end[end[open_]]
    return begin, end


def find_runs(names: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of names (see
    ``suffix_arrays``), by start and then period.  ``least_repeats`` is 2 or more."""
    none = np.zeros(0, dtype=np.int64)
    if len(names) < 2:
        return none, none, none
    array = suffix_array(names)
    order, place = array.order, array.ranks[-1]  # all suffixes differ by now
    depth = np.zeros(len(names) + 1, dtype=np.int64)
    depth[[0, -1]] = -1
    near = np.flatnonzero(array.ranks[0][order[:-1]] == array.ranks[0][order[1:]])
    depth[near + 1] = array.shared(order[near], order[near + 1])
    begin, end = _sides(depth)
    border = np.flatnonzero(depth > 0)
    begin, end, depth = begin[border], end[border], depth[border]
    left = border - begin <= end - border  # the smaller side
    size = np.where(left, border - begin, end - border)
    low, high = np.where(left, border, begin), np.where(left, end, border)  # the other side
    of = np.repeat(np.arange(len(border)), size)
    within = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    word, period = order[np.where(left, begin, border)[of] + within], depth[of]
    squares = []
    for partner, start in ((word + period, word), (word - period, word - period)):
        there = np.flatnonzero((partner >= 0) & (partner < len(names)))
        at = place[partner[there]]
        there = there[(at >= low[of[there]]) & (at < high[of[there]])]
        squares.append((start[there], period[there]))
    start, period = (np.concatenate(parts) for parts in zip(*squares, strict=True))
    stop = start + 2 * period
    start = start - array.shared_before(start, start + period)
    length = stop - start
    long = length >= np.maximum(least_words, least_repeats * period)
    start, length, period = start[long], length[long], period[long]
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    # a run also has the multiples of its period; the smallest comes first
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _collapse(least_words: int, least_repeats: int, carried: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, borders in text_slices(batch.column(0)):
                words = hash_words(data, borders)
                salt = mix(np.arange(stop - row, dtype=np.uint64) + np.uint64(1))
                names = (mix(words.hashes ^ salt[words.text]) >> np.uint64(1)).view(np.int64)  # no name in two texts
                start, length, period = find_runs(names, least_words, least_repeats)
                change = np.zeros(len(names) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                keep = np.cumsum(change[:-1]) == 0
                own = np.searchsorted(words.first, start, side="right") - 1
                entries = pa.StructArray.from_arrays([pa.array(start - words.first[own]), pa.array(length), pa.array(period)], fields=list(RUN_TYPE.value_type))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(stop - row + 1)).astype(np.int32)), entries)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.diff(words.first)), runs, joined_words(words, borders, keep), *(batch.column(c).slice(row, stop - row) for c in carried)],
                    names=["n_words", "runs", "collapsed", *carried],
                )

    return run


def collapse_runs(docs: DataFrame, *, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``runs`` (first word from 0, length and
    period, in order) and ``collapsed``, the text's words joined by one space
    with each run cut to its first period.  Columns named in ``carry`` follow."""
    carried = [f"carried_{i}" for i in range(len(carry))]
    rows = docs.select(F.col(text).alias("text"), *(F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)))
    runs = F.lit(None).cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    schema = rows.select(F.lit(0).cast("long").alias("n_words"), runs.alias("runs"), F.lit("").alias("collapsed"), *carried).schema
    found = rows.mapInArrow(_collapse(least_words, least_repeats, carried), schema)
    return found.withColumnsRenamed(dict(zip(carried, carry, strict=True)))
