"""Find benchmark text inside a training corpus and remove the documents that hold it.

Words are compared in lower case (A to Z) and without punctuation.  A window is
``window`` consecutive words of one benchmark item; an item with fewer words is one
window.  A training word is hit if it lies in any occurrence of a window.

Each task sorts the suffixes of its training texts, a slice at a time.  Every
suffix of the benchmark is then found in that order by binary search, one word
further at each step.  How long it can be followed gives the longest verbatim
match of each training word, and the places it ends up with are where it occurs.

The benchmark goes to the tasks in blocks of bounded size.  Most benchmarks are one
block; for a larger one the corpus is read once a block, and what was found before
travels with each row.  The corpus is never shuffled.

Null and empty texts have no words, in either table.  Repeated rows and keys and null
keys don't matter, as each document is judged by itself.  Items that share an id
count once; one without an id hits words but is not listed.  An empty benchmark hits
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.suffix_arrays import suffix_array
from civicframe.llm.text_arrays import Words, hash_words, text_slices
from civicframe.session import Workspace

WINDOW = 10
#: Benchmark text (about) that a task holds at a time.
BLOCK_BYTES = 16 << 20


def _lower_words(data: np.ndarray, borders: np.ndarray) -> Words:
    """Words of letters, digits and all characters beyond ASCII, in lower case."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    separates = np.ones(256, dtype=bool)
    for first, last in ("09", "az"):
        separates[ord(first) : ord(last) + 1] = False
    separates[0x80:] = False
    return hash_words(lower[data], borders, separates)


@dataclass
class Block:
    """Some benchmark items: their different words and, for each word, its place
    among those (``names``), its item's number, how many words of the item are
    left there and whether the item starts there; last, the words at which the
    suffixes start, in sorted order."""

    ids: list[str | None]
    vocabulary: np.ndarray
    names: np.ndarray
    item: np.ndarray
    left: np.ndarray
    starts: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None]) -> Block:
        data = "".join(t or "" for t in texts).encode()
        borders = np.cumsum([0, *(len((t or "").encode()) for t in texts)])
        words = _lower_words(np.frombuffer(data, dtype=np.uint8), borders)
        vocabulary, names = np.unique(words.hashes, return_inverse=True)
        item, place = words.text, np.arange(len(names))
        left = words.first[1:][item] - place
        return cls(ids, vocabulary, names, item, left, place == words.first[item], suffix_array(names, int(left.max(initial=1))).order)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a benchmark into blocks of about ``limit`` bytes, at least one block."""
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").encode())
        if size >= limit:
            yield Block.of(items, texts)
            items, texts, size = [], [], 0
    if items or not size:
        yield Block.of(items, texts)


def _bound(low: np.ndarray, high: np.ndarray, less: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Per search, the first place from ``low`` on that is not ``less``; ``high`` if all are."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        right = less(open_, middle)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def match_suffixes(words: Words, block: Block, window: int) -> tuple[np.ndarray, list[tuple[np.ndarray, int, np.ndarray]]]:
    """Search every suffix of a benchmark block among those of a slice of texts.

    Returns, per word, how many words from there on stand so in an item at most,
    and the windows found: the words where each starts, its length and its items.
    """
    at = np.minimum(np.searchsorted(block.vocabulary, words.hashes), max(0, len(block.vocabulary) - 1))
    known = np.flatnonzero(block.vocabulary[at] == words.hashes) if len(block.vocabulary) else at[:0]
    # a gap, which matches nothing, stands for words that the benchmark lacks and ends each text
    apart = np.append(True, (np.diff(known) > 1) | (np.diff(words.text[known]) > 0))[: len(known)]
    spot = np.arange(len(known)) + np.cumsum(apart)
    names = np.full(len(known) + int(apart.sum()) + 1, -1, dtype=np.int64)
    names[spot] = at[known]
    word = np.zeros(len(names), dtype=np.int64)
    word[spot] = known
    order = suffix_array(names, int(block.left.max(initial=1))).order

    test, depth, windows = block.order, 0, []
    low, high = np.zeros(len(test), dtype=np.int64), np.full(len(test), len(order))
    border = np.zeros(len(order) + 1, dtype=np.int64)
    while True:
        goes_on = block.left[test] > depth
        test, low, high = test[goes_on], low[goes_on], high[goes_on]
        if not len(test):
            break
        wanted = block.names[test + depth]
        low = _bound(low, high, lambda i, place: names[order[place] + depth] < wanted[i])
        high = _bound(low, high, lambda i, place: names[order[place] + depth] == wanted[i])
        found = low < high
        test, low, high = test[found], low[found], high[found]
        depth += 1
        begins, where = np.unique(low, return_index=True)  # suffixes that begin alike share their places
        border[begins] += 1
        border[high[where]] -= 1
        if depth <= window:
            picked = np.flatnonzero((depth == window) | (block.starts[test] & (block.left[test] == depth)))
            begins, where, group = np.unique(low[picked], return_index=True, return_inverse=True)
            items = block.item[test[picked]][np.argsort(group, kind="stable")]
            cuts = np.cumsum(np.bincount(group, minlength=1))[:-1]
            windows += [(word[order[a:b]], depth, np.unique(some)) for a, b, some in zip(begins, high[picked][where], np.split(items, cuts), strict=False)]
    length = np.zeros(len(names), dtype=np.int64)
    length[order] = np.cumsum(border[:-1])
    longest = np.zeros(len(words.hashes), dtype=np.int64)
    longest[known] = length[spot]
    return longest, windows


FOUND = {"n_words": "long", "n_hit": "long", "items": "array<string>", "longest": "long", "longest_at": "long", "hits": "binary"}


def _longest(length: np.ndarray, words: Words) -> dict[int, tuple[int, int]]:
    """For texts with a match: length and first word of the longest one."""
    filled = np.flatnonzero(np.diff(words.first))
    best = np.zeros(len(words.first) - 1, dtype=np.int64)
    if len(filled):
        best[filled] = np.maximum.reduceat(length, words.first[filled])
    at = np.flatnonzero((length == best[words.text]) & (length > 0))
    texts, where = np.unique(words.text[at], return_index=True)
    return dict(zip(texts.tolist(), zip(best[texts].tolist(), (at[where] - words.first[texts]).tolist(), strict=True), strict=True))


def _search(block: Block, window: int, carried: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, borders in text_slices(batch.column("text")):
                words = _lower_words(data, borders)
                length, windows = match_suffixes(words, block, window)
                change = np.zeros(len(length) + 1, dtype=np.int64)
                in_text: dict[int, list[np.ndarray]] = {}
                for places, size, items in windows:
                    change[places] += 1
                    np.subtract.at(change, places + size, 1)
                    for text in np.unique(words.text[places]).tolist():
                        in_text.setdefault(text, []).append(items)
                hit = np.cumsum(change[:-1]) > 0
                rows = batch.slice(row, stop - row)
                state = {name: rows.column(name).to_pylist() for name in FOUND}
                state["n_words"] = np.diff(words.first).tolist()
                for text, (size, at) in _longest(length, words).items():
                    if (-size, at) < (-state["longest"][text], state["longest_at"][text] or 0):
                        state["longest"][text], state["longest_at"][text] = size, at
                for text, items in in_text.items():
                    own = slice(words.first[text], words.first[text + 1])
                    hits = hit[own]
                    if state["hits"][text] is not None:
                        hits = hits | np.unpackbits(np.frombuffer(state["hits"][text], dtype=np.uint8), count=len(hits)).astype(bool)
                    state["n_hit"][text], state["hits"][text] = int(hits.sum()), np.packbits(hits).tobytes()
                    ids = {block.ids[i] for i in np.unique(np.concatenate(items)).tolist()} - {None}
                    state["items"][text] = sorted(ids.union(state["items"][text]))
                columns = [pa.array(values, rows.schema.field(name).type) for name, values in state.items()]
                yield pa.RecordBatch.from_arrays([rows.column("text"), *columns, *map(rows.column, carried)], names=["text", *FOUND, *carried])

    return run


def _searched(docs: DataFrame, benchmark: DataFrame, space: Workspace, text: str, item: str, item_text: str, window: int, carry: list[str], block_bytes: int) -> DataFrame:
    """Documents with what was found, and ``carry`` as ``carried_0`` and so on."""
    empty = {"n_words": F.lit(0), "n_hit": F.lit(0), "items": F.array(), "longest": F.lit(0), "longest_at": F.lit(None), "hits": F.lit(None)}
    carried = [f"carried_{i}" for i in range(len(carry))]
    rows = docs.select(F.col(text).alias("text"), *(empty[n].cast(t).alias(n) for n, t in FOUND.items()), *(F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)))
    for number, block in enumerate(benchmark_blocks(benchmark, item, item_text, block_bytes)):
        if number:
            rows = space.materialize(rows, "benchmark-matches")  # so that tasks hold one block at a time
        rows = rows.mapInArrow(_search(block, window, carried), rows.schema)
    return rows


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    space: Workspace,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    carry: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``docs``: the columns named in ``carry``, ``n_words``, ``n_hit``
    (words inside a window of the benchmark), ``items`` (ids of the items with such
    windows, as sorted strings), and ``longest`` and ``longest_at``, the length and
    first word of the longest verbatim match with any item (0 and null: none)."""
    rows = _searched(docs, benchmark, space, text, item, item_text, window, list(carry), block_bytes)
    return rows.select(*(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)), *(n for n in FOUND if n != "hits"))


def without_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, space: Workspace, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark, as they are."""
    rows = _searched(docs, benchmark, space, text, item, item_text, window, docs.columns, BLOCK_BYTES)
    return rows.filter("n_hit = 0").select(*(F.col(f"carried_{i}").alias(c) for i, c in enumerate(docs.columns)))
