"""Vectorized word hashing over Arrow text columns.

Tasks that look at every word of a corpus work on the UTF-8 buffer of an Arrow
batch with numpy: word borders, a 64-bit hash per word and per run of words,
without a Python object for any word.  Batches are cut into slices of bounded
size, so memory does not depend on how long the batch's texts are (one text is
the least that is held).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: What separates words: the space and the control characters tab to carriage return.
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

_STEP = np.uint64(0x9E3779B97F4A7C13)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


@cache
def _space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(SPACE_BYTES, dtype=np.uint8)] = True
    return table


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(int(_STEP), -1, 2**64)
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, dtype=np.uint64)]), dtype=np.uint64) for base in (int(_STEP), inverse)]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """The words of consecutive texts: byte borders in ``data``, hashes, and
    for text ``i`` the range ``first[i]:first[i + 1]`` of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Per word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``limit`` bytes.

    Yields first row, end row, the UTF-8 bytes and the texts' borders in them.
    Null texts count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, borders: np.ndarray, separates: np.ndarray | None = None) -> Words:
    """Find and hash the words of the texts that ``borders`` cuts ``data`` into.
    ``separates`` says of each byte value whether it stands between words
    (default: the bytes of ``SPACE_BYTES``)."""
    n = len(data)
    inside = np.empty(n + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not((_space_table() if separates is None else separates)[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = borders[1:-1][(borders[1:-1] > 0) & (borders[1:-1] < n)]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverses = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, borders))


def joined_words(words: Words, borders: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Per text, its kept words joined by one space."""
    starts, ends, owner = words.starts[keep], words.ends[keep], words.text[keep]
    data = np.append(words.data, np.uint8(0x20))
    more = np.append(owner[1:] == owner[:-1], False)[: len(owner)]  # another kept word follows in the text
    data[ends[more]] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(taken)])[borders].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def double_runs(runs: np.ndarray, length: int, distance: int | None = None) -> np.ndarray:
    """From the hashes of runs of ``length`` words at each word, those of the
    runs made of one such run and another that starts ``distance`` words on
    (default: right after it).  The result is shorter by ``distance``."""
    step = length if distance is None else distance
    if len(runs) <= step:
        return runs[:0]
    return mix(runs[:-step] * _ODD + (runs[step:] ^ _STEP))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, built by doubling; the
    last ``length - 1`` words start no run.  Runs may span texts: callers mask
    those that cross a border."""
    runs, have = words, 1
    while have < length:
        step = min(have, length - have)
        runs, have = double_runs(runs, have, step), have + step
    return runs
