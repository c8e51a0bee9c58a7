"""Byte-level BPE over whole texts, long ones in parallel parts.

Texts of up to ``part_chars`` code points are encoded where they lie.  A longer
one is cut into parts that are dealt out to all tasks; their ids then meet and
are concatenated as a tree: neighbouring parts join first, then the joined
ones.  At each join a window of ids around the border is encoded again and
grows until its outer quarters equal what both sides already had, so the result
is that of encoding the text in one piece, also where the text has no space to
cut at.

Results hold one row per input row: a null text counts as empty, repeated rows
and keys stay, other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicframe.llm.tokens import TextEncoder, encoder, text_runs

PART_CHARS = 32_768
#: Ids on each side of a join in its first window.
WINDOW = 32


def _window(encoder_: TextEncoder, left: np.ndarray, right: np.ndarray, size: int) -> tuple[int, int, bytes]:
    """About ``size`` ids on each side of a border: how many, and their bytes.
    Grows to where characters begin and end."""
    before, after = min(size, len(left)), min(size, len(right))
    while before < len(left) and 0x80 <= encoder_.piece(left[-before])[0] < 0xC0:
        before += 1
    while after < len(right) and 0x80 <= encoder_.piece(right[after])[0] < 0xC0:
        after += 1
    return before, after, encoder_.raw(np.concatenate([left[len(left) - before :], right[:after]]))


def join_ids(encoder_: TextEncoder, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of two texts written one after the other, from the ids of each."""
    size = WINDOW
    while True:
        before, after, raw = _window(encoder_, left, right, size)
        new = np.frombuffer(encoder_.encode_whole(raw.decode("utf-8")), dtype="<u4")
        same = size // 4
        head = before == len(left) or np.array_equal(new[:same], left[len(left) - before :][:same])
        tail = after == len(right) or np.array_equal(new[-same:], right[:after][-same:])
        if head and tail:
            return np.concatenate([left[: len(left) - before], new, right[after:]])
        size *= 2


def join_tree(encoder_: TextEncoder, parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate the ids of consecutive parts pairwise, level by level."""
    while len(parts) > 1:
        parts = [join_ids(encoder_, *parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def _encoded(definition: str, decoded: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            for keys, texts in text_runs(batch):
                ids = list(coder.encode_all(texts))
                columns = [keys, pa.array(ids, pa.binary())] + [pa.array(map(coder.decode, ids), pa.string())] * decoded
                yield pa.RecordBatch.from_arrays(columns, names=["key", "ids", "decoded"][: len(columns)])

    return run


def _parts(part_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in text_runs(batch):
                for key, text in zip(keys, texts, strict=True):
                    parts = [text[i : i + part_chars] for i in range(0, len(text), part_chars)]
                    name = hashlib.blake2b(text.encode(), digest_size=16).digest()
                    columns = [pa.array([key.as_py()] * len(parts), keys.type), pa.array([name] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "name", "part", "text"])

    return run


def encode_texts(docs: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", decoded: bool = False, part_chars: int = PART_CHARS) -> DataFrame:
    """Ids of every text: columns ``key``, ``ids`` (little-endian unsigned
    32-bit integers) and, if asked for, ``decoded``, the text read back from
    them.

    ``definition`` is the content of a byte-level BPE file of the tokenizers
    library.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_field = T.StructField("key", rows.schema["key"].dataType)
    fields = [T.StructField("ids", T.BinaryType())] + [T.StructField("decoded", T.StringType())] * decoded
    is_long = F.coalesce(F.length("text"), F.lit(0)) > part_chars

    short = rows.filter(~is_long).mapInArrow(_encoded(definition, decoded), T.StructType([key_field, *fields]))

    part_fields = [key_field, T.StructField("name", T.BinaryType()), T.StructField("part", T.IntegerType())]
    parts = rows.filter(is_long).mapInArrow(_parts(part_chars), T.StructType([*part_fields, T.StructField("text", T.StringType())]))

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            for first in range(0, len(batch), 64):
                some = batch.slice(first, 64)
                ids = pa.array(coder.encode_all(some.column(3).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns[:3], ids], names=["key", "name", "part", "ids"])

    def join_parts(group: pd.DataFrame) -> pd.DataFrame:
        coder = encoder(definition)
        copies = int((group["part"] == 0).sum())  # repeated rows bring each part as often
        parts = group.drop_duplicates("part").sort_values("part")["ids"]
        ids = join_tree(coder, [np.frombuffer(p, dtype="<u4") for p in parts]).tobytes()
        out = {"key": [group["key"].iloc[0]] * copies, "ids": [ids] * copies}
        return pd.DataFrame(out | ({"decoded": [coder.decode(ids)] * copies} if decoded else {}))

    encoded = parts.repartition("key", "name", "part").mapInArrow(encode_parts, T.StructType([*part_fields, fields[0]]))
    joined = encoded.groupBy("key", "name").applyInPandas(join_parts, T.StructType([key_field, *fields]))
    return short.unionByName(joined).withColumnRenamed("key", key)
