"""Best-fit packing of token sequences, planned on a histogram of lengths.

The plan needs only how many pieces have each length.  Lengths are placed from
the longest down; a length goes to the sequences with the least free space that
still holds it, and to new ones when there are none.  Sequences filled alike
stay together as ranges, so the plan has a size that depends on the capacity
and not on the number of pieces.  Pieces then take their slots by their rank
among those of equal length.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civicframe.llm.tokens import encoder, text_runs
from civicframe.session import Workspace

def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit plan for ``counts`` pieces by length.

    Rows of (length, first rank, first sequence, offset): the pieces from that
    rank to the next row's of the same length lie at that offset of consecutive
    sequences.  Ordered by length and first rank.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: ranges of sequences
    slots: list[tuple[int, int, int, int]] = []
    opened = 0

    def fill(length: int, rank: int, first: int, n: int, times: int, space: int) -> int:
        """Put ``times`` pieces into each of ``n`` sequences with ``space`` left."""
        for i in range(times):
            slots.append((length, rank, first, capacity - space + i * length))
            rank += n
        free[space - times * length].append((first, n))
        return rank

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        rank, total = 0, counts[length]
        for space in [s for s in sorted(free) if s >= length]:
            times = space // length
            while rank < total and free[space]:
                first, n = free[space].pop()
                whole = min(n, (total - rank) // times)
                if whole:
                    rank = fill(length, rank, first, whole, times, space)
                    first, n = first + whole, n - whole
                if n and rank < total and total - rank < times:
                    rank = fill(length, rank, first, 1, total - rank, space)
                    first, n = first + 1, n - 1
                if n:
                    free[space].append((first, n))
        times = capacity // length
        whole, rest = divmod(total - rank, times)
        if whole:
            rank = fill(length, rank, opened, whole, times, capacity)
            opened += whole
        if rest:
            fill(length, rank, opened, 1, rest, capacity)
            opened += 1
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


def _counted(column: int, capacity: int) -> Callable:
    """Number the pieces of each length within a task, from 0 on, as ``_row``; the
    task's number ``_part`` is drawn anew, so it is unique among tasks that count.

    A length outside the plan gets no number; :func:`pack` reports it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = uuid.uuid4().int >> 65
        seen = np.zeros(capacity + 2, dtype=np.int64)
        for batch in batches:
            length = np.clip(batch.column(column).fill_null(0).to_numpy(zero_copy_only=False), 0, capacity + 1)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=len(seen))
            row = np.empty(len(length), dtype=np.int64)
            row[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part)), pa.array(row)], names=[*batch.schema.names, "_part", "_row"])

    return run


def _starts(stored: DataFrame) -> DataFrame:
    """Per task and length, the rank of the task's first piece of that length.

    One row for each task that has the length, so a common length is as many rows as
    the data have tasks, and no piece moves."""
    counts = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(F.col("length").alias("_of"), F.col("_part").alias("_from"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))


SLOT = "_length long, _first long, _next long, _sequence long, _offset long"


def _slots(plan: np.ndarray, counts: dict[int, int]) -> list[list[int]]:
    """The plan's rows, each with the rank at which the next one of its length begins."""
    length, first = plan[:, 0], plan[:, 1]
    last = np.append(length[1:] != length[:-1], True)[: len(plan)]
    following = np.where(last, [counts[n] for n in length.tolist()], np.append(first[1:], 0)[: len(plan)])
    return np.column_stack([length, first, following, plan[:, 2:]]).tolist()


def _packed(numbered: DataFrame, capacity: int, space: Workspace) -> DataFrame:
    """Place pieces that :func:`_counted` has numbered.  They are stored once, since
    counting and placing must see the same rows.  The plan, whose size the capacity
    bounds, is broadcast; pieces move only if the starts of their ranks are too many
    for that."""
    stored = space.materialize(numbered, "pieces")
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}  # a row for each length at most
    if wrong := [n for n in counts if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"lengths must lie between 1 and {capacity}, not {wrong[:5]}")
    slots = F.broadcast(space.spark.createDataFrame(_slots(plan_slots(counts, capacity), counts), SLOT))
    starts = space.materialize(_starts(stored), "starts")  # stored, its size is known: Spark broadcasts it only when small
    ranked = stored.join(starts, (F.col("length") == F.col("_of")) & (F.col("_part") == F.col("_from"))).withColumn("_rank", F.col("_start") + F.col("_row"))
    placed = ranked.join(slots, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_next")))
    names = [f"`{c}`" for c in stored.columns if c not in ("_part", "_row")]
    return placed.select(*names, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset"))


def pack(pieces: DataFrame, capacity: int, space: Workspace) -> DataFrame:
    """Pack pieces into as few sequences of ``capacity`` tokens as best fit finds.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` (others are an
    error).  Returns its rows with ``sequence_id`` and ``offset``, which replace
    columns of those names.  Repeated rows each get a place; an empty table gives
    an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    count = _counted(pieces.columns.index("length"), capacity)
    return _packed(pieces.mapInArrow(count, _numbered_schema(pieces)), capacity, space)


def _numbered_schema(pieces: DataFrame) -> StructType:
    return StructType([*pieces.schema.fields, StructField("_part", LongType()), StructField("_row", LongType())])


def pack_documents(docs: DataFrame, definition: str, capacity: int, space: Workspace, *, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`pack` the :func:`token_pieces` of documents.  The worker that encodes a
    text also numbers its pieces, so the ids pass through Python once."""
    pieces = token_pieces(docs, definition, capacity, end_id=end_id, key=key, text=text)
    encode, count = _encoded(definition, capacity, end_id), _counted(pieces.columns.index("length"), capacity)
    numbered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(lambda batches: count(encode(batches)), _numbered_schema(pieces.withColumnRenamed(key, "key")))
    return _packed(numbered.withColumnRenamed("key", key), capacity, space)


def _encoded(definition: str, capacity: int, end_id: int) -> Callable:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch in batches:
            for keys, texts in text_runs(batch):
                owner, start, ids = [], [], []
                for i, raw in enumerate(coder.encode_all(texts)):
                    raw += end
                    for at in range(0, len(raw), 4 * capacity):
                        owner.append(i)
                        start.append(at // 4)
                        ids.append(raw[at : at + 4 * capacity])
                begin = np.array(start, dtype=np.int64)
                columns = [keys.take(pa.array(owner, pa.int64())), pa.array((begin // capacity).astype(np.int32)), pa.array(begin), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, definition: str, capacity: int, *, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of at
    most ``capacity``: the key, piece (from 0), start (ids of the document
    before it), length, ids (little-endian unsigned 32-bit integers).

    A null text counts as empty and gives a piece of the end id alone; a null key
    stays null.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(_encoded(definition, capacity, end_id), schema).withColumnRenamed("key", key)
