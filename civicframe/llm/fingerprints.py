"""SimHash fingerprints of documents, and those near one another.

Every word 5-gram of a text is hashed to 128 bits and votes on each bit, as often
as it occurs; the majority makes the fingerprint.  The share of bits in which two
fingerprints differ grows with the angle between their texts' 5-gram counts, so
its cosine estimates how alike the texts are.

Fingerprints within a Hamming radius are found with permuted block tables: the
bits are permuted and cut into blocks, and each block is the key of a table.
Fingerprints that share a row of a table are compared, and those within the radius
are connected.  Near copies differ in some twenty bits, so blocks are as short as
the number of fingerprints allows, and there are as many tables as pairs at the
very radius need to meet with the wanted recall.

Null and empty texts, and those without words, have the fingerprint of no votes:
all zeros.  Repeated rows and keys each give a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.graph import labelled, links_inside, tie
from civicframe.llm.jaccard import SIMILARITY, ngrams
from civicframe.llm.text_arrays import hash_words, mix, text_slices
from civicframe.llm.tokens import text_runs
from civicframe.operators.components import connected_components
from civicframe.session import Workspace

BYTES = 16
RECALL = 0.99
#: About so many fingerprints share a row of a table; twice as many are split.
ROW_PRINTS = 8192
_TEXTS_AT_ONCE = 256
_VOTES = 2.0 * ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1) - 1


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of bytes."""
    out = np.zeros((len(texts), BYTES), dtype=np.uint8)
    for row, end, data, borders in text_slices(texts):
        owner, hashes = ngrams(hash_words(data, borders))
        halves = np.stack([hashes, mix(hashes + np.uint64(1))], axis=1).view(np.uint8)
        for first in range(0, end - row, _TEXTS_AT_ONCE):
            last = min(first + _TEXTS_AT_ONCE, end - row)
            a, b = np.searchsorted(owner, [first, last])
            # how often each byte value stands at each place, by text
            cell = ((owner[a:b, None] - first) * BYTES + np.arange(BYTES)) * 256 + halves[a:b]
            counts = np.bincount(cell.reshape(-1), minlength=(last - first) * BYTES * 256)
            votes = counts.reshape(-1, 256).astype(np.float64) @ _VOTES
            out[row + first : row + last] = np.packbits(votes > 0, axis=1).reshape(-1, BYTES)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the 5-gram counts behind fingerprints, 0 to 1."""
    differing = np.unpackbits(a ^ b, axis=1).sum(axis=1, dtype=np.int64)
    return np.where(differing == 0, 1.0, np.maximum(0.0, np.cos(np.pi * differing / (8 * BYTES))))


def radius_of(similarity: float) -> int:
    """In how many bits texts may differ whose sets of 5-grams have that Jaccard
    similarity: two standard deviations more than such texts do on average."""
    share = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return math.ceil(8 * BYTES * share + 2 * math.sqrt(8 * BYTES * share * (1 - share)))


RADIUS = radius_of(SIMILARITY)


def block_tables(radius: int, blocks: int) -> list[np.ndarray]:
    """The key bits of tables that miss no pair: every choice of so many even
    blocks as stay the same when each differing bit falls into another one."""
    if not radius < blocks or (8 * BYTES) % blocks:
        raise ValueError("blocks must be more than the radius and divide the fingerprint evenly")
    cut = np.arange(8 * BYTES).reshape(blocks, -1)
    return [cut[list(chosen)].reshape(-1) for chosen in combinations(range(blocks), blocks - radius)]


def permuted_tables(radius: int, prints: int, recall: float = RECALL) -> list[np.ndarray]:
    """The key bits of tables for so many fingerprints, in one of which a pair that
    differs in ``radius`` bits meets with the wanted probability."""
    width = math.ceil(math.log2(max(1, prints / ROW_PRINTS)))
    if not width:
        return [np.arange(0)]
    meet = math.comb(8 * BYTES - radius, width) / math.comb(8 * BYTES, width)
    wanted = math.ceil(math.log(1 - recall) / math.log(1 - meet))
    rng, tables = np.random.default_rng(7), []
    while len(tables) < wanted:
        order = rng.permutation(8 * BYTES)
        tables += [order[i : i + width] for i in range(0, 8 * BYTES - width + 1, width)]
    return tables[:wanted]


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _compared(keys: pa.Array, texts: list[str], prints: np.ndarray, following: list[str], following_prints: np.ndarray) -> list[pa.Array]:
    """Result columns of texts whose next document is known."""
    edited = pa.array([t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following, strict=True)], pa.string())
    edited_prints = fingerprints(edited)
    return [keys, pa.array([len(t) for t in texts], pa.int64()), _binary(prints), edited, _binary(edited_prints), pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, following_prints))]


_RESULT = ["key", "n_chars", "fingerprint", "edited", "edited_fingerprint", "near_edited", "near_next"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next of its partition.  The last one waits:
    its row holds its text; the first row's text is given too, for the partition
    before it."""
    part = TaskContext.get().partitionId()
    names = [*_RESULT, "part", "first_text", "last_text"]
    kinds = None

    def rows(columns: list[pa.Array], first: str | None, last: str | None) -> pa.RecordBatch:
        n = len(columns[0])
        columns = [*columns, pa.array([part] * n, pa.int32()), pa.array([first] + [None] * (n - 1), pa.string()), pa.array([None] * (n - 1) + [last], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    held_key, held, held_print, first = None, None, None, None
    for batch in batches:
        for keys, texts in text_runs(batch):
            prints = fingerprints(pa.array(texts, pa.string()))
            if held is None:
                first = texts[0]
            else:
                keys, texts, prints = pa.concat_arrays([held_key, keys]), [held, *texts], np.concatenate([held_print, prints])
            if len(texts) > 1:
                columns = _compared(keys.slice(0, len(texts) - 1), texts[:-1], prints[:-1], texts[1:], prints[1:])
                kinds = [c.type for c in columns]
                yield rows(columns, first, None)
                first = None
            held_key, held, held_print = keys.slice(len(texts) - 1), texts[-1], prints[-1:]
    if held is not None:
        empty = [pa.nulls(1, kind) for kind in (kinds or [held_key.type, pa.int64(), pa.binary(), pa.string(), pa.binary(), pa.float64(), pa.float64()])]
        yield rows([held_key, pa.array([len(held)], pa.int64()), _binary(held_print), *empty[3:]], first, held)


def fingerprint_edits(docs: DataFrame, space: Workspace, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last half is
    replaced by the beginning of the next document in descending order of
    ``key`` (after the last: the first), to see how far an edit moves it.

    Columns: the key, n_chars, fingerprint, edited_sha256, edited_fingerprint,
    near_edited and near_next (likeness with the edited text's fingerprint and
    the next document's).  The texts are shuffled once, by ranges of the key; only
    those at the partitions' ends are handled apart.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.col("key").desc()).sortWithinPartitions(F.col("key").desc(), F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    fields = f"key {kind}, n_chars long, fingerprint binary, edited string, edited_fingerprint binary, near_edited double, near_next double"
    shown = ["key", "n_chars", F.lower(F.hex("fingerprint")).alias("fingerprint"), F.sha2("edited", 256).alias("edited_sha256"), F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next"]
    stored = space.materialize(ordered.mapInArrow(_neighbours, f"{fields}, part int, first_text string, last_text string").select(*shown, "part", "first_text", "last_text"), "fingerprints")

    # a row for each partition; its last text is followed by the first of the next one that has rows
    parts = sorted(r["part"] for r in stored.filter("first_text IS NOT NULL").select("part").collect())
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int")
    heads = stored.filter("first_text IS NOT NULL").select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    ends = stored.filter("last_text IS NOT NULL").join(following, "part").join(heads, "next_part").select("key", "last_text", "next_text")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, after = batch.column(1), batch.column(2)
            yield pa.RecordBatch.from_arrays(_compared(batch.column(0), texts.to_pylist(), fingerprints(texts), after.to_pylist(), fingerprints(after)), names=_RESULT)

    names = ["key", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"]
    done = stored.filter("last_text IS NULL").select(*names)
    return done.unionByName(ends.mapInArrow(finish, fields).select(*shown)).withColumnRenamed("key", key)


def _entries(tables: list[np.ndarray]) -> Callable:
    """Rows (entry, node, bits), one for each table."""
    factors = np.random.default_rng(8).integers(0, 2**63, 8 * BYTES, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unpackbits(_rows(batch.column(1)), axis=1)
            for number, chosen in enumerate(tables):
                entry = mix(bits[:, chosen].astype(np.uint64) @ factors[chosen] + np.uint64(number))
                yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), *batch.columns], names=["entry", "node", "bits"])

    return run


def _rows(prints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(prints.to_pylist()), dtype=np.uint8).reshape(-1, BYTES)


def _signs(prints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Bits as 1 and -1: the product of two rows is 128 less twice their distance."""
    return 2 * np.unpackbits(_rows(prints), axis=1).astype(np.float32) - 1


def _linked(nodes: DataFrame, tables: list[np.ndarray], radius: int, space: Workspace) -> DataFrame:
    """Links (node, root) that connect the fingerprints within the radius which
    share a row of a table.  Very common rows are compared part by part."""
    entries = nodes.select("node", "bits").mapInArrow(_entries(tables), "entry long, node long, bits binary")
    common = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 2 * ROW_PRINTS)
    common = space.materialize(common.select("entry", F.ceil(F.col("n") / ROW_PRINTS).cast("int").alias("parts")), "common")
    dealt = entries.join(common, "entry", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = dealt.select(F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", "bits")
    least = 8 * BYTES - 2 * radius

    def links(table: pa.Table) -> pa.Table:
        signs, node = _signs(table["bits"]), table["node"].to_numpy()
        label = np.arange(len(node))
        for first in range(0, len(node), _TEXTS_AT_ONCE):
            a, b = np.nonzero(signs[first : first + _TEXTS_AT_ONCE] @ signs[first:].T >= least)
            apart = label[a + first] != label[b + first]
            label = tie(label, a[apart] + first, b[apart] + first)
        tied = label != np.arange(len(node))
        return pa.table({"node": node[tied], "root": node[label[tied]]})

    return placed.groupBy("group").applyInArrow(links, "node long, root long")


def near_fingerprints(prints: DataFrame, space: Workspace, *, key: str = "doc_id", fingerprint: str = "fingerprint", radius: int = RADIUS, blocks: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row: the key, ``class_id`` (smallest key connected by near
    fingerprints) and ``n_links``, how many other rows lie within ``radius`` bits.
    Columns named in ``carry`` follow as they are.

    ``fingerprint`` is hexadecimal.  For a small radius ``blocks`` may be given: the
    fingerprint is cut into so many, more than ``radius``, and no pair is missed.
    """
    carried = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = prints.select(F.col(key).cast("long").alias("key"), F.col(fingerprint).alias("print"), *(F.col(c).alias(n) for n, c in carried.items())).withColumn("node", F.when(F.col("print").isNotNull(), F.xxhash64("print")))
    nodes = rows.filter("node IS NOT NULL").groupBy("node", "print").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
    nodes = space.materialize(nodes.select("node", F.unhex("print").alias("bits"), "key", "copies"), "prints")
    tables = block_tables(radius, blocks) if blocks else permuted_tables(radius, nodes.count())
    candidates = connected_components(_linked(nodes, tables, radius, space), space)

    def near(table: pa.Table) -> np.ndarray:
        signs = _signs(table["bits"])
        return signs @ signs.T >= 8 * BYTES - 2 * radius

    members = candidates.join(nodes.select("node", "copies", "bits"), "node")
    counted = space.materialize(links_inside(members, near, "64", space), "near")
    return labelled(rows, nodes, counted, space, carry=tuple(carried)).withColumnsRenamed({"key": key} | carried)
