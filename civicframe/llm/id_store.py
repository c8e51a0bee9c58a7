"""Token ids in flat binary shards, with constant-time access by document key.

A store is a folder on shared storage:

* ``<shard>.ids``: the ids of the shard's documents one after another, as
  little-endian unsigned integers of 2 bytes (4 for vocabularies beyond 65,536);
* ``<shard>.index``: a minimal perfect hash over the shard's keys and, at each
  key's place, a fingerprint of the key and where its ids begin and end;
* ``<shard>.keys``: the keys in order, for reading everything back;
* ``shards``: a table of the shards that belong to the store, in order of keys.

Tasks write files under new names and the table of shards comes last, so a
repeated or lost task leaves at most files that nothing refers to.

Keys are integers.  Rows that share a key form one entry, one after another.  A
null key is stored as an entry of its own, after all others.  A null text counts
as empty and has the end id alone.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.text_arrays import mix
from civicframe.llm.tokens import encoder, text_runs
from civicframe.operators.ranking import range_partitions

#: Stands for a null key.
NO_KEY = -(2**63)
#: Bits of the hash table for each key still without a place.
SPREAD = 2


def shared_uri(spark: SparkSession, path: str) -> str:
    """A path as Spark resolves it, written so that Arrow opens the same place: with
    the default file system's scheme where it has none, and S3 under its own name."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return arrow_uri(named.makeQualified(system.getUri(), system.getWorkingDirectory()).toUri().toString())


def arrow_uri(uri: str) -> str:
    scheme, rest = uri.split(":", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{'' if rest.startswith('//') else '//'}{rest}"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _read(path: str) -> bytes:
    system, name = _open(path)
    with system.open_input_file(name) as f:
        return f.read()


class KeyIndex:
    """Minimal perfect hash of distinct keys with a fingerprint for each.

    Level by level, keys are hashed into a bit table; those that have a bit to
    themselves stay, the others go on to the next, smaller level.  A key's place
    is the number of set bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, entries: np.ndarray):
        self.levels, self.bits, self.entries = levels, bits, entries
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> KeyIndex:
        left, levels, bits = keys, [0], []
        while len(left):
            size = SPREAD * len(left) + 1
            at = cls._at(left, len(bits), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            levels.append(levels[-1] + size)
            left = left[~alone[at]]
        index = cls(np.array(levels), np.concatenate(bits) if bits else np.zeros(0, dtype=bool), np.zeros((len(keys), 3), dtype=np.uint64))
        place, _ = index._places(keys)
        index.entries[place] = np.stack([cls._print(keys), starts.astype(np.uint64), ends.astype(np.uint64)], axis=1)
        return index

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, found = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        for level, (first, end) in enumerate(zip(self.levels[:-1], self.levels[1:], strict=True)):
            bit = first + self._at(keys, level, int(end - first))
            new = ~found & self.bits[bit]
            place[new] = self.before[bit[new]]
            found |= new
        return place, found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per key: whether it is there, and where its ids start and end."""
        place, found = self._places(keys)
        entries = self.entries[place] if len(self.entries) else np.zeros((len(keys), 3), dtype=np.uint64)
        found &= entries[:, 0] == self._print(keys)
        return found, entries[:, 1].astype(np.int64), entries[:, 2].astype(np.int64)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, levels=self.levels, bits=np.packbits(self.bits), entries=self.entries)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> KeyIndex:
        parts = np.load(io.BytesIO(raw))
        return cls(parts["levels"], np.unpackbits(parts["bits"])[: int(parts["levels"][-1])].astype(bool), parts["entries"])


SHARD = "shard string, first_key long, last_key long, documents long, ids long"


def write_store(docs: DataFrame, definition: str, path: str, *, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, with ``end_id`` after each, into a new store at ``path``
    in ascending order of ``key``.  A store that exists there is an error."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = F.col("key").asc_nulls_last()
    # Spark merges small shards by itself; only large tables need more than the session's number
    shards, usual = range_partitions(rows), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(shards, order) if shards > usual else rows.repartitionByRange(order)
    ordered = ranged.sortWithinPartitions(order, F.xxhash64("text"))
    store = shared_uri(docs.sparkSession, path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        small = coder.library.get_vocab_size() <= 65_536 and end_id < 65_536
        name = f"part-{uuid.uuid4().hex}"
        system, folder = _open(store)
        system.create_dir(folder, recursive=True)
        keys, counts = [], []
        with system.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                for some, texts in text_runs(batch):
                    keys.append(some.fill_null(NO_KEY).to_numpy(zero_copy_only=False))
                    for raw in coder.encode_all(texts):
                        ids = np.frombuffer(raw + end, dtype="<u4")
                        out.write((ids.astype("<u2") if small else ids).tobytes())
                        counts.append(len(ids))
        if not keys:
            system.delete_file(f"{folder}/{name}.ids")
            return
        every = np.concatenate(keys)
        ends = np.cumsum(counts)
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))  # rows of one key are neighbours
        last = np.append(first[1:], len(every)) - 1
        starts = np.concatenate([[0], ends])[first]
        for kind, content in (("index", KeyIndex.build(every[first], starts, ends[last]).to_bytes()), ("keys", every[first].astype("<i8").tobytes())):
            with system.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(content)
        real = every[every != NO_KEY]
        bounds = [None, None] if not len(real) else [int(real[0]), int(real[-1])]
        yield pa.RecordBatch.from_pylist([{"shard": name, "first_key": bounds[0], "last_key": bounds[1], "documents": len(first), "ids": int(ends[-1])}], schema=pa.schema([("shard", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ordered.mapInArrow(write, SHARD).write.parquet(f"{path}/shards")


class Shard:
    """One shard's index and payload, opened where it is used."""

    def __init__(self, path: str, shard: str):
        self.path = f"{path}/{shard}"
        self.index = KeyIndex.from_bytes(_read(f"{self.path}.index"))

    def keys(self) -> np.ndarray:
        return np.frombuffer(_read(f"{self.path}.keys"), dtype="<i8")

    def ids(self, keys: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray] | None]:
        """Per key, where its ids start in the shard and the ids themselves, read
        from their place in the payload; None for a key that is not there."""
        system, name = _open(f"{self.path}.ids")
        with system.open_input_file(name) as f:
            for found, start, end in zip(*self.index.find(keys), strict=True):
                if found:
                    f.seek(start * width)
                    yield int(start), np.frombuffer(f.read((end - start) * width), dtype=f"<u{width}").astype("<u4")
                else:
                    yield None


def _width(path: str, shard: str, ids: int) -> int:
    system, name = _open(f"{path}/{shard}.ids")
    return system.get_file_info(name).size // ids


def lookup(spark: SparkSession, path: str, keys: list[int | None]) -> dict[int | None, np.ndarray]:
    """Ids of a few documents, each read from its place; keys that the store
    lacks are left out."""
    wanted = np.array([NO_KEY if k is None else k for k in keys], dtype=np.int64)
    real = [k for k in keys if k is not None]
    shards = spark.read.parquet(f"{path}/shards")
    near = F.lit(None in keys)
    if real:
        near |= (F.col("first_key") <= max(real)) & (F.col("last_key") >= min(real))
    out, store = {}, shared_uri(spark, path)
    for row in shards.filter(near).toLocalIterator():
        found = Shard(store, row["shard"]).ids(wanted, _width(store, row["shard"], row["ids"]))
        out |= {k: entry[1] for k, entry in zip(keys, found, strict=True) if entry is not None}
    return out


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of a store: ``key``, ``start`` (ids of all entries before it)
    and ``ids`` (little-endian unsigned 32-bit integers), found by its key."""
    shards = spark.read.parquet(f"{path}/shards").orderBy(F.col("first_key").asc_nulls_last()).collect()  # one row per shard
    first = np.concatenate([[0], np.cumsum([s["ids"] for s in shards])]).astype(int).tolist()
    table = spark.createDataFrame([(s["shard"], b, s["ids"]) for s, b in zip(shards, first, strict=False)], "shard string, base long, ids long")
    store = shared_uri(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(store, row["shard"])
                width, keys = _width(store, row["shard"], row["ids"]), shard.keys()
                for at in range(0, len(keys), 500):
                    some = keys[at : at + 500]
                    entries = list(shard.ids(some, width))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, mask=some == NO_KEY), pa.array([row["base"] + e[0] for e in entries], pa.int64()), pa.array([e[1].tobytes() for e in entries], pa.binary())],
                        names=["key", "start", "ids"],
                    )

    return table.repartition(max(1, len(shards)), "shard").mapInArrow(run, "key long, start long, ids binary")
