"""Token counts by source, language and tokenizer version, kept up to date by
batches of changes.

A batch inserts, revises or deletes documents.  For each changed document the
rollup takes back what it last counted (with a minus sign) and adds the new count,
so totals are plain sums and never need the unchanged texts again.

Every attempt at a batch writes to a folder of its own, the signed rows first and
their totals last.  The batch counts from the moment its totals are complete; a
repeated batch number is then ignored, and an attempt that was cut short is never
read.  Batches are applied one at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.tokens import encoder, text_runs
from civicframe.session import path_exists

GROUP = ["source", "lang", "tokenizer"]
SIGNED = "key long, source string, lang string, tokenizer string, documents long, tokens long"


def _children(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in system.listStatus(path))


class TokenCounts:
    """A rollup in a folder on shared storage, for one version of a tokenizer.

    Several versions may share the folder.  Each applies the batches for itself: a
    batch, also one that deletes documents, changes only the totals of the version
    that applies it."""

    def __init__(self, spark: SparkSession, folder: str, definition: str, tokenizer: str):
        self.spark, self.folder, self.definition, self.tokenizer = spark, folder, definition, tokenizer
        self.mark = hashlib.sha256(tokenizer.encode()).hexdigest()[:16]

    def _batches(self) -> dict[tuple[str, str], str]:
        """The complete attempt at each batch (the first by name of several), by the
        tokenizer version's mark and the batch."""
        found = {}
        for batch in _children(self.spark, self.folder):
            for attempt in _children(self.spark, batch):
                key = (attempt.rsplit("/", 1)[-1].split("-")[0], batch.rsplit("/", 1)[-1])
                if key not in found and path_exists(self.spark, f"{attempt}/totals/_SUCCESS"):
                    found[key] = attempt
        return found

    def _read(self, part: str, batches: list[str], schema: str) -> DataFrame:
        paths = [f"{b}/{part}" for b in batches]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _counted(self, changes: DataFrame) -> DataFrame:
        definition = self.definition

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = encoder(definition)
            for batch in batches:
                row = 0
                for keys, texts in text_runs(batch):
                    counts = pa.array([len(ids) // 4 for ids in coder.encode_all(texts)], pa.int64())
                    others = [c.slice(row, len(keys)) for c in batch.columns[2:]]
                    row += len(keys)
                    yield pa.RecordBatch.from_arrays([keys, counts, *others], names=["key", "tokens", "source", "lang", "deleted", "change"])

        return changes.mapInArrow(run, "key long, tokens long, source string, lang string, deleted boolean, change long")

    def apply(self, batch: int, changes: DataFrame, *, key: str = "doc_id", text: str = "text") -> bool:
        """Apply a batch; False if this tokenizer version has applied it before.

        ``changes`` has the key, text, source, lang, ``deleted`` and ``change``, a
        number that orders the changes of one document: the last one counts, and
        of equal numbers the larger count.  Nulls: a text counts as empty, a source
        or language is a group of its own, ``deleted`` means no, a change number
        comes first, a key is one document.
        """
        name = f"batch={int(batch)}"
        done = self._batches()
        if (self.mark, name) in done:
            return False
        rows = changes.select(F.col(key).cast("long").alias("key"), F.when(F.col("deleted"), F.lit("")).otherwise(F.col(text)).alias("text"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), F.coalesce("deleted", F.lit(False)).alias("deleted"), F.col("change").cast("long").alias("change"))
        last = self._counted(rows).groupBy("key").agg(F.max(F.struct("change", "deleted", "tokens", "source", "lang")).alias("c")).select("key", "c.*")
        attempt = f"{self.folder}/{name}/{self.mark}-{uuid.uuid4().hex}"
        last.write.parquet(f"{attempt}/changes")  # texts are counted once
        last = self.spark.read.parquet(f"{attempt}/changes")

        new = last.filter("NOT deleted").select("key", "source", "lang", F.lit(self.tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")
        ledger = self._read("rows", [a for (mark, _), a in done.items() if mark == self.mark], SIGNED)
        touched = last.select(F.col("key").alias("changed"))
        before = ledger.join(touched, F.col("key").eqNullSafe(F.col("changed")), "left_semi")
        before = before.groupBy("key", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 OR tokens <> 0")
        back = before.select("key", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
        new.unionByName(back).write.parquet(f"{attempt}/rows")
        signed = self.spark.read.schema(SIGNED).parquet(f"{attempt}/rows")
        signed.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).coalesce(1).write.parquet(f"{attempt}/totals")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version."""
        deltas = self._read("totals", list(self._batches().values()), SIGNED.replace("key long, ", ""))
        return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 OR tokens <> 0")
