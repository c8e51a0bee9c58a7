"""Join documents whose sets of word 5-grams have a Jaccard similarity of at
least 0.8, with a forest of MinHash signatures.

Each document has a signature of eight ordered values in each of 16 trees.  A tree
is the sorted list of its signatures, read as a trie: documents below one node share
a prefix.  Matched prefixes are shortened from the whole signature, value by value,
until they find the wanted share of near copies.  That share is measured on the
table itself: some texts get a twin whose n-grams are changed until it is only just
similar enough, and the length of the prefix that both share is counted.  A small table has
few twins, too few to prove a high recall, so its prefixes get shorter still.

Documents below one node are compared by their signatures, neighbours in the sorted
order first, as they share the longest prefixes.  Those whose signatures agree in
far fewer values than those of similar texts do are not connected.  Within each
component that remains every pair is compared exactly, on the whole texts.

Texts of one to four words have one n-gram, all their words.  Equal texts always
link, also those without words; a null text links with nothing.  Rows that
share a key each count.  Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.graph import labelled, links_inside, sketched_components
from civicframe.llm.text_arrays import Words, hash_words, mix, run_hashes, text_slices
from civicframe.session import Workspace

NGRAM = 5
SIMILARITY = 0.8
TREES = 16
#: Values of a signature in each tree; a byte of every value is kept.
DEPTH = 8
#: Share of the pairs at the threshold that the forest must find.
RECALL = 0.995
#: One text in so many gets a twin to measure the recall on.
TWIN_SHARE = 16
#: Candidates stay when their signatures agree in all but so many standard
#: deviations of what the threshold leads to expect: one pair in millions is lost.
DEVIATIONS = 5


def shortened_prefix(shared: dict[int, int], recall: float = RECALL, depth: int = DEPTH) -> int:
    """Shorten prefixes from ``depth`` values until they find enough twins.

    ``shared`` counts the twins by the longest prefix they share with their text in
    any tree.  One twin more is taken as missed, so few twins prove little.
    """
    twins, length = sum(shared.values()), depth
    while length > 1 and sum(n for most, n in shared.items() if most >= length) < recall * (twins + 1):
        length -= 1
    return length


def least_agreement(similarity: float, values: int) -> int:
    """How many of ``values`` signature values a pair must share to stay."""
    return max(1, int(similarity * values - DEVIATIONS * (similarity * (1 - similarity) * values) ** 0.5))


def ngrams(words: Words, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Texts and hashes of all word n-grams, ordered by text; a text of fewer
    words has one."""
    runs = run_hashes(words.hashes, n)
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)[: len(runs)]
    begins = np.flatnonzero(np.arange(len(runs)) + n <= last)
    owner, hashes = [np.searchsorted(words.first, begins, side="right") - 1], [runs[begins]]
    for short in range(1, n):
        texts = np.flatnonzero(counts == short)
        owner.append(texts)
        hashes.append(mix(run_hashes(words.hashes, short)[words.first[texts]] + np.uint64(short)))
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    return owner[order], hashes[order]


def twins(owner: np.ndarray, hashes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Sets of n-grams, with as many members of each replaced as leave it that
    similar to what it was."""
    order = np.lexsort((mix(hashes), owner))
    owner, hashes = owner[order], hashes[order]
    once = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    owner, hashes = owner[once], hashes[once]
    _, first, counts = np.unique(owner, return_index=True, return_counts=True)
    replaced = np.floor(counts * (1 - similarity) / (1 + similarity) + 1e-9)
    new = np.arange(len(owner)) - np.repeat(first, counts) < np.repeat(replaced, counts)
    return owner, np.where(new, mix(hashes + np.uint64(1)), hashes)


def _signatures(similarity: float) -> Callable:
    factors = np.random.default_rng(5).integers(0, 2**63, (TREES * DEPTH, 2), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_slices(batch.column(1)):
                n, nodes = end - row, batch.column(2).slice(row, end - row)
                owner, hashes = ngrams(hash_words(data, borders))
                counts = np.bincount(owner, minlength=n)
                probed = (nodes.fill_null(1).to_numpy(zero_copy_only=False) % TWIN_SHARE == 0) & (counts > 0)
                other, changed = twins(owner[probed[owner]], hashes[probed[owner]], similarity)
                owner, hashes = np.concatenate([owner, other + n]), np.concatenate([hashes, changed])
                texts, first = np.unique(owner, return_index=True)
                values = np.zeros((2 * n, TREES * DEPTH), dtype=np.uint8)
                for i, (factor, shift) in enumerate(factors if len(texts) else ()):
                    values[texts, i] = mix(np.minimum.reduceat((hashes ^ shift) * factor, first)) >> np.uint64(56)
                same = (values[:n] == values[n:]).reshape(n, TREES, DEPTH)
                shared = np.logical_and.accumulate(same, axis=2).sum(axis=2).max(axis=1, initial=0)
                columns = [batch.column(0).slice(row, n), nodes, pa.array(counts), pa.array([v.tobytes() for v in values[:n]], pa.binary()), pa.array(shared, mask=~probed)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "node", "ngrams", "sketch", "shared"])

    return run


def alike(table: pa.Table, similarity: float, column: str = "text") -> np.ndarray:
    """Which texts have n-gram sets of at least that Jaccard similarity."""
    owners, values, done = [], [], 0
    for chunk in table[column].chunks:
        for row, _, data, borders in text_slices(chunk):
            owner, hashes = ngrams(hash_words(data, borders))
            owners.append(owner + done + row)
            values.append(hashes)
        done += len(chunk)
    n = table.num_rows
    values, column_of = np.unique(np.concatenate(values), return_inverse=True)
    pairs = np.unique(np.concatenate(owners) * len(values) + column_of) if len(values) else np.zeros(0, dtype=np.int64)
    owner, column_of = np.divmod(pairs, max(1, len(values)))
    size = np.bincount(owner, minlength=n)
    shared = np.bincount(column_of, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    owner, column_of = owner[shared[column_of]], place[column_of[shared[column_of]]]
    order = np.argsort(column_of, kind="stable")
    owner, column_of = owner[order], column_of[order]
    common = np.zeros((n, n), dtype=np.float32)
    step = 2048
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column_of, [first, first + step])
        present = np.zeros((n, step), dtype=np.float32)
        present[owner[a:b], column_of[a:b] - first] = 1
        common += present @ present.T
    result = np.empty((n, n), dtype=bool)
    for i in range(n):  # common / (size + size - common) >= similarity, without a division
        result[i] = (size[i] > 0) & (common[i].astype(np.float64) * (1 + similarity) >= similarity * (size[i] + size) - 1e-6)
    return result


def near_duplicates(docs: DataFrame, space: Workspace, *, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per row of ``docs``: the key, ``class_id`` (smallest key among all rows
    connected by links, the row's own included) and ``n_links``, the number of
    other rows at least that similar.  ``leads`` is true for the row that stands
    for its class; ``content`` is the text's hash."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("node", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    signed = space.materialize(rows.mapInArrow(_signatures(similarity), "key long, node long, ngrams long, sketch binary, shared long"), "signatures")
    nodes = signed.filter("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("ngrams", "sketch", "shared")))
    nodes = space.materialize(nodes, "texts")

    length = shortened_prefix({r["shared"]: r["count"] for r in nodes.filter("shared IS NOT NULL").groupBy("shared").count().collect()}, recall)
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    signature = F.expr(f"substring(sketch, tree * {DEPTH} + 1, {DEPTH})")
    leaves = nodes.filter("ngrams > 0").select("node", "sketch", trees).select("node", F.xxhash64("tree", F.substring(signature, 1, length)).alias("entry"), signature.alias("place"))
    least = least_agreement(similarity, TREES * DEPTH)
    candidates = sketched_components(leaves, nodes, lambda a, b: (a == b).sum(axis=1) >= least, space)

    # the text of each candidate, from the row with its smallest key
    wanted = candidates.join(nodes.select("node", "copies", F.coalesce("key", F.lit(0)).alias("at")), "node")
    texts = rows.select("node", F.coalesce("key", F.lit(0)).alias("at"), "text")
    members = wanted.join(texts, ["node", "at"]).select("component", "node", "copies", "text")
    counted = space.materialize(links_inside(members, lambda table: alike(table, similarity), "octet_length(text)", space), "counted")
    return labelled(signed.withColumn("content", F.col("node")), nodes, counted, space, carry=("content",)).withColumnRenamed("key", key)


def first_of_each(docs: DataFrame, space: Workspace, *, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the
    smallest key stays.  Rows without a text all stay.  Rows that repeat both key
    and text are one document and stay or go together."""
    found = near_duplicates(docs, space, key=key, text=text, similarity=similarity)
    gone = found.filter(~F.col("leads")).select(F.col(key).alias("gone_key"), F.col("content").alias("gone_content"))
    return docs.join(gone, docs[key].eqNullSafe(gone["gone_key"]) & (F.xxhash64(docs[text]) == gone["gone_content"]), "left_anti")
