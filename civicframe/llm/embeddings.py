"""Find near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes, one bit each, and
orders all vectors by the concatenated bits.  Alike vectors share long prefixes,
so they come to stand near each other; each is compared with those within a
bounded window.  Pairs of sufficient cosine tie the vectors, and the union over
all passes gives the components.  Inside a component every pair is then compared,
so link counts don't depend on the window.

How many passes that takes depends on the table: the more vectors there are and the
more they have in common, the more of them stand between two alike ones.  Some
vectors are therefore given a probe, an invented partner just similar enough to
link, which is ordered with the others but never part of the result.  Passes are
added until the wanted share of probes has met a vector that it links with.

Cosines are computed in double precision.  Vectors that are null, empty or zero,
or hold null or non-finite components link with nothing.  Equal vectors are
compared once and link with each other.  Rows that share a key each count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.graph import labelled, links_inside, spread
from civicframe.operators.components import connected_components
from civicframe.session import Workspace

COSINE = 0.95
PASSES = 16  # the first ones; more follow as needed
WINDOW = 256
BITS = 62
RECALL = 0.97
PROBES = 2000
_PARTS = 1 << 30  # a node has a probe by its remainder


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(values.flatten(), dtype=np.float64).reshape(-1, width)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / largest  # squares of very large or small components stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _probes(units: np.ndarray, nodes: np.ndarray, cosine: float) -> np.ndarray:
    """A vector for each unit vector, in a random direction from it and barely
    within the cosine."""
    aside = np.array([np.random.default_rng(n).standard_normal(units.shape[1]) for n in nodes.view(np.uint64)]).reshape(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.sqrt((aside * aside).sum(axis=1, keepdims=True))
    near = min(1.0, cosine + 1e-9)
    return near * units + (1 - near * near) ** 0.5 * aside


def _projected(passes: range, cosine: float, probed: int) -> Callable:
    """Rows (pass, order, node, width, embedding, probe), one for each pass.  Nodes
    with a remainder below ``probed`` have a probe."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(BITS, dtype=np.int64)[::-1]
        for batch in batches:
            widths = batch.column(1).to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                some = batch.take(pa.array(np.flatnonzero(widths == width)))
                units, node, embedding = _matrix(some.column(2), width), some.column(0).to_numpy(), some.column(2)
                chosen = np.flatnonzero(node % _PARTS < probed) if width > 1 else np.arange(0)
                probe = np.arange(len(node) + len(chosen)) >= len(node)
                if len(chosen):
                    partners = _probes(units[chosen], node[chosen], cosine)
                    lists = pa.ListArray.from_arrays(np.arange(0, partners.size + 1, width, dtype=np.int32), pa.array(partners.reshape(-1)))
                    units, node, embedding = np.concatenate([units, partners]), np.concatenate([node, node[chosen]]), pa.concat_arrays([embedding, lists.cast(embedding.type)])
                columns = [pa.array(node), pa.array(np.full(len(node), width, dtype=np.int32)), embedding, pa.array(probe)]
                for number in passes:
                    planes = np.random.default_rng([number, width]).standard_normal((width, BITS))
                    order = ((units @ planes) > 0) @ weights
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(order), number, dtype=np.int32)), pa.array(order), *columns], names=["pass", "order", "node", "width", "embedding", "probe"])

    return run


def _compared(window: int, cosine: float) -> Callable:
    """Links (node, root) between vectors at most ``window`` places apart.  A node
    whose probe has met a vector that it links with is given as its own root."""

    def links(block: pa.Table) -> pa.RecordBatch:
        node, width, number = (block[c].to_numpy() for c in ("node", "width", "pass"))
        alike = np.zeros((len(node), len(node)), dtype=bool)
        for size in np.unique(width).tolist():
            at = np.flatnonzero(width == size)
            units = _matrix(block["embedding"].combine_chunks().take(pa.array(at)), size)
            alike[np.ix_(at, at)] = units @ units.T >= cosine
        alike &= number[:, None] == number[None, :]
        probe = block["probe"].to_numpy()
        met = node[probe][alike[np.ix_(probe, ~probe)].any(axis=1)]
        if probe.any():
            node, alike = node[~probe], alike[np.ix_(~probe, ~probe)]
        root = node[spread(alike)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([node[root != node], met])), pa.array(np.concatenate([root[root != node], met]))], names=["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= 2 * window:  # each block overlaps the next by a window
                yield links(held.slice(0, 2 * window))
                held = held.slice(window)
        if held is not None and held.num_rows:
            yield links(held)

    return run


def near_duplicate_vectors(vectors: DataFrame, space: Workspace, *, key: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, passes: int = PASSES, window: int = WINDOW, recall: float = RECALL) -> DataFrame:
    """Per row: the key, ``class_id`` (smallest key reachable by links, its own
    included) and ``n_links``, the number of other rows at least that similar.

    ``passes`` are made at least, and half as many again until ``recall`` of the
    probes are found."""
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    # adding zero turns -0.0 into 0.0, so equal vectors have equal hashes
    rows = rows.withColumn("node", F.when(F.expr(finite), F.xxhash64(F.transform("embedding", lambda x: x + 0.0))))
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    nodes = space.materialize(nodes, "vectors")

    probed = int(_PARTS * min(0.1, PROBES / max(1, nodes.count())))
    probes = nodes.filter((F.pmod("node", F.lit(_PARTS)) < probed) & (F.size("embedding") > 1)).count()
    links, first, last = None, 0, passes
    while True:
        placed = nodes.select("node", F.size("embedding").alias("width"), "embedding").mapInArrow(_projected(range(first, last), cosine, probed), "pass int, order long, node long, width int, embedding array<double>, probe boolean")
        ordered = placed.repartitionByRange("pass", "order", "node").sortWithinPartitions("pass", "order", "node", "probe")
        found = space.materialize(ordered.mapInArrow(_compared(window, cosine), "node long, root long"), "met")
        links = found if links is None else links.unionByName(found)
        if links.filter("node = root").distinct().count() >= recall * probes:
            break
        first, last = last, last + max(1, last // 2)
    components = connected_components(links, space)

    def alike(table: pa.Table) -> np.ndarray:
        units = _matrix(table["embedding"], len(table["embedding"][0]))
        return units @ units.T >= cosine

    members = components.join(nodes.select("node", "copies", "embedding"), "node")
    counted = space.materialize(links_inside(members, alike, "8 * size(embedding)", space), "counted")
    return labelled(rows, nodes, counted, space).withColumnRenamed("key", key)
