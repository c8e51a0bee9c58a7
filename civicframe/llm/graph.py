"""Groups of linked rows: components, and exact links inside them.

Links are never listed in full.  Rows that share an entry of some index are
compared by a short sketch, and those alike are tied by a few links per row.  The
links inside each component are then counted by comparing blocks of bounded size,
and only sums and one link per row leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.components import connected_components
from civicframe.operators.skew import join_groups
from civicframe.session import Workspace

#: The most rows and payload bytes (about) of a block; two meet in a task.
BLOCK_ROWS = 1500
BLOCK_BYTES = 24 << 20
#: The pairs and bytes (about) that a task compares.
TASK_PAIRS = 5_000_000
TASK_BYTES = 64 << 20


def spread(similar: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row reachable from each row."""
    label = np.arange(len(similar), dtype=np.int32)
    while True:
        new = np.where(similar, label, np.int32(len(label))).min(axis=1, initial=len(label))
        new = np.minimum(new, label)
        new = np.minimum(new, new[new])
        if np.array_equal(new, label):
            return label
        label = new


def tie(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``.  A row's label is
    the first row of its group."""
    while True:
        x, y = label[a], label[b]
        if np.array_equal(x, y):
            return label
        least = np.minimum(x, y)
        np.minimum.at(label, x, least)
        np.minimum.at(label, y, least)
        while not np.array_equal(label, label[label]):
            label = label[label]


def smallest(node: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Per row, the smallest node among the rows of the same label."""
    least = node.copy()
    np.minimum.at(least, label, node)
    return least[label]


def tied_rows(group: np.ndarray, sketches: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Per row, the first one connected with it by alike rows of its group.

    Rows are ordered by group.  Each is compared with the one after it, then the
    second after it and so on; rows connected already are not compared again.
    """
    label = np.arange(len(group))
    for distance in range(1, len(group)):
        first = np.flatnonzero(group[:-distance] == group[distance:])
        if not len(first):
            break
        first = first[label[first] != label[first + distance]]
        first = first[alike(sketches[first], sketches[first + distance])]
        label = tie(label, first, first + distance)
    return label


def sketched_components(entries: DataFrame, sketches: DataFrame, alike: Callable[[np.ndarray, np.ndarray], np.ndarray], space: Workspace) -> DataFrame:
    """Connect nodes that share an entry and are alike by their sketches.

    ``entries`` has ``node`` and ``entry`` (a number); ``sketches`` has ``node`` and
    ``sketch``, binary of one length.  ``alike`` gets two matrices of bytes and says
    which rows match.  Nodes of an entry are compared in the order of ``place``, if
    ``entries`` has it, neighbours first.  What merely shares an entry is not connected, so chance
    meetings don't chain a large corpus into one component.  Entries with more
    than a block of nodes are compared block by block.  Returns ``node`` and
    ``component`` of the nodes that have a match.
    """
    blocks = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = blocks.select("entry", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    place = [c for c in entries.columns if c == "place"]
    dealt = join_groups(entries, blocks, "entry").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.join(sketches.select("node", "sketch"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = dealt.select("node", "sketch", *place, F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("group"))

    def links(table: pa.Table) -> pa.RecordBatch:
        node = table["node"].to_numpy()
        rows = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(len(node), -1)
        root = smallest(node, tied_rows(table["group"].to_numpy(), rows, alike))
        tied = root != node
        return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(root[tied])], names=["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            group = held["group"].to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            if whole:
                yield links(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield links(held)

    ordered = placed.repartition("group").sortWithinPartitions("group", *place).drop(*place)
    return connected_components(ordered.mapInArrow(run, "node long, root long"), space)


def links_inside(members: DataFrame, similar: Callable[[pa.Table], np.ndarray], size: str, space: Workspace) -> DataFrame:
    """Count every link between members of the same component.

    ``members`` has ``component``, ``node``, ``copies`` (how many rows the node
    stands for) and what ``similar`` needs; ``size`` is an expression for the
    bytes of a member.  ``similar`` gets a table of members and returns which of
    them are alike as a square matrix.  Components beyond one block are compared
    block by block in separate tasks; a node given twice counts once.  Returns rows of ``node``, ``links`` (to
    be summed by node) and ``root`` (the smallest node its task connects it with).
    """
    members = space.materialize(members, "members")
    blocks = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr(size)).alias("bytes"))
    blocks = space.materialize(blocks.withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES, F.lit(1))).cast("int")), "components")
    tasks = blocks.agg(F.sum(F.col("n") * F.col("n") / TASK_PAIRS + F.col("bytes") * F.col("blocks") / TASK_BYTES)).first()[0]
    dealt = members.join(blocks.select("component", "blocks"), "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}).drop("blocks", "other")

    def count(table: pa.Table) -> pa.Table:
        once = np.unique(table["node"].to_numpy(), return_index=True)[1]
        table = table.take(once) if len(once) < table.num_rows else table
        own = table["own"].to_numpy()
        alike = similar(table)
        np.fill_diagonal(alike, False)
        if table["a"][0] != table["b"][0]:
            alike &= own[:, None] != own[None, :]
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        return pa.table({"node": node, "links": np.array([copies[row].sum() for row in alike]), "root": smallest(node, spread(alike))})

    # else the groups stay where the join by component has put them, one component to a task
    return dealt.repartition(1 + int(tasks or 0), "component", "a", "b").groupBy("component", "a", "b").applyInArrow(count, "node long, links long, root long")


def labelled(rows: DataFrame, nodes: DataFrame, counted: DataFrame, space: Workspace, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give each row (``key``, ``node``) its ``class_id``, the smallest key
    connected with it, ``n_links``, how many other rows it links with, and
    ``leads``, whether it stands for its class: the row with the smallest key, or
    one without a key if none has one.

    ``nodes`` has each node's smallest ``key`` and its ``copies``, which link with
    one another; ``counted`` comes from :func:`links_inside`.  Rows without a node
    are classes of their own.  Columns of ``rows`` named in ``carry`` follow.
    """
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(counted.select("node", "root"), space)
    known = nodes.select("node", "key", "copies").join(links, "node", "left").join(components, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    # a row with a key goes before one without; of equal keys one node leads
    order = F.struct(F.col("key").isNull(), "key", "node")
    classes = known.groupBy("component").agg(F.min("key").alias("class_id"), F.min(order)["node"].alias("leader"))
    known = join_groups(known, classes, "component").select("node", "class_id", F.when(F.col("node") == F.col("leader"), F.struct("key")).alias("lead"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.select("key", "node", *carry).join(known, "node", "left")
    alone = F.col("n_links").isNull()
    leads = alone | (F.col("lead").isNotNull() & F.col("key").eqNullSafe(F.col("lead")["key"]))
    return joined.select("key", F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), leads.alias("leads"), *carry)
