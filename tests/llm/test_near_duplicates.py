import random
import re

import numpy as np
import pytest

from civicframe.llm import graph
from civicframe.llm.embeddings import near_duplicate_vectors
from civicframe.operators.components import connected_components
from civicframe.llm.jaccard import first_of_each, near_duplicates, shortened_prefix, twins
from civicframe.session import Workspace


def expected(keys, linked):
    """Classes and link counts from a list of linked row numbers."""
    label = list(range(len(keys)))
    for _ in keys:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    links = [0] * len(keys)
    for a, b in linked:
        links[a] += 1
        links[b] += 1
    smallest = {}
    for key, root in zip(keys, label, strict=True):
        smallest[root] = min(key, smallest.get(root, key))
    return sorted((key, smallest[root], n) for key, root, n in zip(keys, label, links, strict=True))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (-3, 205)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "node long, root long"), Workspace(spark)).collect()}
    assert out == {i: 100 for i in range(100, 141)} | {i: -3 for i in [-3, 7, *range(200, 230)]}
    assert connected_components(spark.createDataFrame([], "node long, root long"), Workspace(spark)).count() == 0


def test_links_to_the_smallest_node_need_no_pass(spark, monkeypatch):
    stored, store = [], Workspace.materialize
    monkeypatch.setattr(Workspace, "materialize", lambda self, table, name: stored.append(name) or store(self, table, name))
    edges = [(i, i % 7) for i in range(7, 70)]
    out = connected_components(spark.createDataFrame(edges, "node long, root long"), Workspace(spark)).collect()
    assert {tuple(r) for r in out} == {*edges, *((i, i) for i in range(7))} and len(out) == 70
    assert stored == ["links"]


def test_alike_nodes_link_to_the_smallest():
    node, label = np.array([9, 4, 7, 2, 8]), np.array([0, 0, 2, 2, 4])
    assert graph.smallest(node, label).tolist() == [4, 4, 2, 2, 8]


@pytest.mark.parametrize("block_rows", [4, 1500])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(graph, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "日本"]
    rows = [(0, None), (1, None), (2, ""), (3, ""), (4, " "), (5, "a b"), (6, "a  b"), (7, "b a"), (8, "x" * 9000)]
    for group in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(6, 150))]
        for _ in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), rng.choice([" ", "\n"]).join(words)))
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [(a, b) for b in range(len(rows)) for a in range(b) if rows[a][1] is not None and (rows[a][1] == rows[b][1] or sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int").repartition(4)
    out = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates(docs, Workspace(spark)).collect())
    assert out == expected([r[0] for r in rows], linked)
    assert near_duplicates(docs.limit(0), Workspace(spark)).count() == 0


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text), (2, text), (None, text + " more"), (2, "another text with the same id"), (None, "one"), (None, "one"), (None, "two"), (None, None), (1, None), (9, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, gone_key int")
    out = first_of_each(docs, Workspace(spark))
    assert out.columns == docs.columns
    kept = [(2, text), (2, "another text with the same id"), (None, "one"), (None, "one"), (None, "two"), (None, None), (1, None), (9, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str) == sorted(kept, key=str)


@pytest.mark.parametrize("block_rows", [3, 1500])
def test_only_alike_rows_of_an_entry_are_connected(spark, monkeypatch, block_rows):
    monkeypatch.setattr(graph, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    values = rng.integers(0, 60, 200)
    entries = [(i, int(e)) for i in range(200) for e in {i % 7, 7 + i % 11}]
    sketches = spark.createDataFrame([(i, bytes([v, 0])) for i, v in enumerate(values.tolist())], "node long, sketch binary")
    found = graph.sketched_components(spark.createDataFrame(entries, "node long, entry long"), sketches, lambda a, b: (a == b).all(axis=1), Workspace(spark))
    linked = [(a, b) for b in range(200) for a in range(b) if values[a] == values[b] and (a % 7 == b % 7 or a % 11 == b % 11)]
    classes = {key: smallest for key, smallest, links in expected(range(200), linked) if links}
    assert {r["node"]: r["component"] for r in found.collect()} == classes


def test_twins_are_just_similar_enough():
    rng = np.random.default_rng(2)
    owner = np.repeat(np.arange(40), np.arange(1, 41))
    hashes = rng.integers(0, 2**63, len(owner), dtype=np.uint64)
    again = np.concatenate([hashes, hashes[::3]]), np.concatenate([owner, owner[::3]])
    other, changed = twins(again[1], again[0], 0.8)
    for text in range(40):
        a, b = set(hashes[owner == text].tolist()), set(changed[other == text].tolist())
        assert len(a) == len(b)
        assert len(a & b) / len(a | b) >= 0.8
        assert (len(a & b) - 1) / (len(a | b) + 1) < 0.8
    assert len(twins(owner[:0], hashes[:0], 0.8)[0]) == 0


def test_prefixes_are_shortened_until_enough_twins_are_found():
    assert shortened_prefix({8: 9990, 5: 9, 0: 1}, 0.995) == 8
    assert shortened_prefix({8: 9000, 6: 960, 5: 39, 0: 1}, 0.995) == 6
    assert shortened_prefix({8: 9000, 6: 900, 5: 99, 0: 1}, 0.995) == 5
    assert shortened_prefix({8: 100}, 0.995) == 1  # too few to prove it
    assert shortened_prefix({}, 0.995) == 1


def test_recall_of_pairs_near_the_threshold(spark):
    """Long prefixes would miss many of these pairs; all others are far apart."""
    rng = np.random.default_rng(8)
    rows, linked = [], 0
    for i in range(4000):
        words = [f"w{w}" for w in rng.integers(0, 10**9, 100)]
        other = words[: 100 - int(rng.integers(8, 11))]
        other += [f"v{w}" for w in rng.integers(0, 10**9, 100 - len(other))]
        a, b = ({tuple(t[j : j + 5]) for j in range(96)} for t in (words, other))
        linked += len(a & b) >= 0.8 * len(a | b)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark))
    assert linked > 2000
    assert 0.99 * linked <= found.filter("n_links = 1 AND class_id = doc_id - doc_id % 2").count() / 2 <= linked


@pytest.mark.parametrize("block_rows", [4, 1500])
def test_vectors_against_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(graph, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    vectors = [row + 0.1 * rng.standard_normal(16) for row in base for _ in range(4)] + [base[0]] * 3 + [2 * base[0], 1e200 * base[1]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    units = np.array([v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for v in vectors])
    linked = [(int(a), int(b)) for a, b in np.argwhere(np.triu(units @ units.T >= 0.95, 1))] + [(len(rows) - 2, len(rows) - 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = sorted((r["vec_id"], r["class_id"], r["n_links"]) for r in near_duplicate_vectors(table, Workspace(spark)).collect())
    assert out == expected([r[0] for r in rows], linked)
    assert near_duplicate_vectors(table.limit(0), Workspace(spark)).count() == 0


def test_passes_follow_from_what_vectors_have_in_common(spark):
    rng = np.random.default_rng(6)

    def units(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    common = np.eye(64)[0]
    one = units(0.7**0.5 * common + 0.3**0.5 * units(rng.standard_normal((6000, 64))))
    aside = rng.standard_normal((500, 64))
    aside = units(aside - (aside * one[:500]).sum(axis=1, keepdims=True) * one[:500])
    two = 0.955 * one[:500] + (1 - 0.955**2) ** 0.5 * aside
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([one, two]))], "vec_id long, embedding array<double>")
    out = {r["vec_id"]: r["class_id"] for r in near_duplicate_vectors(table, Workspace(spark), passes=4, window=16).collect()}
    assert len(out) == 6500
    assert sum(out[i] == out[6000 + i] for i in range(500)) >= 0.93 * 500
