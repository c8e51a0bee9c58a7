import random

import numpy as np
import pytest
from pyspark.sql import Row

from civicframe.llm import bpe, packing
from civicframe.llm.tokens import TextEncoder, tokenizer_file
from civicframe.session import Workspace

ALPHABET = [*"aB'stre1 2\n\t\r  \x1c\x85\xa0  ​é́Σ.!?-", "<|endoftext|>", "  ", "\n\n", "日本", "😀", "word ", " The"]


def _texts(seed: int, n: int, longest: int) -> list[str]:
    """Made-up texts of letters, marks and unusual spaces."""
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_table_gives_the_librarys_ids(name):
    coder = TextEncoder(tokenizer_file(name))
    texts = _texts(1, 5000, 40) + ["", "x" * 5000, " " * 3000]
    assert list(coder.encode_all(texts)) == [coder.encode_whole(t) for t in texts]


def test_joined_parts_equal_the_whole_text():
    coder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    texts = _texts(2, 300, 400) + ["a" * 3000, " " * 2000 + "b", "é" * 1500, "aab" * 900, "'s" * 700]
    for text in texts:
        for size in (7, 64, 333):
            parts = [np.frombuffer(coder.encode_whole(text[i : i + size]), dtype="<u4") for i in range(0, len(text), size)] or [np.zeros(0, dtype="<u4")]
            assert bpe.join_tree(coder, parts).tobytes() == coder.encode_whole(text), ascii(text[:80])


def test_encode_texts_with_odd_rows(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    long = "no space " * 30 + "z" * 500
    rows = [Row(doc_id=1, text=None, ids="x"), Row(doc_id=2, text="", ids="x"), Row(doc_id=3, text=long, ids="x"), Row(doc_id=3, text=long, ids="x"), Row(doc_id=None, text=long + "!", ids=None), Row(doc_id=4, text="Ok then.", ids="x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = bpe.encode_texts(docs, definition, decoded=True, part_chars=100).collect()
    coder = TextEncoder(definition)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r["doc_id"], bytes(r["ids"]), r["decoded"]) for r in out], key=key) == sorted([(r.doc_id, coder.encode_whole(r.text or ""), r.text or "") for r in rows], key=key)
    assert bpe.encode_texts(docs.limit(0), definition).count() == 0


def _check_packing(rows, capacity):
    """No overlaps, no gaps, nothing beyond the capacity."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def _best_fit(lengths, capacity):
    """Best fit, longest first, one piece at a time: how many sequences."""
    space = []
    for n in sorted(lengths, reverse=True):
        fits = [s for s in space if s >= n]
        if fits:
            space.remove(min(fits))
            space.append(min(fits) - n)
        else:
            space.append(capacity - n)
    return len(space)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 80))
    lengths = np.minimum(rng.geometric(rng.uniform(0.03, 0.4), 700), capacity)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_slots(counts, capacity)
    rows = []
    for length, count in counts.items():
        own = plan[plan[:, 0] == length]
        for rank in range(count):
            slot = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            rows.append({"length": length, "sequence_id": slot[2] + rank - slot[1], "offset": slot[3]})
    assert _check_packing(rows, capacity) == _best_fit(lengths.tolist(), capacity)


def test_pack_with_odd_rows(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "some words " * 40, 5), (4, "a b c", 5), (4, "a b c", 5), (None, "a b c", 5)], "doc_id long, text string, offset int")
    pieces = packing.token_pieces(docs, definition, 16, end_id=0)
    rows = packing.pack_documents(docs, definition, 16, Workspace(spark), end_id=0).collect()
    order = lambda r: (str(r["doc_id"]), r["piece"], r["length"])
    apart = packing.pack(pieces, 16, Workspace(spark)).collect()
    assert [order(r) for r in sorted(rows, key=order)] == [order(r) for r in sorted(apart, key=order)]
    assert _check_packing(apart, 16) == _check_packing(rows, 16)
    assert _check_packing(rows, 16) == _best_fit([r["length"] for r in rows], 16)
    coder = TextEncoder(definition)
    whole = b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == 3), key=lambda r: r["piece"]))
    assert whole == coder.encode_whole("some words " * 40) + b"\0\0\0\0"
    assert packing.pack(pieces.limit(0), 16, Workspace(spark)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, 8, Workspace(spark))
