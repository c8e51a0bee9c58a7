import random
import re

import pytest

from civicframe.llm.substrings import remove_repeats
from civicframe.session import Workspace


def by_hand(rows, window):
    """Every window in order of key and start; a repeated one is covered."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                covered.update(range(i, i + window))
            seen.add(run)
        out[key] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    return out


@pytest.mark.parametrize(("seed", "window"), [(1, 4), (2, 6), (3, 20)])
def test_against_every_window(spark, seed, window):
    rng = random.Random(seed)
    words = ["a", "b", "c", "dé", "日本", "e\x85f", "g\xa0h", "<i>"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(window - 2, 3 * window))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "a"), (4, "a " * 70), (-5, passages[0])]
    rows += [(i, rng.choice(["", " ", "\n"]).join(rng.choice([*passages, " " + rng.choice(words) + "\t"]) for _ in range(rng.randint(1, 6)))) for i in range(10, 160)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int").repartition(5)
    out = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs, Workspace(spark), window=window).collect()}
    assert out == by_hand(rows, window)
    assert remove_repeats(docs.limit(0), Workspace(spark)).count() == 0


def test_repeated_and_missing_keys(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, passage), (1, passage), (2, passage + " more"), (None, "new " + passage), (None, "other words")], "doc_id long, text string")
    out = sorted(((r["doc_id"] or 0, r["n_removed"], r["kept"]) for r in remove_repeats(docs, Workspace(spark)).collect()))
    assert out == [(0, 0, "other words"), (0, 25, "new"), (1, 0, passage), (1, 0, passage), (2, 25, "more")]
