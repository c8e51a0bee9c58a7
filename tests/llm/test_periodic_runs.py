import numpy as np

from civicframe.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, least_words, least_repeats):
    """Every run by its definition: try each period, then drop multiples."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= 2 * period:
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least_words, least_repeats * p))


def test_runs_match_the_definition():
    rng = np.random.default_rng(3)
    for _ in range(400):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))
        if len(words) and rng.random() < 0.5:
            words = np.concatenate([words[:7], np.tile(words[: rng.integers(1, 9)], rng.integers(1, 9)), words[:3]])
        for least in ((1, 2), (6, 4)):
            assert list(zip(*(a.tolist() for a in find_runs(words, *least)), strict=True)) == plain_runs(words.tolist(), *least)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_rows_are_judged_alone(spark):
    texts = [None, "", " \n ", "no no no no no no", "no no no no no", "say  this\tagain " * 4 + "end", "a b a b a b a b c " * 5, "übung macht den meister " * 3000, "a a a", "a a a", "a a a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").repartition(2)
    for row in collapse_runs(docs, carry=("id",)).collect():
        words = (texts[row["id"]] or "").split()
        runs = plain_runs(words, 6, 4) if len(words) < 1000 else [(0, 12000, 4)]
        assert (row["n_words"], [tuple(r) for r in row["runs"]], row["collapsed"]) == (len(words), runs, collapsed(words, runs))
