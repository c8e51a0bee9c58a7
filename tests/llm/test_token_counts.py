import os

from civicframe.llm.token_counts import TokenCounts
from civicframe.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, deleted boolean, change long, tokens int"


def test_batches_add_up_to_the_current_documents(spark, scratch):
    definition = tokenizer_file("byte_bpe_50k.json")
    counts = TokenCounts(spark, f"{scratch}/counts", definition, "v1")
    coder = TextEncoder(definition)
    assert counts.totals().count() == 0
    batches = [
        [(1, "one two", "a", "en", False, 1, 0), (2, "three", "a", "en", None, 1, 0), (3, None, None, "en", False, None, 0), (None, "no key", "b", None, False, 1, 0)],
        [(1, "one two three four", "b", "en", False, 2, 0), (1, "stale", "a", "en", False, 1, 0), (2, None, None, None, True, 2, 0), (9, None, None, None, True, 1, 0), (4, "new", "a", "en", False, 1, 0), (4, "new", "a", "en", False, 1, 0)],
        [],
    ]
    current = {}
    for number, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, SCHEMA)
        assert counts.apply(number, changes)
        assert not counts.apply(number, changes)
        for key, text, source, lang, deleted, _, _ in sorted(rows, key=lambda r: r[5] or 0):
            current[key] = None if deleted else (source, lang, text or "")
        expected = {}
        for source, lang, text in filter(None, current.values()):
            n, tokens = expected.get((source, lang), (0, 0))
            expected[source, lang] = (n + 1, tokens + len(coder.encode_whole(text)) // 4)
        assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in counts.totals().collect()} == expected
    other = TokenCounts(spark, f"{scratch}/counts", tokenizer_file("word_bpe_49k.json"), "v2")
    other.apply(7, spark.createDataFrame([(1, "one", "a", "en", False, 1, 0)], SCHEMA))
    assert {r["tokenizer"] for r in counts.totals().collect()} == {"v1", "v2"}


def test_tokenizer_versions_share_a_folder(spark, scratch):
    files = {"v1": "byte_bpe_50k.json", "v2": "word_bpe_49k.json"}
    batches = [[(1, "one two", "a", "en", False, 1, 0), (2, "three", "a", "en", False, 1, 0)], [(1, None, None, None, True, 2, 0)]]
    versions = {v: TokenCounts(spark, f"{scratch}/counts", tokenizer_file(f), v) for v, f in files.items()}
    for number, rows in enumerate(batches):
        for counts in versions.values():
            assert counts.apply(number, spark.createDataFrame(rows, SCHEMA))
    expected = {v: len(TextEncoder(tokenizer_file(f)).encode_whole("three")) // 4 for v, f in files.items()}
    assert {r["tokenizer"]: (r["documents"], r["tokens"]) for r in versions["v1"].totals().collect()} == {v: (1, n) for v, n in expected.items()}


def test_an_attempt_cut_short_is_not_read(spark, scratch, monkeypatch):
    counts = TokenCounts(spark, f"{scratch}/counts", tokenizer_file("byte_bpe_50k.json"), "v1")
    changes = spark.createDataFrame([(1, "one two", "a", "en", False, 1, 0)], SCHEMA)
    counts.apply(1, changes)
    attempt = os.path.join(scratch, "counts", "batch=1", os.listdir(f"{scratch}/counts/batch=1")[0])
    os.rename(f"{attempt}/totals/_SUCCESS", f"{attempt}/totals/_PARTLY")
    assert counts.totals().count() == 0
    assert counts.apply(1, changes)
    assert [r["documents"] for r in counts.totals().collect()] == [1]
