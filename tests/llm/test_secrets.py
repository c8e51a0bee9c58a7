import random
import re

from pyspark.sql import functions as F

from civicframe.llm.secrets import BASE_RULES, Rule, RuleSet, redacted, scan_versions, spans_text
from civicframe.session import Workspace

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_hand(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def _texts(n):
    """Made-up texts with invented credentials."""
    rng = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "=", ": ", " = \"", "'", "abc", "x1y2z3w4", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "deadbeef", " ", "\n", "é", "😀", "-", "Passwd"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_spans_equal_a_search_by_hand(spark, scratch):
    texts = [*_texts(600), None, "", "token=" * 500 + "abcdefgh", "a" * 5000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "secret: abcdefgh1", 1), (5, texts[5], 1)]
    versions = spark.createDataFrame(rows, "path long, text string, blob int")
    out = scan_versions(versions, f"{scratch}/ledger", Workspace(spark)).select("path", spans_text(F.col("found")).alias("spans")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, out), key=key) == sorted([(p, by_hand(t or "")) for p, t, _ in rows], key=key)


def test_only_unseen_contents_are_scanned(spark, scratch):
    ledger = f"{scratch}/ledger"

    def batches():
        return spark.read.option("recursiveFileLookup", "true").parquet(ledger).count()

    old = spark.createDataFrame([("a", "secret = abcdefgh1"), ("b", "nothing"), ("c", "nothing")], "path string, text string")
    assert scan_versions(old, ledger, Workspace(spark)).count() == 3
    assert batches() == 2
    new = old.union(spark.createDataFrame([("a", "secret = removed")], "path string, text string"))
    found = {(r["path"], len(r["found"])) for r in scan_versions(new, ledger, Workspace(spark)).collect()}
    assert found == {("a", 1), ("a", 0), ("b", 0), ("c", 0)}
    assert batches() == 3
    more = RuleSet("more-1", (*BASE_RULES.rules, Rule("word", "nothing", 0, 1)))
    assert {(r["path"], len(r["found"])) for r in scan_versions(old, ledger, Workspace(spark), rules=more).collect()} == {("a", 1), ("b", 1), ("c", 1)}
    assert batches() == 5
    assert scan_versions(old.limit(0), f"{scratch}/other", Workspace(spark)).count() == 0


def test_redaction(spark, scratch):
    rows = spark.createDataFrame([("a", "x password=12345678 y token: 0123456789abcdef0123456789abcdef z"), ("b", "plain é")], "path string, text string")
    out = scan_versions(rows, f"{scratch}/ledger", Workspace(spark)).join(rows, "path").select("path", redacted(F.col("text"), F.col("found")).alias("t"))
    assert dict(map(tuple, out.collect())) == {"a": "x [removed] y [removed] z", "b": "plain é"}


def test_a_text_with_very_many_findings(spark, scratch):
    """A list of made-up checksums: what a finding costs must not grow with their number."""
    text = "é " + ", ".join(f"{i:040x}" for i in range(100_000)) + " end"
    rows = spark.createDataFrame([("list", text)], "path string, text string")
    found = scan_versions(rows, f"{scratch}/ledger", Workspace(spark)).join(rows, "path")
    got = found.select(spans_text(F.col("found")), redacted(F.col("text"), F.col("found"))).first()
    assert got[0] == by_hand(text)
    assert got[1] == "é " + ", ".join(["[removed]"] * 100_000) + " end"
