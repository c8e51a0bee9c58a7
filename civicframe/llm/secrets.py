"""Find secrets in every version of every file, scanning each content once.

Contents are addressed by their SHA-256.  A ledger on shared storage keeps, for
each content and version of the rules, what was found; a run scans only pairs
that are not in it and joins all paths with the findings.  Everything runs as
built-in Spark expressions.

A null text counts as empty.  Every input row gives one result row, so repeated
rows and paths stay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.session import Workspace, path_exists

FOUND = "array<struct<start:int,kind:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose
    ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class RuleSet:
    version: str
    rules: tuple[Rule, ...]


#: Assigned credentials, cloud access key ids, long hexadecimal strings.  A run of
#: access-key or hexadecimal characters is one match, so the least length can
#: stand in the pattern; for assignments it can't, since a short value still uses
#: up its text.
BASE_RULES = RuleSet(
    "base-1",
    (
        Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
        Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    ),
)


#: Spark copies an array or text when something is added to it.  Findings are
#: therefore gathered in blocks of this size, and the blocks joined afterwards.
BLOCK = 512


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """Where the blocks of an array start (from 1)."""
    return F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of a rule's matches: what lies between them gives their places."""
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        value = part["hit"] if rule.group == 0 else F.regexp_extract(part["hit"], rule.pattern, rule.group)
        new = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.least, F.concat(state["found"], new)).otherwise(state["found"]).alias("found"))

    def none(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(FOUND).alias("found"))

    def all_blocks(parts: Column) -> Column:
        def block(state: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(parts, first, F.lit(BLOCK)), none(state["at"]), step)
            return _once(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["found"], o["found"]).alias("found")))

        return F.aggregate(_blocks(parts), none(F.lit(0)), block, lambda state: state["found"])

    return _once(parts, all_blocks)


def find_secrets(text: Column, rules: RuleSet) -> Column:
    """All spans in a text, by start and then in the order of the rules."""
    return F.array_sort(F.concat(*(_matches(text, rule, i) for i, rule in enumerate(rules.rules))))


def scan_versions(versions: DataFrame, ledger: str, space: Workspace, *, path: str = "path", text: str = "text", rules: RuleSet = BASE_RULES) -> DataFrame:
    """Scan what the ledger lacks, add it there, and return for each row of
    ``versions`` its path, ``blob`` (SHA-256 of the text) and ``found``: spans of
    start, end (exclusive) and kind (the rule's number) in code points.

    ``ledger`` is a folder on shared storage, made when missing.  Each run adds a
    folder of its own.  Every row there is complete in itself, so a run that is
    cut short leaves contents either scanned or still to scan.
    """
    spark = versions.sparkSession
    rows = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = space.materialize(rows.select("path", "blob"), "paths")

    wanted = paths.groupBy("blob").agg(F.min("path").alias("from_path"))
    known = f"{ledger}/rules={rules.version}"
    if path_exists(spark, known):
        wanted = wanted.join(spark.read.option("recursiveFileLookup", "true").parquet(known).select("blob"), "blob", "left_anti")
    # each content is read from one path only; the texts move by path, so many copies of one don't meet
    unseen = rows.withColumnRenamed("blob", "own_blob").join(wanted, F.col("path").eqNullSafe(F.col("from_path")) & (F.col("own_blob") == F.col("blob")))
    findings = unseen.select("blob", find_secrets(F.col("text"), rules).alias("found")).dropDuplicates(["blob"])
    batch = f"{known}/batch-{space.path('batch').rsplit('-', 1)[-1]}"
    findings.write.parquet(batch)

    # two runs at once may have scanned the same content; stored apart, so that Spark can
    # split the paths of a very common content in the join
    ledger_rows = spark.read.option("recursiveFileLookup", "true").parquet(known)
    ledger_rows = space.materialize(ledger_rows.join(paths.select("blob"), "blob", "left_semi").dropDuplicates(["blob"]), "findings")
    return paths.join(ledger_rows, "blob").select(F.col("path").alias(path), "blob", "found")


def spans_text(found: Column, rules: RuleSet = BASE_RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules.rules))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(found: Column, number: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == number)).cast("long")


def redacted(text: Column, found: Column, mark: str = "[removed]") -> Column:
    """The text with each found span replaced; overlapping ones by one mark."""

    def block(state: Column, first: Column) -> Column:
        spans = F.slice(found, first, F.lit(BLOCK))
        end = F.greatest(state["at"], F.array_max(F.transform(spans, lambda s: s["end"])))
        # the block's own stretch of text, so that a place is not sought from the text's start
        own = F.struct(state["at"].alias("from"), F.substring(text, state["at"] + 1, end - state["at"]).alias("text"))

        def step(at: Column, span: Column, own: Column) -> Column:
            before = F.substring(own["text"], at["at"] - own["from"] + 1, F.greatest(span["start"] - at["at"], F.lit(0)))
            done = F.when(span["start"] >= at["at"], F.concat(at["done"], before, F.lit(mark))).otherwise(at["done"])
            return F.struct(F.greatest(at["at"], span["end"]).alias("at"), done.alias("done"))

        done = _once(own, lambda o: F.aggregate(spans, F.struct(o["from"].alias("at"), F.lit("").alias("done")), lambda at, span: step(at, span, o), lambda at: at["done"]))
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(done)).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    return F.aggregate(_blocks(found), start, block, lambda s: F.concat(F.array_join(s["done"], ""), F.substring(text, s["at"] + 1, F.length(text))))
