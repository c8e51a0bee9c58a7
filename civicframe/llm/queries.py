"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.llm import bpe, centroids, decontamination, embeddings, fingerprints, id_store, jaccard, packing, periodic_runs, quality, secrets, substrings
from civicframe.llm.tokens import tokenizer_file
from civicframe.session import Workspace

SEQUENCE_TOKENS = 2048
#: Documents that score less are rejected.
KEPT_SCORE = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again; digests of
    both let a reader compare runs, tools and texts without moving them."""
    coded = bpe.encode_texts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; a digest stands
    for each packed piece's ids."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, Workspace(spark), end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 20 or more words that stands earlier in the
    corpus; the digest is that of the words that stay."""
    result = substrings.remove_repeats(read(spark, folder, "documents"), Workspace(spark))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of near duplicates (word 5-grams with a Jaccard
    similarity of 0.8 or more) and how many documents it is that close to."""
    return jaccard.near_duplicates(read(spark, folder, "documents"), Workspace(spark)).select("doc_id", "class_id", "n_links")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many others have a cosine of 0.95 or more with it, and
    whether it is the one to keep of those connected so."""
    found = embeddings.near_duplicate_vectors(read(spark, folder, "embeddings"), Workspace(spark))
    return found.select("vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, each taken as a path whose text is its version.
    The ledger starts empty here; a team keeps it between runs."""
    space = Workspace(spark)
    found = secrets.scan_versions(read(spark, folder, "documents"), space.path("secret-ledger"), space, path="doc_id")
    kinds = [secrets.count_kind(F.col("found"), i).alias(f"n_{rule.kind}") for i, rule in enumerate(secrets.BASE_RULES.rules)]
    rows = found.select("doc_id", *kinds, secrets.spans_text(F.col("found")).alias("spans"))
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and an edited form of each; ``n_near`` counts
    the other documents whose fingerprint is as near as those of texts with a
    Jaccard similarity of 0.8."""
    space = Workspace(spark)
    prints = fingerprints.fingerprint_edits(read(spark, folder, "documents"), space)
    others = tuple(c for c in prints.columns if c != "doc_id")
    near = fingerprints.near_fingerprints(prints, space, carry=others)
    return near.select("doc_id", *others, F.col("n_links").alias("n_near"))


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token ids and read every one back by key."""
    path = Workspace(spark).path("id-store")
    id_store.write_store(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    found = id_store.read_store(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def held_out() -> Column:
    """A fifth of the documents, by the CRC-32 of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model fitted on labelled ones."""
    docs = read(spark, folder, "documents")
    model = quality.train(docs, read(spark, folder, "labels"), usable=~held_out())
    scores = quality.score(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document, the passages that repeat themselves: how many there are, the
    longest one, and digests of all of them and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs, carry=("doc_id",))
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS size, r.start, r.period)))")
    line = "concat_ws(',', r.start, r.length, r.period) || '\n'"
    rows = found.withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join(transform(runs, r -> {line}), '')").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of
    how many items; the digest lets a reader compare lists of items."""
    found = decontamination.find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"), Workspace(spark), carry=("doc_id",))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_at")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding and how well the clusters fit; a digest names
    each centroid."""
    vectors, clusters = centroids.cluster(read(spark, folder, "embeddings"), Workspace(spark))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    total = F.sum("inertia").over(Window.partitionBy())  # one row per cluster
    facts = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), digest.alias("centroid_sha256"))
    return vectors.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
