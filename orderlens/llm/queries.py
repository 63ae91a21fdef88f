"""The text operators bound to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    audit, bpe, classifier, compression, leaks, passages, quality, resampling, secrets, similar, suffixes, warc,
)
from orderlens.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds."""
    done = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that started before."""
    done = suffixes.remove_repeated_strings(_table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether it is kept."""
    judged = quality.judge(_table(spark, folder, "documents"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(f"quality.{name}" for name in names))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the decoded text."""
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of each kind in every document, and where they stand."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.KNOWN))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(secrets.KNOWN)),
        F.sha2(secrets.describe(known), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id that it reaches by links of 90 % similarity."""
    return similar.similar_documents(_table(spark, folder, "documents"))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labelled = labels.where(fold("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    weights = classifier.fit(documents, labelled)
    return classifier.score(documents, weights).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def compression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a byte model of those outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    scored = compression.score_texts(documents, documents.where(fold("doc_id", 5) != 1))
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, with the place and the number of changed words."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order."""
    return audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for texts like the benchmark's, and the documents drawn by it."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archive: size and digest of each payload, and where it is stored."""
    archive = f"{shared_folder(spark)}/web-archive-{uuid.uuid4().hex}"
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
