"""Turn a folder of raw documents into token ids for training.

Each stage reads what the one before it kept.  ``run`` writes every stage's result to the
folder that the cluster shares and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, leaks, lines, quality, similar
from orderlens.llm.storage import free_name, passing_tables, written


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number each, and the name of its column: ids may be missing or shared.

    They are written, as a number must not change when a task is run again."""
    row = free_name(docs, "row_number")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _settled(result: DataFrame, name: str) -> DataFrame:
    """A stage's result, written before the tables that it was made from are deleted."""
    return written(result, name, lasting=True)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the threshold table.  Each row is judged by its text alone; NULL and
    empty texts fail, and repeated rows all pass or all fail."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier row has; those with no words left go.

    Every row is a document of its own, whatever its id, and rows count as earlier in the order
    in which they are stored.  Of repeated rows, the first keeps its lines.  Texts that lose
    nothing stay as they are, NULL and empty ones included."""
    with passing_tables(spark):
        rows, row = _numbered(docs.withColumn("n_chars", F.col("n_chars").cast("long")))
        cut = lines.remove_repeated_lines(rows, doc_id=row)
        left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(quality.WORD))
        changed = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        return _settled(left.withColumn("n_chars", changed).select(docs.columns), "documents-without-lines")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of those that share 80 % of their five-word sequences.

    The first is the one with the smallest doc_id; a NULL id counts as the smallest.  Every row is
    a document of its own: of rows with the same id (or none) and text one stays, and rows with
    the same id and different texts are compared like any others.  Texts without words all stay.
    """
    with passing_tables(spark):
        rows, row = _numbered(docs)
        found = similar.similar_documents(rows, doc_id=row, size=5, percent=80)
        found = found.select(F.col("doc_id").alias(row), F.col("component_id").alias("component"))
        found = written(found.join(rows.select(row, "doc_id"), row), "document-groups")
        groups = found.groupBy("component").agg(F.min(F.struct("doc_id", row)).alias("first"), F.count("*").alias("size"))
        later = found.join(groups.where("size > 1"), "component").where(F.col(row) != F.col("first")[row]).select(row)
        return _settled(rows.join(later, row, "left_anti").select(docs.columns), "documents-without-copies")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Each row is judged by its text alone; NULL and
    empty texts stay, and repeated rows all stay or all go."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids and the text that they decode to, one row for each row of ``docs``.
    NULL and empty texts have no tokens."""
    return bpe.decode(bpe.encode(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
