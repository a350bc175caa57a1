"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``. Each row is judged by itself, also where an id is repeated or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import near_text, packing, pseudonyms, quality
from tablesync.llm.store import read, saved, unused


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality classifier scores below one half."""
    rows, row = _numbered(docs)
    scores = quality.classify(rows, read(spark, sf_dir, "labels"), F.lit(True), row)
    return rows.join(scores.where("score < 0.5").select(row), row, "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate texts, keep the document with the smallest id."""
    rows, row = _numbered(docs)
    groups = near_text.near_duplicates(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(*docs.columns)


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in training sequences, with the token ids of every piece."""
    return packing.pack_documents(docs, with_tokens=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("private_values", replace_private_values),
    ("packing", pack_sequences),
]


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written once so that every reader sees the same, and its column's name."""
    row = unused(docs, "row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written once and read by the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
