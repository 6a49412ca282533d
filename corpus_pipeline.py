"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before kept.
``run`` writes every stage's result to the shared folder and reads it again, so a lost
executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm import bpe, decontaminate, quality, simhash, templates
from ledgerview.llm.jobs import default_ranks
from ledgerview.llm.texts import replace_text
from ledgerview.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by how far they can be trusted, judge good."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has."""
    return templates.drop_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of benchmark items."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return replace_text(docs, decontaminate.remove_contamination(docs, items))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: every document's token ids, and its text as decoded from them."""
    ranks = default_ranks()
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-").lower())
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
