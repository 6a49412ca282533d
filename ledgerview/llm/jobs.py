"""Ready-to-run corpus jobs: ``job(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm import bpe, codes, decontaminate, maxent, quality, shards, simhash, templates, toxicity, urls
from ledgerview.llm.texts import held_out
from ledgerview.session import reliable_checkpoint

#: Hosts and sections decided by hand; the most specific entry counts.
SITE_RULES = (
    urls.UrlRule("allow", "com", "/*", named=True),
    urls.UrlRule("block", "example.com", "/en/*", named=True),
    urls.UrlRule("allow", "www.example.com", "/en/*", named=True),
    urls.UrlRule("block", "net", "/es/*", named=True),
    urls.UrlRule("block", "net", "/fr/*", named=True),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_ranks() -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in 4 bits at most."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    ranks = default_ranks()
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    return bpe.digest_ids(bpe.decode_documents(encoded, ranks))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document's quality from the votes of the rules."""
    traits = reliable_checkpoint(quality.with_traits(_table(spark, data_dir, "documents"), "doc_id"))
    judged = quality.judge_quality(traits)
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the labels is held out."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    out = held_out(F.col("doc_id"), 4, 2)
    scored = toxicity.score_toxicity(documents, labels, usable=~out)
    return scored.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "evidence"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier document has, up to variable fields."""
    return templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of benchmark items in every document."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "hit_spans",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model of the corpus; a seventh of it is held out."""
    out = held_out(F.col("doc_id"), 7, 2)
    scored = maxent.score_documents(_table(spark, data_dir, "documents"), learn=~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents over 8 shards by their id, and say where a ninth shard would move them."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sizes = _table(spark, data_dir, "documents").select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    return shards.shard_rows(sizes, "doc_id", 8).select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 8 entry numbers, with what the compression loses."""
    return codes.compress_vectors(_table(spark, data_dir, "embeddings")).withColumn("code", F.lower(F.hex("code")))
