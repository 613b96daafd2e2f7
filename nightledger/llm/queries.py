"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.contamination import find_passages
from nightledger.llm.labelled import held_out
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import find_near_duplicates
from nightledger.llm.quality import quality_score, train_quality
from nightledger.llm.repeated_bytes import remove_repeated_bytes
from nightledger.llm.repeated_spans import remove_repeated_spans
from nightledger.llm.sharding import shard_documents
from nightledger.llm.spelling import group_spellings
from nightledger.llm.text_rules import apply_rules
from nightledger.llm.toxicity import toxicity_score, train_toxicity
from nightledger.llm.urls import filter_urls
from nightledger.llm.warc import assemble_captures, page_id, read_warc, write_warc
from nightledger.llm.whitening import whiten
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table

SHARDS = 24
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def sampled_splitter_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards of nearly equal size in bytes."""
    return (shard_documents(_table(spark, sf_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 1, 2, 3 in turn."""
    return (mix_sources(_table(spark, sf_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and of which items."""
    found = find_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id", "overlap.n_words", n_hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality, by a network trained on labelled ones."""
    documents = _table(spark, sf_dir, "documents")
    network = train_quality(documents, _table(spark, sf_dir, "labels"))
    return _scored(documents, quality_score(F.col("text"), network), 0.3)


def toxicity_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic, by a regression trained on labelled ones."""
    documents = _table(spark, sf_dir, "documents")
    weights = train_toxicity(documents, _table(spark, sf_dir, "labels"))
    return _scored(documents, toxicity_score(F.col("text"), weights), 0.5)


def _scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def perplexity_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts of each document and whether rules and perplexity bands keep it."""
    return (apply_rules(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "log_perplexity"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with length and digest of its payload."""
    folder = new_run_folder(spark, "archive")
    write_warc(_table(spark, sf_dir, "pages"), f"{folder}/warc", date="2024-01-01T00:00:00Z")
    records = write_table(read_warc(spark, f"{folder}/warc", payloads=False), f"{folder}/records")
    return assemble_captures(records).select(
        page_id(F.col("metadata")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id(F.col("original.metadata")).alias("refers_to"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules for hosts and paths or by the words in it."""
    return filter_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier run of twenty, and a digest of the others."""
    return (remove_repeated_spans(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sharing three quarters of their five-word shingles."""
    return find_near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 that occur elsewhere, and a digest of the others."""
    return (remove_repeated_bytes(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usual form of each word that occurs three times or more."""
    return group_spellings(_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding on its table's first sixteen principal components, scaled to unit variance."""
    return (whiten(_table(spark, sf_dir, "embeddings"))
            .withColumn("deviation", F.expr("try_cast(deviation as long)")))
