"""From raw documents to shards of training text, stage by stage.

``run`` applies the stages to the documents of a data folder and stores what each one keeps.
Every stage is a function of the session, the documents that its predecessor kept and the data
folder with the labels and the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.contamination import find_passages
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import find_near_duplicates
from nightledger.llm.quality import quality_score, train_quality
from nightledger.llm.queries import SHARDS
from nightledger.llm.sharding import shard_documents
from nightledger.session import new_run_folder
from nightledger.sources.tables import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is under 0.3; null texts count as empty."""
    network = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), network) >= 0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of each group of near duplicates, the document with the smallest id.

    Documents without words are no duplicates; nor are those with a null id.
    """
    others = find_near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item, or all of a shorter one."""
    # The whole row goes along as one column, so none of its names can clash.
    rows = docs.select("text", F.struct("*").alias("document"))
    found = find_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("overlap.spans") == 0).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; one that enters twice is there twice."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    return (rows.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there, with the size and checksum of its text.

    Returns the documents with these columns; they replace any of the same names. Rows that repeat
    both id and text count as copies of one document.
    """
    shards = shard_documents(docs, SHARDS)
    own = [name for name in docs.columns if name not in shards.columns]
    # Ids alone don't tell rows with a null id apart. Nulls inside a struct are equal.
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    rows = (docs.select(F.struct("doc_id", checksum).alias("dealt"), F.struct(*own).alias("document"))
            .dropDuplicates(["dealt"]))
    return (shards.withColumn("dealt", F.struct("doc_id", "text_crc32")).join(rows, "dealt")
            .select(*shards.columns, "document.*"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored and read again by the next."""
    folder = new_run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
