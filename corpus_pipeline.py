"""The corpus pipeline: from raw documents to shards of a training set.

Each stage takes (spark, docs, base_dir), works on all rows that its
predecessor kept, and returns a frame. Stages pass their rows on as Parquet,
so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masquerade.llm import decontamination, mixing, near_duplicates, quality_model, sharding
from masquerade.session import run_dir
from masquerade.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality_model.without_low_quality(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    return decontamination.without_copies(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their shard and slot. Copies of a document are told apart, so that they are spread over the shards."""
    document = [F.col("doc_id"), F.crc32(F.coalesce("text", F.lit("")))]
    copy = F.row_number().over(Window.partitionBy(*document).orderBy(*document))
    numbered = docs.select(F.struct("*").alias("doc"), F.struct(*document, copy).alias("key"))
    return sharding.with_shards(numbered, [F.col("key")]).select("doc.*", "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table under base_dir."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
