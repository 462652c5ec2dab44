"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables labels and
benchmark, and returns the documents it keeps. The last one adds shard and slot.
Rows with a null doc_id cannot be told apart and are left out by the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwise.llm.decontaminate import leaked_passages
from fillwise.llm.joins import join_checked
from fillwise.llm.mixing import mix_sources, tempered_weights
from fillwise.llm.near_dedup import near_duplicates
from fillwise.llm.quality import KEPT_FROM, score_quality
from fillwise.llm.shards import interleaved_shards
from fillwise.session import work_dir
from fillwise.sinks.stage import stage

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained classifier does not reject."""
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("score") >= KEPT_FROM).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates over five words; repeated rows count as copies."""
    removed = stage(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "near-duplicates")
    return join_checked(docs.where("doc_id IS NOT NULL"), removed, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaked = stage(leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct(), "leaked-documents")
    return join_checked(docs, leaked, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in proportion to their row counts to the power 0.7, as many rows in all as before."""
    return mix_sources(docs, tempered_weights(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shards with equal row counts and mixtures; the copies of one document are numbered, which spreads them."""
    copies = Window.partitionBy("doc_id").orderBy("source")
    numbered = docs.withColumn("_copy_number", F.row_number().over(copies))
    return interleaved_shards(numbered, SHARDS, row_key=("doc_id", "_copy_number")).drop("_copy_number")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for number, (_, function) in enumerate(STAGES):
        function(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
