"""Turns raw documents into packed training sequences.

Each stage takes what the one before it kept: reject poor documents, cut
passages that repeat across documents, keep one document of each group of near
copies, show small sources more often, and pack the tokens into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.jobs import held_out, tokenizer_file
from salesledger.llm.line_runs import drop_repeated_runs
from salesledger.llm.mixing import mix_sources
from salesledger.llm.packing import pack_documents
from salesledger.llm.quality_model import fit_quality_model, score_quality
from salesledger.llm.simhash import near_duplicates
from salesledger.sources.sinks import new_run_dir
from salesledger.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted to the labels, does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scores = score_quality(docs, fit_quality_model(docs, labels.where(~held_out())), keep=docs.columns)
    return scores.where("predicted = 1").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too; documents that were nothing else go."""
    cut = drop_repeated_runs(docs)
    return cut.where("removed_lines = 0 or text != ''").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources.  Their order does not matter: packing deals them out anew."""
    # Documents without an id are told apart by their text.
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    shown = mix_sources(docs.withColumn("doc_id", key)).select(F.col("doc_id").alias("shown"))
    return docs.join(shown, key == F.col("shown")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file()).drop("filled")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("SimHash near-dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    path = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
