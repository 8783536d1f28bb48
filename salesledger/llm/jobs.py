"""The operations of this package as jobs over a folder of tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.lexical_search import build_index, search
from salesledger.llm.licenses import scan_licenses
from salesledger.llm.line_runs import drop_repeated_runs
from salesledger.llm.mixing import mix_sources
from salesledger.llm.neighbours import nearest_neighbours
from salesledger.llm.packing import pack_documents
from salesledger.llm.personal_data import find_personal_data, listed
from salesledger.llm.quality_model import fit_quality_model, score_quality
from salesledger.llm.rules import judge_documents, learn_rules, text_statistics
from salesledger.llm.simhash import near_duplicates
from salesledger.llm.texts import staged
from salesledger.llm.warc import page_records, read_archives, write_archives
from salesledger.sources.sinks import new_run_dir
from salesledger.sources.tables import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is set aside for judging what was learned: true for a fifth of them."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return pack_documents(_read(spark, base_dir, "documents"), tokenizer_file()).drop("filled")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the licences that each document names, to decide what may be trained on."""
    return scan_licenses(_read(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every document its group of near copies."""
    return near_duplicates(_read(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locate addresses, phone, card and network numbers in every document, to mask them before training."""
    found = find_personal_data(_read(spark, base_dir, "documents"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(("email", "ip", "card", "phone"))],
        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model fitted to the labels that are not held out."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    model = fit_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    return drop_repeated_runs(_read(spark, base_dir, "documents")).select("doc_id", "removed_lines", "text")


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list what the archives hold."""
    path = new_run_dir(spark, "archives")
    write_archives(_read(spark, base_dir, "pages"), path)
    return page_records(read_archives(spark, path, payloads=False))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan a training order in which small sources are shown up to twice."""
    return mix_sources(_read(spark, base_dir, "documents"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the ten nearest vectors for every hundredth one."""
    vectors = _read(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject every document by readable rules, learned from the labels that are not held out."""
    counts = staged(text_statistics(_read(spark, base_dir, "documents")), "rules")
    rules = learn_rules(counts, _read(spark, base_dir, "labels").where(~held_out()))
    judged = judge_documents(counts, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the documents that come closest to each benchmark item by their words, to look for leaked ones."""
    return search(build_index(_read(spark, base_dir, "documents")), _read(spark, base_dir, "benchmark"))
