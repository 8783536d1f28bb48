"""Helpers shared by the text operators: staged tables, ASCII folding and raw text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.sources.sinks import new_run_dir

#: Java pattern of the characters that separate words: space, tab and the line breaks of ASCII.
SPACES = r"[\x20\x09-\x0D]+"

#: Spark's setting to remove a query's shuffle files when the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query run in here as soon as it ends."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps then read a table that survives the loss of an executor, and
    joins against it start from a plain scan, which lets adaptive execution
    split hot keys.  The table replaces the shuffle files that led to it, so
    Spark removes them at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    with brief_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> None:
    """Hand texts to Python in batches of at most a thousand rows, so long texts fit in a worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null or blank text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{SPACES}|{SPACES}\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
