"""Readers for the input tables, batch and streaming, with fixed schemas.

Every reader takes the path of one table (a Parquet file or a directory of
Parquet files).  Batch readers only name the columns; Catalyst prunes the
scan further to what the query uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Kafka's record layout, as captured to Parquet.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("catalog_pos", T.LongType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("time_from", T.TimestampType()),
        T.StructField("time_to", T.TimestampType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, fan_out: int = 8) -> DataFrame:
    """Spread an under-split scan over more cores before CPU-heavy decoding.

    A large input is read in many splits and is left alone.  A table stored
    as a few unsplittable files (one row group each) would otherwise be
    decoded by a handful of tasks; a round-robin exchange of the raw rows is
    far cheaper than JSON parsing on one core.  Each split is spread over at
    most ``fan_out`` tasks, so a small micro-batch on a large cluster does
    not turn into thousands of empty tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    target = min(cores, fan_out * max(splits, 1))
    if target > splits:
        return df.repartition(target)
    return df


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    return spread(_read(spark, path, SUBMISSION_SCHEMA))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    return spread(_read(spark, path, TOPIC_SCHEMA))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CATALOG_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, REQUEST_SCHEMA)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A growing directory of Parquet files (or one file) as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_submissions(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, SUBMISSION_SCHEMA, max_files_per_trigger)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic read as a stream from its earliest record."""
    return stream_table(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def with_own_time(records: DataFrame) -> DataFrame:
    """Records with ``headers``, timed by the header ``timestamp`` where they have it."""
    own = F.filter("headers", lambda h: h["key"] == "timestamp")
    sent = F.timestamp_millis(F.get(own, F.lit(0))["value"].cast("string").cast("long"))
    return records.withColumn("timestamp", F.coalesce(sent, "timestamp"))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A live Kafka topic from its earliest offset (needs the Kafka connector on the classpath).

    Produces the same columns as :func:`stream_topic`.  Not exercised by the
    tests, which use Parquet captures in Kafka's layout.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return with_own_time(reader.load()).select(*[f.name for f in TOPIC_SCHEMA.fields])
