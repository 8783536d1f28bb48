"""Writers: topic captures in Kafka's layout, quarantine and result tables.

A topic is stored as Parquet with Kafka's columns (key, value, topic,
partition, offset, timestamp).  Nothing is ever overwritten or deleted.
Streaming jobs add each micro-batch's rows to a folder of its own; a retried
one adds them again, so readers name the key that tells rows apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs never fall back to a machine-local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write state")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, to keep it and to use it more than once."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to ``<path>/batch_id=<n>``."""
    df.write.mode("append").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """The rows of all micro-batches under ``path`` with their ``batch_id``, one for each value of ``key``.

    A retried micro-batch adds its rows again, and so do copies of records in later ones.
    """
    return spark.read.parquet(path).dropDuplicates(list(key))


def append_to_topic(records: DataFrame, topic_dir: str) -> DataFrame:
    """Append records in Kafka's layout to a captured topic, and return those appended now.

    Everything that is published to a topic shares its folder, so its readers see all of it.
    """
    run = uuid.uuid4().hex
    records.withColumn("run", F.lit(run)).write.mode("append").parquet(topic_dir)
    return records.sparkSession.read.parquet(topic_dir).where(F.col("run") == run).drop("run")


def topic_dir(spark: SparkSession, topic: str) -> str:
    """Where the captured topic of that name lies under the shared folder."""
    return f"{shared_dir(spark)}/topics/{topic}"


def time_header(timestamp: Column) -> Column:
    """Kafka headers that hold a record's own time, in milliseconds since the epoch."""
    return F.array(F.struct(F.lit("timestamp").alias("key"), F.unix_millis(timestamp).cast("string").cast("binary").alias("value")))


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append records to a live Kafka topic (needs the Kafka connector).

    Spark can't set a record's time there, so it travels in a header, where
    :func:`salesledger.sources.tables.stream_kafka` finds it.
    """
    (
        df.select("key", "value", time_header(F.col("timestamp")).alias("headers"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
