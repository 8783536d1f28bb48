"""Parameters shared by the jobs: window size, grace, stream names and stream-time slicing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LedgerConfig:
    """Tunable constants.

    window_ms:      tumbling window size (one hour).
    grace_ms:       how long after a window's end late items are still accepted
                    (five minutes).
    orders_topic:   name of the order stream.
    enriched_topic: name of the enriched order stream.
    offset_slice:   number of consecutive offsets of one topic partition that
                    are ordered together when computing stream time.  Slices
                    spread a hot partition over all tasks; the per-slice
                    table that carries the clock between slices has one row
                    per slice.  Only affects parallelism, never results.
    """

    window_ms: int = 3_600_000
    grace_ms: int = 300_000
    orders_topic: str = "orders"
    enriched_topic: str = "enriched-orders"
    offset_slice: int = 1 << 14


DEFAULT = LedgerConfig()


def session_defaults(spark: SparkSession) -> None:
    """Session settings the jobs are designed for.

    Window arithmetic is done on epoch milliseconds, so results do not depend
    on the session time zone; UTC only makes displayed timestamps match.
    Adaptive execution lets Spark broadcast a join side once its measured
    size is small and split skewed join partitions (hot products, the
    customer that owns a tenth of all orders).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Streaming state may outgrow the executors' memory.
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
