"""Items of the enriched stream: validity, explosion, windows and the grace rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions import reasons
from salesledger.functions.time import add_ms, window_end, window_start
from salesledger.operators.topics import RECORD_ID, decoded_enriched, distinct_records


def checked_enriched(enriched_topic: DataFrame, with_digest: bool = False) -> DataFrame:
    """Decoded enriched records (copies not yet removed) with their refusal reason or null."""
    d = decoded_enriched(enriched_topic, with_digest)
    return d.withColumn(
        "reject_reason",
        reasons.enriched_check(F.struct(F.col("malformed"), F.col("products"))),
    )


def validate_enriched_orders(enriched_topic: DataFrame) -> DataFrame:
    """Each distinct enriched record's refusal reason, or null when the sales fold can use it."""
    return distinct_records(checked_enriched(enriched_topic)).select("partition", "offset", "reject_reason")


def checked_prices(enriched_topic: DataFrame) -> DataFrame:
    """Decoded enriched records with their refusal reason, cut to what sales need: product ids and prices."""
    products = F.transform("products", lambda p: F.struct(p["id"].alias("id"), p["price"].alias("price")))
    return checked_enriched(enriched_topic).select(*RECORD_ID, "timestamp", "reject_reason", products.alias("products"))


def valid_enriched(enriched_topic: DataFrame, with_names: bool = True) -> DataFrame:
    """Valid enriched records (copies not yet removed).

    Without names, each product is cut to (id, price) before any shuffle.
    """
    v = checked_enriched(enriched_topic).filter(F.col("reject_reason").isNull())
    products = F.col("products")
    if not with_names:
        products = F.transform(products, lambda p: F.struct(p["id"].alias("id"), p["price"].alias("price")))
    return v.select(*RECORD_ID, "timestamp", products.alias("products"))


def explode_items(records: DataFrame) -> DataFrame:
    """One row per product occurrence; pos is the 0-based list index.

    The product's id becomes product_id; its name (when the records carry
    names) and price become columns of their own.
    """
    cols = [c for c in records.columns if c != "products"]
    fields = [f for f in ("name", "price") if f in _fields(records, "products")]
    exploded = records.select(*cols, F.posexplode("products").alias("pos", "_p"))
    return exploded.select(
        *cols, "pos", F.col("_p.id").alias("product_id"), *[F.col(f"_p.{f}").alias(f) for f in fields]
    )


def _fields(df: DataFrame, array_col: str) -> list[str]:
    return [f.name for f in df.schema[array_col].dataType.elementType.fields]


def explode_order_items(enriched_topic: DataFrame) -> DataFrame:
    """Items of valid distinct enriched records, re-keyed by product id."""
    recs = distinct_records(valid_enriched(enriched_topic))
    return explode_items(recs).select(
        "partition", "offset", "pos", "product_id", "name", "price", "timestamp"
    )


def distinct_items(enriched_topic: DataFrame) -> DataFrame:
    """Items (id and price) of valid enriched records, one per (record, list position).

    Copies are removed after the explode: item rows hold only fixed-width
    columns, so this runs as a hash aggregate that is partial before its
    shuffle.
    """
    items = explode_items(valid_enriched(enriched_topic, with_names=False))
    return items.dropDuplicates([*RECORD_ID, "pos"])


def assign_hourly_window(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Items with their epoch-aligned, half-open tumbling window."""
    items = distinct_items(enriched_topic)
    start = window_start(F.col("timestamp"), cfg.window_ms)
    return items.select(
        "partition",
        "offset",
        "pos",
        "product_id",
        "timestamp",
        start.alias("window_start"),
        window_end(start, cfg.window_ms).alias("window_end"),
    )


def with_stream_time(
    records: DataFrame,
    cfg: LedgerConfig = DEFAULT,
    carried: DataFrame | None = None,
    row_key: tuple[str, ...] = ("offset",),
) -> DataFrame:
    """Distinct rows with their partition's stream time.

    Stream time of a row is the greatest timestamp of the rows of its topic
    partition up to and including it in offset order.  ``records`` must hold
    only rows that carry items (others do not move the clock) and may still
    hold copies; a row is identified by topic, partition and ``row_key``
    (the offset for records, offset and pos for items).

    A running maximum over a whole topic partition would put that partition
    (and the hot customer's) on one task.  Instead copies are removed, offsets
    are cut into slices of ``cfg.offset_slice`` and rows go through one
    shuffle on (topic, partition, slice), after which a sorted window per
    slice yields the running maximum.  The maximum of all earlier slices
    comes from a per-slice table (one row per slice) joined back on the same
    keys.

    ``carried`` optionally gives a starting clock per topic partition
    (columns topic, partition, stream_time), for micro-batches that continue an
    earlier stream.
    """
    # Record ids are never null; saying so up front keeps Catalyst from adding a null filter to
    # one branch only, which would stop both branches from sharing the shuffle below.
    ids_known = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    # Copies go first, in an aggregate that is partial before its shuffle: even a record copied
    # into a third of all rows collapses inside each map task instead of filling one slice's task.
    distinct = records.filter(ids_known).dropDuplicates(["topic", "partition", *row_key])
    sliced = distinct.withColumn("_slice", F.expr(f"`offset` div {int(cfg.offset_slice)}"))
    # Partitioned on exactly the window and join keys, so neither needs another exchange.
    local = sliced.repartition("topic", "partition", "_slice")
    slice_max = local.groupBy("topic", "partition", "_slice").agg(F.max("timestamp").alias("_slice_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select("topic", "partition", "_slice", F.max("_slice_max").over(earlier).alias("_before"))
    if carried is not None:
        prefix = prefix.join(
            carried.select("topic", "partition", F.col("stream_time").alias("_carried")), ["topic", "partition"], "left"
        ).select("topic", "partition", "_slice", F.greatest("_before", "_carried").alias("_before"))
    running = (
        Window.partitionBy("topic", "partition", "_slice")
        .orderBy(*row_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = local.withColumn("_run", F.max("timestamp").over(running))
    return (
        local.join(prefix, ["topic", "partition", "_slice"], "left")
        .withColumn("stream_time", F.greatest("_run", "_before"))
        .drop("_slice", "_run", "_before")
    )


def judge_items(items: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Items with stream time, given their window and the on-time verdict."""
    start = window_start(F.col("timestamp"), cfg.window_ms)
    end = window_end(start, cfg.window_ms)
    return (
        items.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("on_time", add_ms(F.col("window_end"), cfg.grace_ms) > F.col("stream_time"))
    )


def clocked_records(enriched_topic: DataFrame, with_names: bool = False) -> DataFrame:
    """Valid enriched records that carry items (only these move the clock), copies not yet removed."""
    return valid_enriched(enriched_topic, with_names=with_names).filter(F.size("products") > 0)


def judge_records(records: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Items of :func:`clocked_records` (or a stored copy of them) judged by the grace rule.

    Records are exploded before copies are removed: item rows hold only
    fixed-width columns, so the copy removal runs as a hash aggregate.
    """
    items = with_stream_time(explode_items(records), cfg, row_key=("offset", "pos"))
    return judge_items(items, cfg)


def graced_items(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT, with_names: bool = False) -> DataFrame:
    """Every item of the enriched stream judged by the grace rule."""
    return judge_records(clocked_records(enriched_topic, with_names), cfg)


def apply_grace_period(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Each item, on time or late by the grace after its window's end against its partition's stream time."""
    return grace_verdicts(graced_items(enriched_topic, cfg))


def grace_verdicts(judged: DataFrame) -> DataFrame:
    """The verdict columns of judged items."""
    return judged.select(
        "partition", "offset", "pos", "product_id", "timestamp", "window_end", "stream_time", "on_time"
    )
