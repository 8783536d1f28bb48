"""The hourly sales table that streaming jobs keep current, in Parquet folders that are only added to.

* ``items/day=<day>``     - every item consumed, late ones too.
* ``hours/batch_id=<n>``  - after micro-batch n, per topic partition and hour: the offset from
  which its items are late, and the greatest offset of its items.
* ``sales/day=<day>``     - the table's rows.  A revised row is written again; that of the latest
  micro-batch counts.

An item is late if a record before it, or its own, lies the grace beyond the end of its hour.  So each
hour has one offset per topic partition from which its items are late, whatever order they arrive in.
A micro-batch sums up only the hours' products that it adds to, and the hours in which an item that had
counted turned late because a record came after others with higher offsets.

A retried micro-batch adds the same rows again.  That changes nothing: items are told apart by record
and list position, which also drops copies of records, and the other two folders hold results, not steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import add_ms, utc_date, window_start
from salesledger.operators.sales import stream_order_key
from salesledger.operators.topics import RECORD_ID
from salesledger.sources.sinks import exists, write_batch

TABLE_NAME = "hourly_sales"

#: The batch number of past records that are loaded as a whole: before every micro-batch.
LOADED = -1

PARTITION = ["topic", "partition"]
ROWS = "window_start TIMESTAMP, product_id BIGINT, quantity BIGINT, total_price_paid DECIMAL(28,2), latest_price DECIMAL(18,2), batch_id BIGINT"
ITEMS = (
    "topic STRING, partition INT, offset BIGINT, pos INT, product_id BIGINT, price DECIMAL(18,2), timestamp TIMESTAMP, "
    "window_start TIMESTAMP, day DATE"
)

_TABLE = """
SELECT window_start, window_start + INTERVAL {window_ms} MILLISECONDS AS window_end, product_id, latest_price, total_price_paid, quantity
FROM (
  SELECT window_start, product_id, max_by(latest_price, batch_id) AS latest_price,
         max_by(total_price_paid, batch_id) AS total_price_paid, max_by(quantity, batch_id) AS quantity
  FROM parquet.`{table_dir}/sales` WHERE {which}
  GROUP BY window_start, product_id
) WHERE quantity > 0
"""


def _append(rows: DataFrame, path: str) -> None:
    """Add rows to the folders of their days, in files of a sensible size."""
    rows.withColumn("day", utc_date(F.col("window_start"))).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def create_table(spark: SparkSession, table_dir: str) -> None:
    """Make an empty table, unless there is one; without this, a table that nothing was written to can't be read."""
    spark.createDataFrame([], ROWS).write.mode("ignore").parquet(f"{table_dir}/sales/day=1970-01-01")


def read_hourly_sales(spark: SparkSession, table_dir: str, cfg: LedgerConfig = DEFAULT, which: str = "true") -> DataFrame:
    """The hourly sales table as of now; ``which`` can narrow down the micro-batches to look at."""
    create_table(spark, table_dir)
    return spark.sql(_TABLE.format(window_ms=cfg.window_ms, table_dir=table_dir, which=which))


def name_table(spark: SparkSession, table_dir: str, name: str = TABLE_NAME, cfg: LedgerConfig = DEFAULT) -> None:
    """Let the view ``name`` show the table in this folder, in place of what it showed before.

    Every query sees the micro-batches written until then.  With a metastore, the view
    outlives the application and others can read it too.
    """
    create_table(spark, table_dir)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_TABLE.format(window_ms=cfg.window_ms, table_dir=table_dir, which='true')}")


def with_live_quantity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table with ``live_quantity``, the units that came after past records were loaded."""
    loaded = read_hourly_sales(spark, table_dir, which=f"batch_id = {LOADED}")
    loaded = loaded.select("window_start", "product_id", F.col("quantity").alias("_loaded"))
    sales = read_hourly_sales(spark, table_dir)
    live = F.col("quantity") - F.coalesce("_loaded", F.lit(0))
    return sales.join(loaded, ["window_start", "product_id"], "left").select(*sales.columns, live.alias("live_quantity"))


def hours_after(items: DataFrame, before: DataFrame | None, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per topic partition and hour, ``late_from`` and ``last_offset`` once ``items`` have come to what was ``before``."""
    held = items.select(*PARTITION, "window_start", F.lit(None).cast("long").alias("late_from"), F.col("offset").alias("last_offset"))
    # The last hour whose grace ends at or before the item's time; it ends that of all earlier ones too.
    ended = window_start(add_ms(F.col("timestamp"), -cfg.grace_ms - cfg.window_ms), cfg.window_ms)
    rows = held.unionByName(items.select(*PARTITION, ended.alias("window_start"), F.col("offset").alias("late_from")), allowMissingColumns=True)
    if before is not None:
        rows = rows.unionByName(before.select(held.columns))
    hours = rows.groupBy(*PARTITION, "window_start").agg(F.min("late_from").alias("late_from"), F.max("last_offset").alias("last_offset"))
    onward = Window.partitionBy(*PARTITION).orderBy(F.desc("window_start"))
    return hours.withColumn("late_from", F.min("late_from").over(onward))


def _read_hours(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/hours/batch_id={batch_id}").dropDuplicates([*PARTITION, "window_start"])


def _stored(spark: SparkSession, table_dir: str, days: set[str] | None = None) -> DataFrame:
    """The stored items, all or those of some days; no other folders are looked at."""
    path = f"{table_dir}/items"
    folders = [path] if days is None else [f"{path}/day={d}" for d in sorted(days)]
    if not folders:
        return spark.createDataFrame([], ITEMS)
    return spark.read.schema(ITEMS).option("basePath", path).parquet(*folders)


def _changed(new: DataFrame, before: DataFrame, after: DataFrame, table_dir: str) -> DataFrame:
    """The stored items of the hours' products whose sums a micro-batch changes, ``new`` being its items."""
    spark = new.sparkSession
    was = before.select(*PARTITION, "window_start", F.col("late_from").alias("was_late_from"), F.col("last_offset").alias("was_last"))
    turned = after.join(was, [*PARTITION, "window_start"]).where("late_from <= was_last and (was_late_from is null or late_from < was_late_from)")
    hours = turned.select("window_start").distinct()
    touched = new.select("window_start", "product_id").distinct()
    days = lambda rows: {str(r[0]) for r in rows.select(utc_date(F.col("window_start"))).distinct().collect()}
    again = days(hours)  # nearly always none
    if again:
        held = _stored(spark, table_dir, again).join(hours, "window_start", "left_semi")
        touched = touched.union(held.select("window_start", "product_id")).distinct()
    return _stored(spark, table_dir, again | days(new)).join(touched, ["window_start", "product_id"], "left_semi")


def add_items(items: DataFrame, table_dir: str, batch_id: int, cfg: LedgerConfig = DEFAULT) -> None:
    """Add a micro-batch's items (record id, ``pos``, ``product_id``, ``price``, ``timestamp``) to the table."""
    spark = items.sparkSession
    create_table(spark, table_dir)
    start = window_start(F.col("timestamp"), cfg.window_ms).alias("window_start")
    new = items.select(*RECORD_ID, "pos", "product_id", "price", "timestamp", start)
    # What the micro-batch before left, or the load if the stream carries on from loaded records.
    before = next((b for b in (batch_id - 1, LOADED) if b < batch_id and exists(spark, f"{table_dir}/hours/batch_id={b}/_SUCCESS")), None)
    if before is None:
        _append(new, f"{table_dir}/items")
        changed = new = _stored(spark, table_dir)
    else:
        new = new.persist()
        _append(new, f"{table_dir}/items")
        before = _read_hours(spark, table_dir, before)
    write_batch(hours_after(new, before, cfg), f"{table_dir}/hours", batch_id)
    after = _read_hours(spark, table_dir, batch_id)
    if before is not None:
        changed = _changed(new, before, after, table_dir)
    judged = changed.dropDuplicates([*RECORD_ID, "pos"]).join(after.drop("last_offset"), [*PARTITION, "window_start"])
    counts = F.col("late_from").isNull() | (F.col("offset") < F.col("late_from"))
    # Products whose items are all late keep a row, so that it replaces an earlier one.
    rows = judged.groupBy("window_start", "product_id").agg(
        F.count_if(counts).alias("quantity"),
        F.coalesce(F.sum(F.when(counts, F.col("price"))), F.lit(0)).cast("decimal(28,2)").alias("total_price_paid"),
        F.max_by("price", F.when(counts, stream_order_key())).alias("latest_price"),
    )
    _append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{table_dir}/sales")
    new.unpersist()


def closed_until(spark: SparkSession, table_dir: str, batch_id: int):
    """The start of the last hour in which no item can count any more after a micro-batch, or None.

    That needs every topic partition with items to have left the hour and its grace behind.
    """
    if batch_id < 0 or not exists(spark, f"{table_dir}/hours/batch_id={batch_id}"):
        return None
    ended = F.max(F.when(F.col("late_from").isNotNull(), F.col("window_start")))
    each = _read_hours(spark, table_dir, batch_id).groupBy(*PARTITION).agg(ended.alias("ended"))
    return each.agg(F.when(F.count("*") == F.count("ended"), F.min("ended"))).first()[0]


def feed_closed_hours(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Add the hours that a micro-batch closed to the folder ``closed``."""
    if exists(spark, f"{table_dir}/closed/batch_id={batch_id}/_SUCCESS"):
        return  # a retry
    before, now = (closed_until(spark, table_dir, b) for b in (batch_id - 1, batch_id))
    sales = read_hourly_sales(spark, table_dir)
    newly = F.lit(now is not None) & (F.col("window_start") <= F.lit(now))
    if before is not None:
        newly &= F.col("window_start") > F.lit(before)
    write_batch(sales.where(newly), f"{table_dir}/closed", batch_id)
