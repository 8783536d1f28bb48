"""Reads of the hourly sales table: latest window per product and time-ranged fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import add_ms, blocks_between, blocks_of, window_end, window_start
from salesledger.operators.sales import SALES_COLUMNS, stream_order_key

_MEASURES = [c for c in SALES_COLUMNS if c != "product_id"]
ANSWER_COLUMNS = ["request_id", "product_id", *_MEASURES]


def latest_windows(sales: DataFrame) -> DataFrame:
    """Each product's row with the greatest window_start.

    (window_start, product_id) is the table's key, so the greatest struct
    led by window_start is that row; the aggregate is partial before the
    shuffle, so each map task sends one row per product.
    """
    latest = F.max(F.struct(*[F.col(c) for c in _MEASURES])).alias("_row")
    return sales.groupBy("product_id").agg(latest).select(
        "product_id", *[F.col(f"_row.{c}").alias(c) for c in _MEASURES]
    )


def lookup_product_sales(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """The most recent window of every product asked for; absent products give no row."""
    asked = requests.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    return latest_windows(sales).join(asked, "product_id", "left_semi").select(
        "product_id", *_MEASURES
    )


def latest_sales_snapshot(sales: DataFrame) -> DataFrame:
    """Every product's most recent window: the table form of the per-product lookup."""
    return latest_windows(sales)


def _range_answers(sales: DataFrame, requests: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    ranged = requests.filter(
        F.col("product_id").isNotNull() & F.col("time_from").isNotNull() & F.col("time_to").isNotNull()
    )
    block = F.explode(blocks_between(F.col("time_from"), F.col("time_to"), cfg.window_ms)).alias("block")
    asked = ranged.select("request_id", "product_id", block)
    return asked.join(sales.withColumn("block", F.explode(blocks_of(F.col("window_start")))), ["product_id", "block"]).select(*ANSWER_COLUMNS)


def fetch_sales_windows(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the product's windows whose start lies in [time_from, time_to], oldest first."""
    return _range_answers(sales, requests).orderBy("request_id", "window_start")


def sales_request_answers(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every request: its product's latest window when both bounds are null,
    the windows starting within the bounds when both are set, nothing otherwise."""
    latest_asks = requests.filter(
        F.col("product_id").isNotNull() & F.col("time_from").isNull() & F.col("time_to").isNull()
    ).select("request_id", "product_id")
    latest = latest_asks.join(latest_windows(sales), "product_id").select(*ANSWER_COLUMNS)
    return latest.unionByName(_range_answers(sales, requests))


def sales_steps(judged_items: DataFrame) -> DataFrame:
    """What each moment of stream time added to each hourly window, from items judged by the grace rule.

    One row per (product_id, window_start, stream_time) with counted items:
    ``quantity``, ``total_price_paid`` and ``latest``, the arrival key and
    price of the last item.  A window has at most as many steps as it has
    milliseconds, however many items are sold in it.
    """
    return judged_items.filter("on_time").groupBy("product_id", "window_start", "stream_time").agg(
        F.count("*").alias("quantity"),
        F.sum("price").alias("total_price_paid"),
        F.max(F.struct(stream_order_key().alias("key"), F.col("price").alias("price"))).alias("latest"),
    )


def _summed(steps: DataFrame, cfg: LedgerConfig) -> DataFrame:
    sums = steps.groupBy("product_id", "window_start").agg(
        F.max("latest")["price"].alias("latest_price"),
        F.sum("total_price_paid").cast("decimal(28,2)").alias("total_price_paid"),
        F.sum("quantity").alias("quantity"),
    )
    return sums.withColumn("window_end", window_end(F.col("window_start"), cfg.window_ms)).select(*SALES_COLUMNS)


def _open_answers(steps: DataFrame, asks: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Per request, the windows still open when it was made, with their sums so far."""
    hours = F.sequence("first_open", window_start(F.col("requested_at"), cfg.window_ms), F.expr(f"INTERVAL {cfg.window_ms} MILLISECONDS"))
    asked = asks.withColumn("window_start", F.explode(hours)).filter(
        "time_from is null or window_start between time_from and time_to"
    )
    # Steps and requests in one order: each request sees the steps up to its own time.
    moments = steps.select("*", F.col("stream_time").alias("at"), F.lit(None).cast("long").alias("request_id"))
    moments = moments.unionByName(
        asked.select("request_id", "product_id", "window_start", F.col("requested_at").alias("at")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("product_id", "window_start").orderBy("at", F.col("request_id").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = moments.select(
        "request_id", "product_id", "window_start",
        window_end(F.col("window_start"), cfg.window_ms).alias("window_end"),
        F.max("latest").over(so_far)["price"].alias("latest_price"),
        F.sum("total_price_paid").over(so_far).cast("decimal(28,2)").alias("total_price_paid"),
        F.sum("quantity").over(so_far).alias("quantity"),
    )
    return seen.filter("request_id is not null and quantity > 0").select(*ANSWER_COLUMNS)


def _last_closed(sales: DataFrame, asks: DataFrame) -> DataFrame:
    """Per request for the latest window, the product's last window that had closed before it was made.

    Requests of one product that fall between the same two closings share one
    search, so a popular product is searched once an hour.
    """
    bounds = asks.select("product_id", F.col("first_open").alias("at")).distinct()
    rows = sales.select("product_id", F.col("window_start").alias("at"), F.struct(*_MEASURES).alias("row"))
    # A window that starts at the bound is still open: bounds come before rows of the same time.
    earlier = Window.partitionBy("product_id").orderBy("at", F.col("row").isNotNull())
    earlier = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.unionByName(bounds, allowMissingColumns=True)
    found = both.select("product_id", "at", F.col("row").isNull().alias("bound"), F.last("row", ignorenulls=True).over(earlier).alias("last"))
    found = found.filter("bound and last is not null").select("product_id", F.col("at").alias("first_open"), "last")
    return asks.join(found, ["product_id", "first_open"]).select("request_id", "product_id", *[F.col(f"last.{c}").alias(c) for c in _MEASURES])


def sales_answers_at_request_time(steps: DataFrame, requests: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Answer every request from the hourly sales table as it stood when the request was made.

    ``steps`` are those of :func:`sales_steps`.  An item is known from its
    stream time on, and a window takes none once the grace after its end is
    over.  So only the one or two windows open at the request's time need
    their sums so far; all earlier ones are final.  Which windows answer is as
    in :func:`sales_request_answers`.
    """
    both = F.col("time_from").isNotNull() == F.col("time_to").isNotNull()
    asks = requests.filter(F.col("product_id").isNotNull() & both).select(
        "request_id", "product_id", "time_from", "time_to", "requested_at",
        window_start(add_ms(F.col("requested_at"), -cfg.grace_ms), cfg.window_ms).alias("first_open"),
    )
    latest, ranged = asks.filter("time_from is null"), asks.filter("time_from is not null")
    sales, still_open = _summed(steps, cfg), _open_answers(steps, asks, cfg)
    closed = ranged.withColumn("time_to", F.least("time_to", F.expr("first_open - INTERVAL 1 MILLISECOND")))
    in_range = _range_answers(sales, closed, cfg).unionByName(still_open.join(ranged, "request_id", "left_semi"))
    newest = _last_closed(sales, latest).unionByName(still_open.join(latest, "request_id", "left_semi"))
    row = F.max(F.struct(*_MEASURES)).alias("row")
    newest = newest.groupBy("request_id", "product_id").agg(row).select("request_id", "product_id", "row.*")
    return in_range.unionByName(newest.select(*ANSWER_COLUMNS))
