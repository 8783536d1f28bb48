"""Small hand-built inputs for the rule tests.

All customers, orders, products and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesledger.sources.tables import CATALOG_SCHEMA, REQUEST_SCHEMA, SUBMISSION_SCHEMA, TOPIC_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def product(pid, price, name=None):
    return {"id": pid, "name": name if name is not None else f"Product {pid}", "price": price}


def enriched_value(order_id: str, products) -> bytes:
    return json.dumps({"orderId": order_id, "products": products}).encode()


def record(partition: int, offset: int, ms: int, value, key="customer-1", topic="enriched-orders"):
    if isinstance(value, str):
        value = value.encode()
    return (key.encode() if key is not None else None, value, topic, partition, offset, at(ms))


def topic_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def enriched_records(spark: SparkSession, orders) -> DataFrame:
    """orders: (partition, offset, ms, products) tuples, one enriched order each."""
    rows = [record(p, o, ms, enriched_value(f"order-{o}", prods)) for p, o, ms, prods in orders]
    return topic_df(spark, rows)


def catalog_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, name, price, catalog_pos)."""
    return spark.createDataFrame(
        [(i, n, Decimal(str(p)) if p is not None else None, pos) for i, n, p, pos in rows], CATALOG_SCHEMA
    )


def submissions_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (seq, customer_id, body, ms)."""
    return spark.createDataFrame([(s, c, b, at(ms)) for s, c, b, ms in rows], SUBMISSION_SCHEMA)


def requests_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (request_id, product_id, from_ms or None, to_ms or None)."""
    return spark.createDataFrame(
        [(r, p, at(a) if a is not None else None, at(b) if b is not None else None, at(0)) for r, p, a, b in rows],
        REQUEST_SCHEMA,
    )


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1000))
