"""Reports on what is refused, unknown or exploded, with results worked out by hand; all records are made up."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.operators import items, prices, quality
from salesledger.operators.enrich import order_enrichment
from salesledger.operators.topics import decoded_orders, distinct_records
from salesledger.plans.topic_sales import topic_hourly_sales

from rows import catalog_df, enriched_records, enriched_value, product, record, submissions_df, topic_df

HOUR = 3_600_000
CATALOG = [(1, "Pen", 2, 1), (2, "Ink", None, 2), (1, "Pen, new", 3, 3)]
SUBMISSIONS = [(1, "ann", '{"orderId":"a","productIds":[1]}', 0), (2, "ann", "{bad", HOUR), (3, None, '{"orderId":null}', HOUR), (4, "bob", '{"orderId":"b"}', HOUR)]


def _orders(spark):
    order = lambda offset, ms, ids, key="ann": record(0, offset, ms, f'{{"orderId":"o{offset}","productIds":{ids}}}', key=key, topic="orders")
    rows = [
        order(0, 1000, "[1,1]"), order(0, 1000, "[1,1]"), order(1, 2000, "[7,1,7,8]"), order(2, HOUR, "[7]"), order(3, 500, "[null]"),
        order(4, 10, "[1]", None), order(5, 3 * HOUR, "[1]"), order(6, 20, "[1]"), record(0, 7, 30, "[]", topic="orders"),
    ]
    return topic_df(spark, rows)


def _enriched(spark):
    rows = [(0, 0, 1000, [product(1, 2, "Pen"), product(1, 3, "Pen")]), (0, 0, 1000, [product(1, 2, "Pen"), product(1, 3, "Pen")]), (0, 1, 5 * HOUR, [product(2, 1)]), (0, 2, 2000, [product(1, 2)]), (0, 3, HOUR, [product(2, None)]), (0, 4, HOUR, [])]
    return enriched_records(spark, rows)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_explode_order_items(spark):
    found = _rows(items.explode_order_items(_enriched(spark)), "offset", "pos", "product_id", "name", "price")
    assert found == [(0, 0, 1, "Pen", Decimal(2)), (0, 1, 1, "Pen", Decimal(3)), (1, 0, 2, "Product 2", Decimal(1)), (2, 0, 1, "Product 1", Decimal(2))]


def test_unknown_products(spark):
    found = _rows(quality.unknown_product_report(_orders(spark), catalog_df(spark, CATALOG)), "product_id", "orders", "occurrences", F.unix_millis("first_seen"))
    assert found == [(7, 2, 3, 2000), (8, 1, 1, 2000)]


def test_reject_counts_and_reconciliation(spark):
    orders = distinct_records(decoded_orders(_orders(spark)))
    catalog, submissions = catalog_df(spark, CATALOG), submissions_df(spark, SUBMISSIONS)
    found = _rows(quality.order_reject_counts(submissions, orders, catalog, _enriched(spark)), "stage", "reject_reason", (F.unix_millis("hour") / HOUR).cast("int"), "records")
    assert found == [
        ("aggregation", "invalid_product", 1, 1), ("enrichment", "malformed_json", 0, 1), ("enrichment", "missing_customer_id", 0, 1),
        ("enrichment", "null_product_id", 0, 1), ("enrichment", "unknown_product", 0, 1), ("enrichment", "unknown_product", 1, 1),
        ("intake", "malformed_json", 1, 1), ("intake", "missing_order_id", 1, 1), ("intake", "missing_product_ids", 1, 1),
    ]
    stages = quality.intake_reconciliation(submissions, orders, catalog, items.checked_prices(_enriched(spark)))
    # The item at offset 2 comes after the clock has reached the fifth hour.
    assert _rows(stages, "stage", "input_count", "accepted", "refused") == [("aggregation", 5, 4, 1), ("enrichment", 8, 3, 5), ("intake", 4, 1, 3), ("items", 4, 3, 1)]


def test_sales_from_the_orders_topic(spark):
    found = _rows(topic_hourly_sales(_orders(spark), catalog_df(spark, CATALOG)), (F.unix_millis("window_start") / HOUR).cast("int"), "product_id", "quantity", "total_price_paid")
    # The order at offset 6 is late: offset 5 was three hours on.
    assert found == [(0, 1, 2, Decimal(4)), (3, 1, 1, Decimal(2))]


def test_replay_at_past_prices(spark):
    charged = prices.charged_prices(enriched_records(spark, [(0, 0, 900, [product(1, 9)]), (0, 1, 2 * HOUR, [product(1, 5)])]))
    orders = order_enrichment(_orders(spark), catalog_df(spark, CATALOG))
    found = _rows(prices.at_past_prices(orders, charged), "offset", F.transform("products", lambda p: p["price"]))
    # Offset 6 was placed before anything was charged, so the catalog's price stands.
    assert found == [(0, [Decimal(9)] * 2), (5, [Decimal(5)]), (6, [Decimal(2)])]
