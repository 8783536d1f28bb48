"""Customer spend, resent orders and prices over time, on small hand-built streams."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.operators import prices, spend

from rows import at, catalog_df, enriched_records, enriched_value, product, record, topic_df

HOUR, DAY = 3_600_000, 86_400_000


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_spend_per_day_and_month(spark):
    src = topic_df(spark, [
        record(0, 0, DAY - 1, enriched_value("a", [product(1, 3.5), product(1, 3.5)]), key="ann"),
        record(0, 0, DAY - 1, enriched_value("a", [product(1, 3.5), product(1, 3.5)]), key="ann"),
        record(0, 1, DAY, enriched_value("b", [product(2, 1)]), key="ann"),
        record(0, 2, DAY, enriched_value("c", []), key="bob"),
        record(0, 3, DAY, enriched_value("d", [product(2, 1)]), key=None),
    ])
    assert rows(spend.customer_daily_spend(src), "customer_id", "period", "period_start", "total_paid") == [
        ("ann", "day", dt.date(1970, 1, 1), Decimal("7.00")),
        ("ann", "day", dt.date(1970, 1, 2), Decimal("1.00")),
        ("ann", "month", dt.date(1970, 1, 1), Decimal("8.00")),
    ]


def test_only_later_deliveries_are_resends(spark):
    order = enriched_value("a", [product(1, 2), product(1, 2)])
    src = topic_df(spark, [
        record(0, 5, 0, order), record(0, 5, 0, order),
        record(0, 7, HOUR, order), record(0, 9, HOUR, order, key=None), record(0, 11, 0, order, key=None),
        record(1, 8, 0, order), record(0, 12, 0, order + b" "),
    ])
    found = spend.resent_order_sales(spend.sent_records(src))
    assert rows(found, F.unix_millis("window_start"), "product_id", "resent_quantity", "resent_total") == [
        (0, 1, 2, Decimal("4.00")), (HOUR, 1, 2, Decimal("4.00")),
    ]


def test_drift_from_the_first_listing(spark):
    src = enriched_records(spark, [(0, 0, 5, [product(1, 4), product(1, 7)]), (0, 1, 6, [product(2, 1)])])
    catalog = catalog_df(spark, [(1, "x", 5, 1), (1, "y", 50, 2)])
    assert set(map(tuple, prices.price_drift(src, catalog).drop("window_start").collect())) == {
        (1, Decimal("5.00"), 2, Decimal("-1.00"), Decimal("2.00"), Decimal("1.00")),
        (2, None, 1, None, None, None),
    }


def test_a_price_that_returns_starts_a_new_period(spark):
    charged = [(0, 12.5), (10, 12.5), (DAY, 12.5), (DAY + 5, 9), (3 * DAY, 9), (3 * DAY + 1, 12.5)]
    src = enriched_records(spark, [(0, i, ms, [product(1, price)]) for i, (ms, price) in enumerate(charged)])
    periods = prices.price_history(src)
    assert [tuple(r) for r in periods.orderBy("valid_from").select(
        F.unix_millis("valid_from"), F.unix_millis("valid_to"), "price").collect()] == [
        (0, DAY + 5, Decimal("12.50")), (DAY + 5, 3 * DAY + 1, Decimal("9.00")), (3 * DAY + 1, None, Decimal("12.50")),
    ]


def test_price_as_of_an_order(spark):
    src = enriched_records(spark, [(0, 0, 10, [product(1, 4)]), (0, 1, 5 * HOUR, [product(1, 6)])])
    asked = [(1, 9), (1, 10), (1, 3 * HOUR), (1, 5 * HOUR), (2, 5 * HOUR)]
    asked = spark.createDataFrame([(i, at(t)) for i, t in asked], "product_id long, timestamp timestamp")
    found = prices.prices_as_of(asked, prices.charged_prices(src))
    assert {(r[0], r[1]): r[2] for r in found.select("product_id", F.unix_millis("timestamp"), "price").collect()} == {
        (1, 9): None, (1, 10): Decimal("4.00"), (1, 3 * HOUR): Decimal("4.00"), (1, 5 * HOUR): Decimal("6.00"),
        (2, 5 * HOUR): None,
    }
