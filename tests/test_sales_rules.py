"""The hourly sales rules on small hand-built streams: windows, latest price, exact sums, grace, lookups."""

from decimal import Decimal

from pyspark.sql import functions as F

from salesledger.operators import items, lookup, sales, topics

from rows import enriched_records, record, requests_df, topic_df, enriched_value, product


def table(df):
    """Sales rows as (window_start_ms, product_id, latest_price, total_price_paid, quantity), sorted."""
    out = df.select(
        F.unix_millis("window_start").alias("ws"), "product_id", "latest_price", "total_price_paid", "quantity"
    ).collect()
    return sorted(tuple(r) for r in out)


def test_orders_of_all_customers_and_partitions_add_up_per_product_and_hour(spark):
    rows = [
        record(2, 40, 5_400_000, enriched_value("tea", [product(31, 4.25), product(8, 0.5), product(31, 4.25)]), key="mila"),
        record(5, 7, 7_100_000, enriched_value("cups", [product(8, 0.75)]), key="oskar"),
        record(2, 41, 7_300_000, enriched_value("more tea", [product(31, 4.0)]), key="mila"),
        record(5, 8, 3_700_000, enriched_value("nothing", []), key="zoe"),
    ]
    assert table(sales.hourly_product_sales(topic_df(spark, rows))) == [
        (3_600_000, 8, Decimal("0.75"), Decimal("1.25"), 2),
        (3_600_000, 31, Decimal("4.25"), Decimal("8.50"), 2),
        (7_200_000, 31, Decimal("4.00"), Decimal("4.00"), 1),
    ]


def test_hour_boundary(spark):
    src = enriched_records(spark, [(0, 0, 3_599_999, [product(1, 42.0)]), (0, 1, 3_600_000, [product(1, 42.0)])])
    assert table(sales.hourly_product_sales(src)) == [
        (0, 1, Decimal("42.00"), Decimal("42.00"), 1),
        (3_600_000, 1, Decimal("42.00"), Decimal("42.00"), 1),
    ]
    win = items.assign_hourly_window(src).select(
        F.unix_millis("window_start").alias("s"), F.unix_millis("window_end").alias("e")
    ).collect()
    assert sorted(tuple(r) for r in win) == [(0, 3_600_000), (3_600_000, 7_200_000)]


def test_latest_price_is_last_processed_not_latest_timestamp(spark):
    src = enriched_records(spark, [(0, 0, 2000, [product(1, 20)]), (0, 1, 1000, [product(1, 10)])])
    assert table(sales.hourly_product_sales(src)) == [(0, 1, Decimal("10.00"), Decimal("30.00"), 2)]


def test_latest_price_within_one_order_is_the_later_position(spark):
    src = enriched_records(spark, [(0, 0, 1000, [product(1, 20), product(1, 10)])])
    assert table(sales.hourly_product_sales(src)) == [(0, 1, Decimal("10.00"), Decimal("30.00"), 2)]


def test_money_is_exact_and_scale_does_not_matter(spark):
    src = topic_df(
        spark,
        [
            record(0, 0, 1000, '{"orderId":"a","products":[{"id":1,"name":"x","price":0.10}]}'),
            record(0, 1, 1000, '{"orderId":"b","products":[{"id":1,"name":"x","price":0.2}]}'),
            record(0, 2, 1000, '{"orderId":"c","products":[{"id":2,"name":"y","price":12.500}]}'),
            record(0, 3, 1000, '{"orderId":"d","products":[{"id":2,"name":"y","price":0}]}'),
        ],
    )
    assert table(sales.hourly_product_sales(src)) == [
        (0, 1, Decimal("0.20"), Decimal("0.30"), 2),
        (0, 2, Decimal("0.00"), Decimal("12.50"), 2),
    ]


def test_invalid_enriched_records_are_refused(spark):
    # Made-up records, each broken in one way.
    src = topic_df(
        spark,
        [
            record(0, 0, 1000, '{"orderId":"a","products":[{"id":1,"name":"x","price":null}]}'),
            record(0, 1, 1000, '{"orderId":"b","products":[{"id":1,"name":"x","price":1.005}]}'),
            record(0, 2, 1000, '{"orderId":"c","products":[{"id":1,"name":"x","price":"12.5"}]}'),
            record(0, 3, 1000, '{"orderId":5,"products":[]}'),
            record(0, 4, 1000, '{"orderId":"e","products":[{"id"'),
            record(0, 5, 1000, '{"orderId":"f","products":[null]}'),
            record(0, 6, 1000, '{"orderId":"g","products":null}'),
            record(0, 7, 1000, '{"orderId":null,"products":[]}'),
            record(0, 8, 1000, '{"orderId":"i","products":[{"id":null,"name":"x","price":1}]}'),
            record(0, 9, 1000, b"\xff\xfe not text"),
        ],
    )
    got = dict(
        (r["offset"], r["reject_reason"]) for r in items.validate_enriched_orders(src).collect()
    )
    assert got == {
        0: "invalid_product",
        1: "malformed_json",
        2: "malformed_json",
        3: "malformed_json",
        4: "malformed_json",
        5: "invalid_product",
        6: "invalid_product",
        7: None,
        8: "invalid_product",
        9: "malformed_json",
    }
    assert sales.hourly_product_sales(src).count() == 0


def _grace_case(spark, times):
    src = enriched_records(spark, [(0, i, t, [product(1, 1)]) for i, t in enumerate(times)])
    return [r for r in table(sales.hourly_sales_with_grace(src)) if r[0] == 0][0][4]


def test_grace_counts_an_item_until_five_minutes_after_its_window(spark):
    assert _grace_case(spark, [1000, 3_899_999, 2000]) == 2
    assert _grace_case(spark, [1000, 3_900_000, 2000]) == 1


def test_stream_time_is_per_partition(spark):
    # Partition 1 is far ahead; partition 0's late item is still judged by partition 0's own clock.
    src = enriched_records(
        spark,
        [(1, 0, 9_000_000, [product(1, 1)]), (0, 0, 1000, [product(1, 1)]), (0, 1, 2000, [product(1, 1)])],
    )
    first = [r for r in table(sales.hourly_sales_with_grace(src)) if r[0] == 0]
    assert first[0][4] == 2


def test_stream_time_spans_offset_slices(spark):
    from salesledger.config import LedgerConfig

    cfg = LedgerConfig(offset_slice=2)
    times = [1000, 3_900_000, 2000, 3000, 7_500_000, 7_300_000]
    src = enriched_records(spark, [(0, i, t, [product(1, 1)]) for i, t in enumerate(times)])
    got = {
        r["offset"]: (r["on_time"], r["st"])
        for r in items.apply_grace_period(src, cfg).select(
            "offset", "on_time", F.unix_millis("stream_time").alias("st")
        ).collect()
    }
    assert got == {
        0: (True, 1000),
        1: (True, 3_900_000),
        2: (False, 3_900_000),
        3: (False, 3_900_000),
        4: (True, 7_500_000),
        5: (True, 7_500_000),
    }


def test_copies_count_once_and_resends_count_again(spark):
    value = enriched_value("order-1", [product(1, 5)])
    src = topic_df(
        spark,
        [record(0, 0, 1000, value), record(0, 0, 1000, value), record(0, 1, 1500, value)],
    )
    assert table(sales.hourly_product_sales(src)) == [(0, 1, Decimal("5.00"), Decimal("10.00"), 2)]
    assert topics.read_enriched_orders(src).count() == 2


def test_lookup_and_fetch(spark):
    src = enriched_records(spark, [(0, 0, 3_599_999, [product(1, 100.0)]), (0, 1, 3_600_000, [product(1, 100.0)])])
    h = sales.hourly_sales_with_grace(src)
    reqs = requests_df(spark, [(1, 1, None, None), (2, 99, None, None), (3, 1, 0, 3_600_000), (4, 1, 1, 3_599_999),
                               (5, 1, 3_600_000, 0), (6, None, None, None), (7, 1, 0, None)])
    latest = lookup.lookup_product_sales(h, reqs).select("product_id", F.unix_millis("window_start")).collect()
    assert [tuple(r) for r in latest] == [(1, 3_600_000)]
    fetched = lookup.fetch_sales_windows(h, reqs).select("request_id", F.unix_millis("window_start")).collect()
    assert [tuple(r) for r in fetched] == [(3, 0), (3, 3_600_000)]
    answers = lookup.sales_request_answers(h, reqs).select("request_id", F.unix_millis("window_start")).collect()
    assert sorted(tuple(r) for r in answers) == [(1, 3_600_000), (3, 0), (3, 3_600_000)]


def test_repartitioning_changes_nothing(spark):
    src = enriched_records(
        spark, [(i % 3, i, 1000 + 97_000 * i, [product(i % 5, i), product(1, 2)]) for i in range(60)]
    )
    one = table(sales.hourly_sales_with_grace(src))
    many = table(sales.hourly_sales_with_grace(src.repartition(7)))
    assert one == many
    assert sum(r[4] for r in table(sales.hourly_product_sales(src))) == 120


def test_a_record_copied_many_times_counts_once(spark):
    value = enriched_value("order-1", [product(1, 5), product(2, 1)])
    rows = [record(0, 7, 1000, value)] * 40 + [record(0, 8, 2000, enriched_value("order-2", [product(1, 6)]))]
    src = topic_df(spark, rows)
    assert table(sales.hourly_sales_with_grace(src)) == [
        (0, 1, Decimal("6.00"), Decimal("11.00"), 2),
        (0, 2, Decimal("1.00"), Decimal("1.00"), 1),
    ]


def test_late_item_counts_per_partition_and_hour(spark):
    from salesledger.operators import quality

    src = enriched_records(
        spark,
        [(0, 0, 1000, [product(1, 1)]), (0, 1, 3_900_000, [product(1, 1)]), (0, 2, 2000, [product(1, 1), product(2, 1)])],
    )
    got = sorted(
        tuple(r)
        for r in quality.late_item_counts(src).select(
            "partition", F.unix_millis("window_start"), "items", "late", "max_delay_ms"
        ).collect()
    )
    assert got == [(0, 0, 3, 2, 3_898_000), (0, 3_600_000, 1, 0, 0)]
