"""Order checks, enrichment all-or-nothing, catalog first listing, and topic round trips.

Every customer, order and product below is made up for the tests.
"""

from decimal import Decimal

from salesledger.operators import catalog, topics

from rows import catalog_df, record, topic_df

CATALOG = [(1, "Desk lamp", 18.40, 1), (2, "Wool scarf", 31.00, 2), (3, "Oak shelf", 74.00, 3), (1, "DESK LAMP", 21.00, 4),
           (4, "No price", None, 5)]

BODIES = [
    (1, "customer-1", "{bad", 0),
    (2, "customer-1", "null", 0),
    (3, "customer-1", "", 0),
    (4, "customer-1", None, 0),
    (5, "customer-1", '{"productIds":[1]}', 0),
    (6, "customer-1", '{"orderId":"a"}', 0),
    (7, "customer-1", '{"orderId":"a","productIds":["1"]}', 0),
    (8, "customer-1", '{"orderId":5,"productIds":[1]}', 0),
    (9, "customer-1", '{"orderId":"","productIds":[]}', 0),
    (10, None, '{"orderId":"b","productIds":[1]}', 0),
    (11, " Customer-1", '{\n "productIds": [3, 1, 1],\n "orderId": " cé ", "channel": "web"}', 1000),
    (12, "customer-2", '{"orderId":"d","productIds":[1,99,98]}', 2000),
    (13, "customer-2", '{"orderId":"e","productIds":[1,null]}', 3000),
    (14, "customer-2", '{"orderId":"f","productIds":[4]}', 3000),
    (15, " Customer-1", '{\n "productIds": [3, 1, 1],\n "orderId": " cé ", "channel": "web"}', 4000),
]


def test_first_listing_wins(spark):
    cat = catalog_df(spark, CATALOG)
    got = {r["id"]: (r["name"], r["price"]) for r in catalog.lookup_product(cat).collect()}
    assert got[1] == ("Desk lamp", Decimal("18.40"))
    assert catalog.lookup_product(cat, 99).count() == 0
    dup = catalog.catalog_duplicate_listings(cat).collect()
    assert [(r["id"], r["listings"], r["kept_catalog_pos"], r["conflicting"]) for r in dup] == [(1, 2, 1, True)]


def test_audit_keeps_every_distinct_record(spark):
    rows = [
        record(0, 0, 1000, b"{bad", key=None, topic="orders"),
        record(0, 0, 1000, b"{bad", key=None, topic="orders"),
        record(0, 1, 1000, None, topic="orders"),
        record(0, 0, 1000, b"\xffx", topic="enriched-orders"),
    ]
    audit = topics.audit_records(topic_df(spark, rows)).collect()
    got = sorted((r["topic"], r["offset"], r["customer_id"], r["payload"]) for r in audit)
    assert got == [
        ("enriched-orders", 0, "customer-1", "�x"),
        ("orders", 0, None, "{bad"),
        ("orders", 1, "customer-1", None),
    ]


def test_duplicate_listings_compare_names_exactly_and_nulls_only_with_nulls(spark):
    cat = catalog_df(
        spark,
        [
            (1, None, 5.0, 1), (1, None, 5.00, 2),
            (2, "A", 1.0, 3), (2, "a", 1.0, 4),
            (3, "X", None, 5), (3, "X", 0, 6),
            (4, "Y", None, 7), (4, "Y", None, 8), (4, "Y", None, 9),
            (5, "Z", 2.5, 10),
        ],
    )
    got = {r["id"]: (r["listings"], r["kept_catalog_pos"], r["conflicting"])
           for r in catalog.catalog_duplicate_listings(cat).collect()}
    assert got == {1: (2, 1, False), 2: (2, 3, True), 3: (2, 5, True), 4: (3, 7, False)}
