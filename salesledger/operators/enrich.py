"""Enrichment: replace product ids by catalog products, all or nothing per order.

An order is enriched element by element against the first listing of each
id.  One null or unknown element withholds the whole order, with the reason
of its first bad element in list order.  The catalog is joined as a table,
never collected: Spark shuffles both sides on product id (or broadcasts the
catalog once adaptive execution has measured it as small), and adaptive
skew handling splits the partitions of hot products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT
from salesledger.functions import reasons
from salesledger.functions.json import encode_enriched
from salesledger.operators.catalog import first_listings
from salesledger.operators.topics import RECORD_ID, decoded_orders, distinct_records

PRODUCT_FIELDS = ["id", "name", "price"]


def decodable_orders(order_topic: DataFrame) -> DataFrame:
    """Order records that pass the order checks (copies not yet removed)."""
    return passing_order_checks(decoded_orders(order_topic))


def passing_order_checks(decoded: DataFrame) -> DataFrame:
    """Decoded order records (see topics.decoded_orders) that pass the order checks."""
    return decoded.filter(~F.col("malformed") & F.col("order_id").isNotNull() & F.col("product_ids").isNotNull())


def _regrouped(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich each element and rebuild each record's product list in list order.

    Copies are removed before the explode (by an aggregate that is partial
    before its shuffle), so every per-record list holds one copy's items,
    bounded by the order's length, however often a record was copied.
    """
    items = distinct_records(orders).select(
        *RECORD_ID,
        "key",
        "customer_id",
        "order_id",
        "timestamp",
        F.posexplode_outer("product_ids").alias("pos", "product_id"),
    )
    cat = listings.select(*[F.col(c).alias(f"_cat_{c}") for c in PRODUCT_FIELDS])
    joined = items.join(cat, items["product_id"] == cat["_cat_id"], "left")
    product = F.when(
        F.col("_cat_id").isNotNull(),
        F.struct(*[F.col(f"_cat_{c}").alias(c) for c in PRODUCT_FIELDS]),
    )
    slot = F.when(
        F.col("pos").isNotNull(),
        F.struct(F.col("pos"), F.col("product_id"), product.alias("product")),
    )
    grouped = joined.groupBy(*RECORD_ID).agg(
        F.any_value("key").alias("key"),
        F.any_value("customer_id").alias("customer_id"),
        F.any_value("order_id").alias("order_id"),
        F.any_value("timestamp").alias("timestamp"),
        F.sort_array(F.collect_list(slot)).alias("_slots"),
    )
    first_bad = F.array_position(F.transform("_slots", lambda s: s["product"].isNull()), True)
    bad_id = F.when(first_bad > 0, F.element_at("_slots", first_bad.cast("int"))["product_id"])
    reason = (
        F.when(F.col("key").isNull(), F.lit(reasons.MISSING_CUSTOMER_ID))
        .when((first_bad > 0) & bad_id.isNull(), F.lit(reasons.NULL_PRODUCT_ID))
        .when(first_bad > 0, F.lit(reasons.UNKNOWN_PRODUCT))
    )
    return grouped.select(
        *RECORD_ID,
        "key",
        "customer_id",
        "order_id",
        F.transform("_slots", lambda s: s["product"]).alias("products"),
        "timestamp",
        reason.alias("reject_reason"),
        F.when(reason == reasons.UNKNOWN_PRODUCT, bad_id).alias("product_id"),
    )


def enrichment(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every decodable distinct record, enriched, with its refusal reason or null."""
    return enrichment_decoded(decoded_orders(order_topic), catalog)


def enrichment_decoded(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`enrichment` on already decoded records."""
    return _regrouped(passing_order_checks(decoded), first_listings(catalog))


def enrich_orders(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decodable records with each id replaced by its product (null when null or unlisted)."""
    return enrichment(order_topic, catalog).select(
        "partition", "offset", "customer_id", "order_id", "products", "timestamp"
    )


def first_bad_elements(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Per record, its first element that is null or not listed.

    Returns (topic, partition, offset, timestamp, order_id, pos, product_id).
    Only bad elements travel to the per-record aggregate, so this is much
    lighter than rebuilding every product list.
    """
    items = orders.select(
        *RECORD_ID, "timestamp", "order_id", F.posexplode("product_ids").alias("pos", "product_id")
    )
    nulls = items.filter(F.col("product_id").isNull())
    unknown = items.filter(F.col("product_id").isNotNull()).join(
        listings.select(F.col("id").alias("product_id")), "product_id", "left_anti"
    )
    bad = nulls.unionByName(unknown)
    return bad.groupBy(*RECORD_ID).agg(
        F.any_value("timestamp").alias("timestamp"),
        F.any_value("order_id").alias("order_id"),
        F.min("pos").alias("pos"),
        F.min_by("product_id", "pos").alias("product_id"),
    )


def withheld_orders(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decodable distinct records that enrichment withholds.

    Columns: topic, partition, offset, timestamp, order_id, reject_reason,
    product_id (the first unknown id, else null).
    """
    return withheld_decoded(decoded_orders(order_topic), catalog)


def withheld_decoded(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`withheld_orders` on already decoded records."""
    orders = passing_order_checks(decoded)
    no_customer = distinct_records(orders.filter(F.col("key").isNull())).select(
        *RECORD_ID,
        "timestamp",
        "order_id",
        F.lit(reasons.MISSING_CUSTOMER_ID).alias("reject_reason"),
        F.lit(None).cast("bigint").alias("product_id"),
    )
    bad = first_bad_elements(orders.filter(F.col("key").isNotNull()), first_listings(catalog))
    bad = bad.select(
        *RECORD_ID,
        "timestamp",
        "order_id",
        F.when(F.col("product_id").isNull(), F.lit(reasons.NULL_PRODUCT_ID))
        .otherwise(F.lit(reasons.UNKNOWN_PRODUCT))
        .alias("reject_reason"),
        "product_id",
    )
    return no_customer.unionByName(bad)


def unpriced_decoded(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct records that could be enriched, but hold a product whose listing has no price.

    Columns as in :func:`withheld_orders`; product_id is the first such product.
    """
    orders = passing_order_checks(decoded).filter(F.col("key").isNotNull())
    listings = first_listings(catalog)
    bad = first_bad_elements(orders, listings.filter(F.col("price").isNotNull()))
    other_reasons = first_bad_elements(orders, listings).select(*RECORD_ID)
    return bad.join(other_reasons, RECORD_ID, "left_anti").select(
        *RECORD_ID, "timestamp", "order_id", F.lit(reasons.UNPRICED_PRODUCT).alias("reject_reason"), "product_id"
    )


def reject_unknown_products(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decodable records that enrichment withholds, with reason and first offending id."""
    return withheld_orders(order_topic, catalog).select(
        "partition",
        "offset",
        "order_id",
        "reject_reason",
        "product_id",
        F.when(
            F.col("reject_reason") == reasons.UNKNOWN_PRODUCT, reasons.not_found_message(F.col("product_id"))
        ).alias("message"),
    )


def accepted_enrichment(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("reject_reason").isNull())


def publish_enriched_orders(
    order_topic: DataFrame, catalog: DataFrame, topic: str = DEFAULT.enriched_topic
) -> DataFrame:
    """Enriched-orders stream records of fully enriched orders, keyed like their source."""
    return as_enriched_records(accepted_enrichment(enrichment(order_topic, catalog)), topic)


def as_enriched_records(accepted: DataFrame, topic: str = DEFAULT.enriched_topic) -> DataFrame:
    return accepted.select(
        "partition",
        "offset",
        "key",
        F.encode(encode_enriched(F.col("order_id"), F.col("products")), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "timestamp",
    )


def order_enrichment(order_topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted records of the orders stream, enriched from the catalog."""
    return accepted_enrichment(enrichment(order_topic, catalog)).select(
        "customer_id", "order_id", "products", "partition", "offset", "timestamp"
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """The distinct records of ``decoded`` that fail the order checks, with the first failed one."""
    return distinct_records(decoded).select(
        *RECORD_ID,
        "timestamp",
        "order_id",
        F.when(F.col("malformed"), F.lit(reasons.MALFORMED_JSON))
        .when(F.col("order_id").isNull(), F.lit(reasons.MISSING_ORDER_ID))
        .when(F.col("product_ids").isNull(), F.lit(reasons.MISSING_PRODUCT_IDS))
        .alias("reject_reason"),
        F.lit(None).cast("bigint").alias("product_id"),
    ).filter(F.col("reject_reason").isNotNull())


def refused_decoded(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quarantine rows of the enrichment stage: every refused distinct record of ``decoded`` with its reason.

    Columns: topic, partition, offset, timestamp, order_id, reject_reason, product_id.
    """
    return undecodable(decoded).unionByName(withheld_decoded(decoded, catalog))


def all_refused(decoded: DataFrame, enriched: DataFrame) -> DataFrame:
    """:func:`refused_decoded` where the records are enriched already, without another look at the catalog."""
    unfinished = undecodable(decoded)
    return unfinished.unionByName(enriched.filter(F.col("reject_reason").isNotNull()).select(unfinished.columns))
