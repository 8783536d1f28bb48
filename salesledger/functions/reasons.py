"""Refusal reasons, as stored in quarantine tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_ORDER_ID = "missing_order_id"
MISSING_PRODUCT_IDS = "missing_product_ids"
MISSING_CUSTOMER_ID = "missing_customer_id"
NULL_PRODUCT_ID = "null_product_id"
UNKNOWN_PRODUCT = "unknown_product"
INVALID_PRODUCT = "invalid_product"
UNPRICED_PRODUCT = "unpriced_product"


def order_check(order: Column) -> Column:
    """First failed order check of a decoded order (see functions.json.typed_order), or null."""
    return (
        F.when(order["malformed"], F.lit(MALFORMED_JSON))
        .when(order["order_id"].isNull(), F.lit(MISSING_ORDER_ID))
        .when(order["product_ids"].isNull(), F.lit(MISSING_PRODUCT_IDS))
    )


def enriched_check(order: Column) -> Column:
    """First failed check of a decoded enriched order, or null.

    invalid_product covers what the sales fold cannot add up: a missing
    product list, a null product, or a product with a null id or price.
    """
    products = order["products"]
    bad_product = F.exists(
        products, lambda p: p.isNull() | p["id"].isNull() | p["price"].isNull()
    )
    return (
        F.when(order["malformed"], F.lit(MALFORMED_JSON))
        .when(products.isNull() | bad_product, F.lit(INVALID_PRODUCT))
    )


def not_found_message(product_id: Column) -> Column:
    """The message raised for an id that the catalog lacks."""
    return F.format_string("Product with id %d not found", product_id)
