"""Every batch report equals its reference SQL on the sample tables, including the dirty copy."""

import os

import pytest

from salesledger.operators import reference_sql as sql
from salesledger.plans import from_tables as q
from salesledger.streaming import jobs

from compare import assert_same, duck

CASES = {
    "ingest_orders": (q.ingest_orders, sql.SUBMISSION_ORDERS_SQL),
    "validate_orders": (q.validate_orders, sql.SUBMISSION_REJECT_REASONS_SQL),
    "read_orders": (jobs.read_orders, sql.TOPIC_ORDERS_SQL),
    "read_enriched_orders": (jobs.read_enriched_orders, sql.TOPIC_ENRICHED_SQL),
    "enrich_orders": (q.enrich_orders, sql.ENRICHED_ORDERS_SQL),
    "lookup_product": (q.lookup_product, sql.FIRST_LISTINGS_SQL),
    "catalog_duplicate_listings": (q.catalog_duplicate_listings, sql.DUPLICATE_LISTINGS_SQL),
    "reject_unknown_products": (q.reject_unknown_products, sql.WITHHELD_ORDERS_SQL),
    "unknown_product_report": (q.unknown_product_report, sql.UNKNOWN_PRODUCTS_SQL),
    "validate_enriched_orders": (q.validate_enriched_orders, sql.ENRICHED_REJECT_REASONS_SQL),
    "explode_order_items": (q.explode_order_items, sql.EXPLODED_ORDER_ITEMS_SQL),
    "assign_hourly_window": (q.assign_hourly_window, sql.HOURLY_WINDOWS_SQL),
    "apply_grace_period": (q.apply_grace_period, sql.GRACE_VERDICTS_SQL),
    "sales_quantity": (q.sales_quantity, sql.SALES_QUANTITY_SQL),
    "sales_total_paid": (q.sales_total_paid, sql.SALES_TOTAL_PAID_SQL),
    "sales_latest_price": (q.sales_latest_price, sql.SALES_LATEST_PRICE_SQL),
    "hourly_product_sales": (q.hourly_product_sales, sql.HOURLY_PRODUCT_SALES_SQL),
    "hourly_sales_backfill": (q.hourly_sales_backfill, sql.HOURLY_SALES_WITH_GRACE_SQL),
    "late_item_counts": (q.late_item_counts, sql.LATE_ITEM_COUNTS_SQL),
    "latest_sales_snapshot": (q.latest_sales_snapshot, sql.LATEST_SALES_SNAPSHOT_SQL),
    "lookup_product_sales": (q.lookup_product_sales, sql.LATEST_PRODUCT_SALES_SQL),
    "sales_request_answers": (q.sales_request_answers, sql.SALES_REQUEST_ANSWERS_SQL),
    "order_to_hourly_sales": (q.order_to_hourly_sales, sql.SUBMISSION_SALES_SQL),
    "order_topic_hourly_sales": (q.order_topic_hourly_sales, sql.TOPIC_SALES_SQL),
    "order_reject_counts": (q.order_reject_counts, sql.REJECT_COUNTS_SQL),
    "intake_reconciliation": (q.intake_reconciliation, sql.RECONCILIATION_SQL),
    "customer_daily_spend": (q.customer_daily_spend, sql.CUSTOMER_SPEND_SQL),
    "resent_order_sales": (q.resent_order_sales, sql.RESENT_SALES_SQL),
    "enriched_vs_catalog_price_drift": (q.enriched_vs_catalog_price_drift, sql.PRICE_DRIFT_SQL),
    "product_price_history": (q.product_price_history, sql.PRICE_HISTORY_SQL),
    "order_replay_at_past_prices": (q.order_replay_at_past_prices, sql.PAST_PRICE_ORDERS_SQL),
    "products_bought_together": (q.products_bought_together, sql.BOUGHT_TOGETHER_SQL),
    "audit_records": (q.audit_records, sql.AUDIT_RECORDS_SQL),
}

SAMPLES = ["sf0.001", "sf0.01", "odd"]


def _sample_dir(data_dir: str, sample: str) -> str:
    path = os.path.join(data_dir, sample)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), sample)
    if not os.path.isdir(path):
        pytest.skip(f"no {sample} sample")
    return path


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, sample, name):
    base = _sample_dir(data_dir, sample)
    fn, statement = CASES[name]
    assert_same(fn(spark, base), duck(base), statement)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_fetch_lists_oldest_first(spark, data_dir, sample):
    base = _sample_dir(data_dir, sample)
    assert_same(q.fetch_sales_windows(spark, base), duck(base), sql.SALES_WINDOW_FETCHES_SQL, ordered=True)
