"""Plan shapes that matter at scale: pruned scans, hash aggregates, one shuffle per step."""

import os
import re

from salesledger.config import LedgerConfig
from salesledger.operators import catalog, enrich, items, sales
from salesledger.sources.tables import read_catalog, read_topic, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_flagship_reads_only_needed_columns_and_hash_aggregates(spark, data_dir):
    topic = read_topic(spark, table_path(_base(data_dir), "enriched_topic"))
    plan = _plan(sales.hourly_product_sales(topic))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        columns = {field.split(":")[0] for field in schema.split(",")}
        assert columns == {"value", "topic", "partition", "offset", "timestamp"}
    assert "SortAggregate" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_stream_time_orders_slices_not_whole_partitions(spark, data_dir):
    topic = read_topic(spark, table_path(_base(data_dir), "enriched_topic"))
    plan = _plan(items.apply_grace_period(topic, LedgerConfig(offset_slice=64)))
    assert re.search(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, _slice#\d+L?, \d+\), REPARTITION_BY_COL", plan)
    running = re.findall(r"Window \[max\(timestamp#\d+\) windowspecdefinition\(([^)]*)\)", plan)
    assert running and all("_slice" in spec for spec in running)


def test_catalog_keeps_first_listing_with_a_map_side_limit(spark, data_dir):
    cat = read_catalog(spark, table_path(_base(data_dir), "product_catalog"))
    plan = _plan(catalog.first_listings(cat))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_joins_on_product_id_and_groups_per_record(spark, data_dir):
    base = _base(data_dir)
    topic = read_topic(spark, table_path(base, "order_topic"))
    cat = read_catalog(spark, table_path(base, "product_catalog"))
    plan = _plan(enrich.enrich_orders(topic, cat))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "ObjectHashAggregate" in plan
