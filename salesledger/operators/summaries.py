"""Mergeable summaries of hourly sales, for questions about any period that no sum can answer.

Different buyers and typical prices can't be added up from hour to hour.  Sketches
can: a HyperLogLog of the customers and a KLL sketch of the prices, of bounded size
however much is sold.  They are kept per product for every hour and every whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.config import DEFAULT, LedgerConfig
from salesledger.functions.time import blocks_between, blocks_of, window_start
from salesledger.operators.totals import items_with_customer

#: 2**12 registers: the number of buyers is off by 1.6 % on average.
BUYER_BITS = 12

#: A price's rank among all prices is off by 0.7 % at most, 99 times in 100.
PRICE_K = 400


def sales_summaries(enriched_topic: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per product and time block (an hour or a whole day): ``units``, ``buyers`` and ``prices``, the last two as sketches."""
    items = items_with_customer(enriched_topic)
    hours = items.groupBy("product_id", window_start(F.col("timestamp"), cfg.window_ms).alias("window_start")).agg(
        F.count("*").alias("units"),
        F.hll_sketch_agg("key", F.lit(BUYER_BITS)).alias("buyers"),
        F.kll_sketch_agg_bigint((F.col("price") * 100).cast("long"), F.lit(PRICE_K)).alias("prices"),
    )
    return _merged(hours.withColumn("block", F.explode(blocks_of(F.col("window_start")))), "product_id", "block")


def _merged(summaries: DataFrame, *group: str) -> DataFrame:
    return summaries.groupBy(*group).agg(
        F.sum("units").alias("units"), F.hll_union_agg("buyers").alias("buyers"), F.kll_merge_agg_bigint("prices").alias("prices")
    )


def buyers_and_prices_by_period(summaries: DataFrame, requests: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """For each request with a product and a period: units, different buyers, and the prices that half and nine tenths paid at most.

    Buyers and the ranks of the prices are estimates; the prices are ones that were paid.
    """
    block = F.explode(blocks_between(F.col("time_from"), F.col("time_to"), cfg.window_ms)).alias("block")
    asked = requests.where("product_id is not null and time_from is not null and time_to is not null").select("request_id", "product_id", block)

    def price(share: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("prices", F.lit(share)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")

    return _merged(asked.join(summaries, ["product_id", "block"]), "request_id", "product_id").select(
        "request_id", "product_id", "units", F.hll_sketch_estimate("buyers").alias("buyers"),
        price(0.5).alias("median_price"), price(0.9).alias("p90_price"),
    )
