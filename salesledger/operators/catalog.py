"""The product catalog: one listing per id, and a check of duplicate listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.sources.sinks import new_run_dir


def first_listings(catalog: DataFrame) -> DataFrame:
    """Each id's listing with the lowest catalog_pos; later listings are ignored.

    A catalog without ``catalog_pos`` is one that :func:`reduced_catalog` has
    reduced already and is returned as it is.
    """
    if "catalog_pos" not in catalog.columns:
        return catalog
    w = Window.partitionBy("id").orderBy(F.col("catalog_pos").asc())
    return (
        catalog.filter(F.col("id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("id", "name", "price", "catalog_pos")
    )


def reduced_catalog(catalog: DataFrame) -> DataFrame:
    """The first listings (id, name, price), written once for a job's joins.

    Joins against a written table shuffle both sides plainly, which lets
    adaptive execution split the partitions of hot products.
    """
    path = f"{new_run_dir(catalog.sparkSession, 'catalog')}/listings"
    first_listings(catalog).select("id", "name", "price").write.parquet(path)
    return catalog.sparkSession.read.parquet(path)


def lookup_product(catalog: DataFrame, product_id: int | None = None) -> DataFrame:
    """The product of an id, or of every id when none is given; an unlisted id gives no row."""
    listings = first_listings(catalog)
    if product_id is not None:
        listings = listings.filter(F.col("id") == F.lit(product_id))
    return listings


def catalog_duplicate_listings(catalog: DataFrame) -> DataFrame:
    """Ids listed more than once: how often, which listing wins, and whether listings disagree.

    Listings agree when they share name and price; prices compare by value
    and null equals only null, which is how struct ordering treats them, so
    the smallest and largest (name, price) pairs differ exactly when some
    listings disagree.
    """
    pair = F.struct(F.col("name"), F.col("price"))
    return (
        catalog.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("catalog_pos").alias("kept_catalog_pos"),
            F.min(pair).alias("_lo"),
            F.max(pair).alias("_hi"),
        )
        .filter(F.col("listings") >= 2)
        .select("id", "listings", "kept_catalog_pos", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
    )
