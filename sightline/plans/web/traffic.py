"""Visitor, conversion and product sales reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from sightline.functions.dates import Span
from sightline.functions.money import from_micros
from sightline.operators.measures import total
from sightline.operators.ranking import top_k
from sightline.sources.shards import SUFFIX, filter_shard_range, write_shards
from sightline.sources.store import Store
from sightline.sources.tables import read_table

TRAINING_SHARDS = Span("20160801", "20170631")
SCORED_SHARDS = Span("20170701", "20170801")

# Sketches of 2**15 entries are exact up to that many visitors and have a standard error of 0.55% above that.
SKETCH_BITS = 15


def has_purchase() -> Column:
    return col("totals.transactions").isNotNull()


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of distinct visitors with at least one purchase, in a single scan."""
    sessions = read_table(spark, data_dir, "web_sessions")
    visitors = sessions.groupBy("fullvisitorid").agg(
        bool_or(has_purchase()).alias("purchased")
    )
    counts = visitors.agg(
        count("*").alias("total_visitors"),
        count_if("purchased").alias("total_purchasers"),
    )
    return _with_conversion_rate(counts)


def conversion_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors, purchasers and conversion rate per month and overall, without shuffling visitor IDs.

    Builds monthly theta sketches of visitors and purchasers, then unions them to produce the ``'all'`` row.
    """
    visitor_hash = xxhash64("fullvisitorid")
    sessions = read_table(spark, data_dir, "web_sessions")
    monthly_sketches = sessions.groupBy(
        substring("visit_date", 1, 6).alias("month")
    ).agg(
        count("*").alias("sessions"),
        theta_sketch_agg(visitor_hash, SKETCH_BITS).alias("visitors"),
        theta_sketch_agg(when(has_purchase(), visitor_hash), SKETCH_BITS).alias(
            "purchasers"
        ),
    )

    def estimate_distinct_count(sketch_col: str) -> Column:
        return F.round(
            theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS))
        ).cast("bigint")

    exploded = monthly_sketches.withColumn("month", explode(array("month", lit("all"))))
    default_total_row = spark.range(1, numPartitions=1).select(
        lit("all").alias("month")
    )
    counts = (
        exploded.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            total(col("sessions")).alias("sessions"),
            estimate_distinct_count("visitors").alias("total_visitors"),
            estimate_distinct_count("purchasers").alias("total_purchasers"),
        )
    )
    return _with_conversion_rate(counts)


def product_totals(sessions: DataFrame) -> DataFrame:
    """Sum units sold and revenue (in micros) by product name and category. Supports batch and streaming input."""
    product_arrays = sessions.select(explode("hits.product").alias("products"))
    products = product_arrays.select(explode("products").alias("product")).filter(
        col("product").isNotNull()
    )
    return products.groupBy("product.v2productname", "product.v2productcategory").agg(
        F.sum("product.productquantity").alias("units_sold"),
        F.sum("product.localproductrevenue").alias("revenue_micros"),
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue, net of refunds."""
    totals = product_totals(read_table(spark, data_dir, "web_sessions"))
    product_revenue = totals.withColumn(
        "revenue", from_micros(col("revenue_micros")).cast("double")
    )
    order_by = [
        desc("revenue"),
        asc_nulls_last("v2productname"),
        asc_nulls_last("v2productcategory"),
    ]
    return top_k(product_revenue.drop("revenue_micros"), order_by, k)


def shard_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffixes: Span = TRAINING_SHARDS,
) -> DataFrame:
    """Write the sessions as daily shards, then count sessions, purchases and hits per shard in the given range."""
    sessions = read_table(spark, data_dir, "web_sessions")
    shards = write_shards(sessions, Store(spark, output_dir)["session_shards"])
    return (
        filter_shard_range(shards, *suffixes)
        .groupBy(SUFFIX)
        .agg(
            count("*").alias("sessions"),
            count_if(has_purchase()).alias("purchases"),
            total(array_size("hits")).alias("hit_count"),
        )
    )


def _with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "conversion_rate", try_divide("total_purchasers", "total_visitors")
    )
