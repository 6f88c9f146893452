"""Line item counts by customer market segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sightline.functions.splits import holdout_split
from sightline.sources.tables import read_table

HELD_OUT_MARKET = "BUILDING"


def lines_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items and orders per customer market segment, with one segment held out.

    Line items with no matching order or customer form the null segment, which both split filters would drop.
    Counts are pre-aggregated before each join to avoid skew from very large orders or customers.
    """
    line_items = read_table(spark, data_dir, "lineitem")
    per_order = line_items.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        count("*").alias("line_count"), lit(1).alias("order_count")
    )
    sums = [F.sum(name).alias(name) for name in ("line_count", "order_count")]
    with_orders = per_order.join(
        read_table(spark, data_dir, "orders"), "o_orderkey", "left"
    )
    per_customer = with_orders.groupBy(col("o_custkey").alias("c_custkey")).agg(*sums)
    with_customers = per_customer.join(
        read_table(spark, data_dir, "customer"), "c_custkey", "left"
    )
    segment = col("c_mktsegment")
    split = holdout_split(
        {"predict": segment == HELD_OUT_MARKET, "train": segment.isNotNull()}, "dropped"
    )
    return with_customers.groupBy(segment.alias("segment"), split.alias("split")).agg(
        *sums
    )
