"""Sales dimensions and measures, and the reports and derived tables built from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from sightline.functions.dates import month_start
from sightline.functions.money import dollars, round_to_cents
from sightline.operators.joins import lookup_join
from sightline.operators.measures import Fields, Measure, total, yes_no
from sightline.operators.persisted import ServedTable, rebuild, get_or_rebuild
from sightline.sources.store import Store
from sightline.sources.tables import read_table

ORDER_REVENUE_MAX_AGE = timedelta(hours=24)


def item_fields() -> Fields:
    """Return the dimensions and measures for order items."""
    price = col("sale_price")
    return Fields(
        dimensions={
            "month": month_start(col("created_at")),
            "return_days": datediff("order_delivered_date", "order_return_date"),
        },
        measures={
            "item_count": Measure(count, lit(1)),
            "order_count": Measure(count_distinct, col("order_id")),
            "user_count": Measure(count_distinct, col("user_id")),
            "total_sales": Measure(total, price),
            "total_gross_margin": Measure(
                total,
                round_to_cents(price) - round_to_cents(col("cost")),
                display=dollars,
            ),
        },
    )


def item_and_user_fields() -> Fields:
    """Return the dimensions and measures for order items joined to users."""
    completed_by_search_users = {"is_search_source": "Yes", "status": "Complete"}
    return item_fields() | Fields(
        dimensions={
            "user_source": col("traffic_source"),
            "is_search_source": yes_no(col("user_source") == "Search"),
        },
        measures={
            "sales_from_complete_search_users": Measure(
                total, col("sale_price"), completed_by_search_users
            ),
        },
    )


def sales_by_search_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item counts, user counts and sales by status and whether the user's traffic source is Search."""
    return item_and_user_fields().summarize(
        _sales_with_users(spark, data_dir),
        by=["is_search_source", "status"],
        measures=["item_count", "user_count", "total_sales"],
    )


def search_complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total sales and its completed sales to users whose traffic source is Search."""
    return item_and_user_fields().summarize(
        _sales_with_users(spark, data_dir),
        by=["state"],
        measures=["total_sales", "sales_from_complete_search_users"],
    )


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross margin (sales minus cost) to the cent, with a display value in whole dollars."""
    items = read_table(spark, data_dir, "order_items")
    return (
        item_fields()
        .summarize(items, ["month"], ["total_gross_margin"])
        .select(
            "month",
            col("total_gross_margin").cast("double"),
            col("total_gross_margin_display").alias("display"),
        )
    )


def return_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and orders by delivery date minus return date, which is negative for a return after delivery."""
    items = read_table(spark, data_dir, "order_items")
    return item_fields().summarize(
        items, ["return_days"], ["item_count", "order_count"]
    )


def user_details_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue per order with the user's age, city and state, and a build timestamp."""
    items = read_table(spark, data_dir, "order_items")
    orders = _aggregate_revenue(items, ["order_id", "user_id"])
    details = lookup_join(
        orders,
        read_table(spark, data_dir, "shop_users"),
        ["user_id"],
        skewed_like=items,
    )
    return rebuild(
        Store(spark, output_dir)["user_details"],
        details.select(*orders.columns, "age", "city", "state"),
    )


def order_revenue(
    items: DataFrame, store: Store, now: datetime | None = None
) -> ServedTable:
    """Return stored revenue per order, rebuilt after 24 hours or when the item count or max ``created_at`` changes."""
    trigger = items.agg(count("*").alias("items"), F.max("created_at").alias("newest"))
    return get_or_rebuild(
        store["order_revenue"],
        lambda: _aggregate_revenue(items, ["order_id"]),
        ORDER_REVENUE_MAX_AGE,
        trigger,
        now,
    )


def order_revenue_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the order revenue table, skipping the write if it is already up to date."""
    return order_revenue(
        read_table(spark, data_dir, "order_items"), Store(spark, output_dir)
    ).rows


def _aggregate_revenue(items: DataFrame, by: list[str]) -> DataFrame:
    return (
        item_fields()
        .summarize(items, by, ["total_sales"])
        .withColumnRenamed("total_sales", "total_revenue")
    )


def _sales_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "order_items")
    return lookup_join(items, read_table(spark, data_dir, "shop_users"), ["user_id"])
