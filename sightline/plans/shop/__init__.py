"""Shop orders: sales reports, derived tables and customer segments."""

from sightline.plans.shop.markets import lines_per_market
from sightline.plans.shop.sales import (
    gross_margin,
    order_revenue_job,
    return_days,
    sales_by_search_source,
    search_complete_sales,
    user_details_job,
)

__all__ = [
    "gross_margin",
    "lines_per_market",
    "order_revenue_job",
    "return_days",
    "sales_by_search_source",
    "search_complete_sales",
    "user_details_job",
]
