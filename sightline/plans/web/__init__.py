"""E-commerce sessions: visitor reports, purchase propensity and return buyers."""

from sightline.plans.web.backtest import purchase_backtest_job
from sightline.plans.web.purchases import (
    encode_session_features,
    predicted_purchases_by_country,
    predicted_purchases_by_visitor,
    purchase_model_metrics,
    purchase_propensity_job,
    training_row_limit,
)
from sightline.plans.web.return_buyers import (
    first_visit_features,
    longest_first_visits,
    return_buyer_counts,
    return_buyer_job,
    return_buyer_model_comparison,
    session_features,
)
from sightline.plans.web.traffic import (
    conversion_rate,
    conversion_rate_approx,
    shard_range_scan,
    top_products,
)
from sightline.plans.web.visitor_labels import visitor_labels_merge
from sightline.plans.web.visitor_propensity import visitor_propensity_job

__all__ = [
    "conversion_rate",
    "conversion_rate_approx",
    "encode_session_features",
    "first_visit_features",
    "longest_first_visits",
    "predicted_purchases_by_country",
    "predicted_purchases_by_visitor",
    "purchase_backtest_job",
    "purchase_model_metrics",
    "purchase_propensity_job",
    "return_buyer_counts",
    "return_buyer_job",
    "return_buyer_model_comparison",
    "session_features",
    "shard_range_scan",
    "top_products",
    "training_row_limit",
    "visitor_labels_merge",
    "visitor_propensity_job",
]
