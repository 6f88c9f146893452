"""Train a named model on any table, then evaluate, apply and explain it."""

from sightline.plans.models.by_name import (
    apply_model,
    evaluate_model,
    explain_model,
    train_model_job,
)

__all__ = ["apply_model", "evaluate_model", "explain_model", "train_model_job"]
