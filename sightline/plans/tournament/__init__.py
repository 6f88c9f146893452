"""Basketball knock-out tournaments: match-up features and win prediction models."""

from sightline.plans.tournament.features import (
    games_per_season,
    matchup_features,
    mirror_outcomes,
)
from sightline.plans.tournament.models import (
    seed_model_weights,
    stats_model_weights,
    stored_model_metrics,
    tournament_seed_job,
    tournament_stats_job,
)

__all__ = [
    "games_per_season",
    "matchup_features",
    "mirror_outcomes",
    "seed_model_weights",
    "stats_model_weights",
    "stored_model_metrics",
    "tournament_seed_job",
    "tournament_stats_job",
]
