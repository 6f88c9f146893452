"""Soccer events: penalties, shots and expected goals."""

from sightline.plans.soccer.shots import (
    expected_goals_job,
    goal_rate_by_distance,
    penalty_success,
    shot_features,
)

__all__ = [
    "expected_goals_job",
    "goal_rate_by_distance",
    "penalty_success",
    "shot_features",
]
