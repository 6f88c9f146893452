"""Taxi trips: traffic statistics and fare prediction."""

from sightline.plans.trips.fares import (
    fare_model_comparison,
    taxi_fare_job,
    trip_features,
    trip_geo_features,
    trip_hash_split,
)
from sightline.plans.trips.statistics import hourly_speed, monthly_trips

__all__ = [
    "fare_model_comparison",
    "hourly_speed",
    "monthly_trips",
    "taxi_fare_job",
    "trip_features",
    "trip_geo_features",
    "trip_hash_split",
]
