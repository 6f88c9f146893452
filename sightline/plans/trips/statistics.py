"""Trip volume and speed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, try_divide

from sightline.functions.dates import month_start, seconds_between
from sightline.sources.tables import read_table

PLAUSIBLE_FARE_PER_MILE = (2, 10)
SECONDS_PER_HOUR = 3600


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup month."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return trips.groupBy(month_start(col("pickup_datetime")).alias("month")).agg(
        count("*").alias("trips")
    )


def hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean per-trip speed in mph by pickup hour, excluding implausible distances, fares and durations."""
    distance = col("trip_distance")
    seconds = seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    valid_trips = read_table(spark, data_dir, "taxi_trips").filter(
        (distance > 0)
        & try_divide("fare_amount", distance).between(*PLAUSIBLE_FARE_PER_MILE)
        & (seconds > 0)
    )
    return valid_trips.groupBy(hour("pickup_datetime").alias("hour")).agg(
        count("*").alias("trips"),
        F.round(avg(try_divide(distance, seconds)) * SECONDS_PER_HOUR, 1).alias(
            "speed"
        ),
    )
