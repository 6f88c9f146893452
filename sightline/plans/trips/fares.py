"""Taxi fare prediction, including tolls, from pickup time and pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, sqrt

from sightline.functions.dates import format_timestamp, weekday_name
from sightline.functions.splits import hash_bucket, holdout_split
from sightline.ml.linear import train_regressor
from sightline.ml.metrics import regression_metrics
from sightline.ml.registry import publish_model
from sightline.session import run_concurrently
from sightline.sources.store import Store
from sightline.sources.tables import read_table

LABEL = "total_fare"
BASIC_FEATURES = [
    "dayofweek",
    "hourofday",
    "pickuplon",
    "pickuplat",
    "dropofflon",
    "dropofflat",
    "passengers",
]
GEO_FEATURES = ["dayofweek", "hourofday", "dist", "longitude", "latitude", "passengers"]

# Outlier filters: the fare range is inclusive and the city bounding box is exclusive.
FARE_RANGE = (6, 200)
CITY_BOUNDING_BOX = {"longitude": (-75, -73), "latitude": (40, 42)}

BUCKETS = 1000
SAMPLE_BUCKETS = {"train": 1, "eval": 2}


def pickup_bucket() -> Column:
    """Hash the pickup time, to the second, into a bucket so duplicate trips cannot leak across splits."""
    return hash_bucket(format_timestamp(col("pickup_datetime")), BUCKETS)


def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (odd buckets) and a holdout set (even buckets)."""
    is_training = pickup_bucket() % 2 == 1
    return trips.filter(is_training), trips.filter(~is_training)


def axis_distance(axis: str) -> Column:
    return F.abs(col(f"pickup_{axis}") - col(f"dropoff_{axis}"))


def planar_distance() -> Column:
    """Return the Euclidean distance between pickup and dropoff, in degrees."""
    delta_lon = axis_distance("longitude")
    delta_lat = axis_distance("latitude")
    return sqrt(delta_lon * delta_lon + delta_lat * delta_lat)


def basic_features(trips: DataFrame) -> DataFrame:
    """Build raw-coordinate features for trips with a positive distance and fare."""
    return _build_training_table(
        trips.filter(col("fare_amount") > 0),
        col("pickup_longitude").alias("pickuplon"),
        col("pickup_latitude").alias("pickuplat"),
        col("dropoff_longitude").alias("dropofflon"),
        col("dropoff_latitude").alias("dropofflat"),
    )


def geo_features(
    trips: DataFrame,
    box: dict[str, tuple] = CITY_BOUNDING_BOX,
    fare_range: tuple = FARE_RANGE,
) -> DataFrame:
    """Build distance features for trips within ``box`` and ``fare_range``.

    Distances suit a linear model better than raw coordinates.
    """
    trips = trips.filter(col("fare_amount").between(*fare_range))
    for axis, (low, high) in box.items():
        for coordinate in (col(f"pickup_{axis}"), col(f"dropoff_{axis}")):
            trips = trips.filter((coordinate > low) & (coordinate < high))
    return _build_training_table(
        trips,
        planar_distance().alias("dist"),
        axis_distance("longitude").alias("longitude"),
        axis_distance("latitude").alias("latitude"),
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with raw-coordinate features."""
    return basic_features(read_table(spark, data_dir, "taxi_trips"))


def trip_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with distance features."""
    return geo_features(read_table(spark, data_dir, "taxi_trips"))


def trip_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's hash bucket and split. The train and eval splits are deterministic 0.1% samples."""
    buckets = read_table(spark, data_dir, "taxi_trips").select(
        "trip_id", pickup_bucket().alias("bucket")
    )
    split_conditions = {
        name: col("bucket") == bucket for name, bucket in SAMPLE_BUCKETS.items()
    }
    return buckets.withColumn("split", holdout_split(split_conditions))


def taxi_fare_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the distance-based fare model, then score the holdout set.

    Writes the model, the predictions and their error metrics.
    """
    store = Store(spark, output_dir)
    train_df, eval_df = map(
        geo_features, split_trips(read_table(spark, data_dir, "taxi_trips"))
    )
    model = publish_model(
        train_regressor(train_df, LABEL, GEO_FEATURES), store["fare_model"]
    )
    prediction_col = f"predicted_{LABEL}"
    predictions = store["fare_predictions"].replace(
        model.predict(eval_df).select("trip_id", LABEL, prediction_col)
    )
    store.save_json(
        fare_metrics=regression_metrics(predictions, col(LABEL), col(prediction_col))
    )
    return predictions


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of the raw-coordinate and distance-based fare models."""
    splits = split_trips(read_table(spark, data_dir, "taxi_trips"))

    def train_and_evaluate(
        name: str, train_df: DataFrame, eval_df: DataFrame, feature_cols: list[str]
    ) -> DataFrame:
        model = train_regressor(train_df, LABEL, feature_cols)
        return model.evaluate(eval_df).select(
            lit(name).alias("model"),
            lit(model.training_rows).cast("bigint").alias("train_rows"),
            col("scored_rows").alias("eval_rows"),
            "rmse",
        )

    basic_metrics, geo_metrics = run_concurrently(
        spark,
        lambda: train_and_evaluate(
            "basic", *map(basic_features, splits), BASIC_FEATURES
        ),
        lambda: train_and_evaluate("geo", *map(geo_features, splits), GEO_FEATURES),
    )
    return basic_metrics.unionByName(geo_metrics)


def _build_training_table(trips: DataFrame, *location_cols: Column) -> DataFrame:
    pickup_time = col("pickup_datetime")
    return trips.filter(col("trip_distance") > 0).select(
        "trip_id",
        (col("fare_amount") + col("tolls_amount")).alias(LABEL),
        weekday_name(pickup_time).alias("dayofweek"),
        hour(pickup_time).alias("hourofday"),
        *location_cols,
        col("passenger_count").alias("passengers"),
    )
