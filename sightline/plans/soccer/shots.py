"""Penalty success rates, goal rates by distance, and the expected goals (xG) model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    lit,
    try_divide,
)

from sightline.functions.pitch import Pitch
from sightline.functions.splits import holdout_split
from sightline.ml.linear import train_classifier
from sightline.ml.registry import publish_model
from sightline.operators.running import with_row_numbers
from sightline.sources.store import Store
from sightline.sources.tables import read_table

GOAL_TAG = 101
FREE_KICK_SHOTS = ["Free kick shot", "Penalty"]
HELD_OUT_COMPETITION = "World Cup"
FEATURES = ["shot_type", "shot_distance", "shot_angle"]
PITCH = Pitch()


def is_goal() -> Column:
    return coalesce(array_contains("tags.id", GOAL_TAG), lit(False))


def shots(events: DataFrame) -> DataFrame:
    """Filter to open-play shots, free-kick shots and penalties, and add their starting ``x`` and ``y`` coordinates."""
    event = col("eventname")
    subevent = col("subeventname")
    start = get("positions", 0)
    shot_events = events.filter(
        (event == "Shot") | ((event == "Free Kick") & subevent.isin(FREE_KICK_SHOTS))
    )
    return shot_events.withColumns({"x": start["x"], "y": start["y"]})


def penalty_success(
    spark: SparkSession, data_dir: str, min_attempts: int = 5
) -> DataFrame:
    """Rank players with at least ``min_attempts`` penalties by success rate. Names are joined after aggregation."""
    events = read_table(spark, data_dir, "soccer_events")
    penalties = events.filter(
        (col("eventname") == "Free Kick") & (col("subeventname") == "Penalty")
    )
    per_player = penalties.groupBy("playerid").agg(
        count("*").alias("attempts"), count_if(is_goal()).alias("goals")
    )
    names = read_table(spark, data_dir, "soccer_players").select(
        col("wyid").alias("playerid"),
        concat("firstname", lit(" "), "lastname").alias("player_name"),
    )
    eligible_players = (
        per_player.filter(col("attempts") >= min_attempts)
        .join(names, "playerid", "left")
        .select(
            "playerid",
            "player_name",
            "attempts",
            "goals",
            try_divide("goals", "attempts").alias("success_rate"),
        )
    )
    order_by = [desc("success_rate"), desc("attempts"), asc_nulls_last("playerid")]
    return with_row_numbers(eligible_players, [], order_by).withColumn(
        "rank", col("rank").cast("int")
    )


def goal_rate_by_distance(
    spark: SparkSession, data_dir: str, max_distance: float = 50
) -> DataFrame:
    """Aggregate shots, goals and goal rate by distance in whole metres. ``max_distance`` applies before rounding."""
    distance = PITCH.shot_distance("x", "y")
    shots_in_range = shots(read_table(spark, data_dir, "soccer_events")).filter(
        distance <= max_distance
    )
    counts = shots_in_range.groupBy(
        F.round(distance).cast("int").alias("distance")
    ).agg(count("*").alias("shots"), count_if(is_goal()).alias("goals"))
    return counts.withColumn("goal_rate", col("goals") / col("shots"))


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, outcome, distance and angle of shots with a non-null competition, holding one competition out.

    Also registers ``shot_distance`` and ``shot_angle`` as SQL functions in the session.
    """
    PITCH.register(spark)
    competition = col("competition")
    return (
        shots(read_table(spark, data_dir, "soccer_events"))
        .filter(competition.isNotNull())
        .select(
            "id",
            holdout_split(
                {"predict": competition == HELD_OUT_COMPETITION}, rest="train"
            ).alias("split"),
            col("subeventname").alias("shot_type"),
            is_goal().alias("is_goal"),
            PITCH.shot_distance("x", "y").alias("shot_distance"),
            PITCH.shot_angle("x", "y").alias("shot_angle"),
        )
    )


def expected_goals_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the expected goals model, then write the goal probability of every held-out shot."""
    store = Store(spark, output_dir)
    features = shot_features(spark, data_dir)
    fitted = train_classifier(
        features.filter(col("split") == "train"),
        "is_goal",
        FEATURES,
        classes=(False, True),
    )
    model = publish_model(fitted, store["expected_goals_model"])
    scored = model.predict(features.filter(col("split") == "predict")).drop(
        "split", "predicted_is_goal_probs"
    )
    return store["expected_goals"].replace(
        scored.withColumnRenamed("probability", "goal_probability")
    )
