"""The inspection model's latest prediction for each image."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, struct, when

from sightline.functions.replies import cast_to_schema, with_parsed_json
from sightline.plans.documents.ingest import read_raw_page_images
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import read_table

VERDICT_SCHEMA = "struct<predictionResult: struct<label: string, confidence: double>>"
DEFECT_LABEL = "defect"


def defect_verdict_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest prediction per image, flagging images with no calls or only failed calls.

    A call's image is its first ``media`` entry, and a later failure never overwrites an earlier prediction. Writes
    three JSON outputs: defective images, all other images, and the raw responses that are not JSON objects.
    """
    logs = read_table(spark, data_dir, "service_logs").filter(
        col("service") == "inspect"
    )
    entries = logs.select(
        "entry_id", "logged_at", get("media", 0).alias("img_path"), "body"
    )
    is_unparseable = col("json").isNull() | ~col("body").rlike(r"^\s*\{")
    calls = materialize(
        with_parsed_json(entries.dropna(subset="img_path").distinct()).select(
            *("entry_id", "logged_at", "img_path"),
            cast_to_schema(col("json"), VERDICT_SCHEMA)["predictionResult"].alias(
                "verdict"
            ),
            is_unparseable.alias("unreadable"),
            when(is_unparseable, col("body")).alias("body"),
        )
    )
    images = (
        read_raw_page_images(spark, data_dir, "img_path").select("img_path").dropna()
    )
    prediction = when(
        col("verdict.label").isNotNull(), struct("logged_at", "entry_id", "verdict")
    )
    by_image = calls.unionByName(images, allowMissingColumns=True).groupBy("img_path")
    summary = by_image.agg(
        count("entry_id").alias("calls"),
        count(prediction).alias("verdicts"),
        F.max(prediction).alias("latest"),
    )
    status = (
        when(col("calls") == 0, "unsent")
        .when(col("verdicts") == 0, "failed")
        .otherwise("judged")
    )
    verdicts = materialize(
        summary.select(
            "img_path", "calls", "verdicts", "latest.verdict.*", status.alias("status")
        )
    )
    is_defective = col("label").eqNullSafe(DEFECT_LABEL)
    Store(spark, output_dir).save_json(
        defective_pictures=verdicts.filter(is_defective),
        other_pictures=verdicts.filter(~is_defective),
        unreadable_inspections=calls.filter("unreadable").select(
            "entry_id", "img_path", "body"
        ),
    )
    return verdicts
