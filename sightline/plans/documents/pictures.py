"""Build annotation and inspection model requests for page images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, count, length, lit, sha2

from sightline.operators.inference import Model, call_model
from sightline.operators.ranking import ordered_list
from sightline.operators.running import with_row_numbers
from sightline.plans.documents.ingest import (
    IMAGE_KEY,
    read_raw_page_images,
    read_page_images,
)
from sightline.prompts.requests import annotation_request, inspection_request
from sightline.sources.files import read_files
from sightline.sources.scratch import materialize
from sightline.sources.store import Store

IMAGES_PER_REQUEST = 16
ACCEPTED_TYPES = ["image/png", "image/jpeg"]


def annotation_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each file's images, in reading order, as annotation requests of up to 16 images."""
    images = read_page_images(spark, data_dir, "img_path").filter(
        col("img_path").isNotNull()
    )
    numbered = with_row_numbers(images, ["file_name"], ["page_num", "img_num"], "place")
    batch_no = ceil(col("place") / IMAGES_PER_REQUEST).cast("int").alias("batch_no")
    batches = numbered.groupBy("file_name", batch_no).agg(
        ordered_list(col("img_path"), "place").alias("img_paths")
    )
    requests = batches.withColumn("request", annotation_request(col("img_paths")))
    return Store(spark, output_dir)["annotation_requests"].replace(
        requests, file_format="json"
    )


def inspection_request_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write each image's bytes as a JSON request body for a defect-inspection model.

    Images with null or empty content are listed separately. If ``model`` is given, its replies are also written
    as JSON.
    """
    store = Store(spark, output_dir)
    images = read_raw_page_images(spark, data_dir, "img_path", "content")
    byte_count = coalesce(length("content"), lit(0)).cast("bigint")
    non_empty, empty = (
        images.filter(condition).dropDuplicates(IMAGE_KEY)
        for condition in (byte_count > 0, byte_count == 0)
    )
    request_bodies = non_empty.select(
        *IMAGE_KEY,
        "img_path",
        byte_count.alias("byte_count"),
        inspection_request(col("content")).alias("request_body"),
    )
    requests, _ = store.save_json(
        inspection_requests=request_bodies, pictures_without_bytes=empty.drop("content")
    )
    if model is not None:
        store.save_json(
            inspection_replies=call_model(requests, "request_body", model).drop(
                "request_body"
            )
        )
    return requests


def image_files_job(
    spark: SparkSession, root_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the PNG and JPEG files under ``root_dir`` with their size and SHA-256, and count other files by type."""
    files = materialize(
        read_files(spark, root_dir)
        .withColumn("sha256", sha2("content", 256))
        .drop("content")
    )
    is_accepted = col("media_type").isin(ACCEPTED_TYPES)
    rejected_counts = (
        files.filter(~is_accepted).groupBy("media_type").agg(count("*").alias("files"))
    )
    accepted, _ = Store(spark, output_dir).save_tables(
        image_files=files.filter(is_accepted), refused_files=rejected_counts
    )
    return accepted
