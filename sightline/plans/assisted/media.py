"""Generate descriptions and annotations for images, video, audio and documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    nullif,
    when,
)

from sightline.functions.media import (
    DEFAULT_MIME_TYPE,
    media_type_of_address,
    media_type_of_bytes,
)
from sightline.functions.replies import cast_to_schema, with_parsed_json
from sightline.operators.inference import Model, call_model
from sightline.operators.ledger import call_model_once_per_input
from sightline.plans.documents.ingest import (
    IMAGE_KEY,
    read_raw_page_images,
    read_page_images,
)
from sightline.plans.logs.replies import FAILURE_SCHEMA, REPLY_SCHEMAS
from sightline.prompts.parts import media_part, text_part
from sightline.prompts.requests import (
    annotation_request,
    inspection_request,
    translation_request,
)
from sightline.sources.store import Store
from sightline.sources.tables import read_table

# Question to send to the model, keyed by MIME type prefix.
MEDIA_QUESTIONS = {
    "image/": "Describe this picture.",
    "video/": "Describe what happens in this video.",
    "audio/": "Transcribe this recording.",
    "application/pdf": "Summarise this document.",
}

# Model reply schemas, limited to the fields used here.
ANNOTATION_REPLY = """struct<responses: array<struct<
    textAnnotations: array<struct<description: string>>,
    labelAnnotations: array<struct<description: string>>,
    faceAnnotations: array<struct<detectionConfidence: double>>,
    landmarkAnnotations: array<struct<description: string>>,
    localizedObjectAnnotations: array<struct<name: string>>>>>"""
INSPECTION_REPLY = "struct<predictionResult: struct<label: string, confidence: double>>"


def media_description_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    questions: Mapping[str, str] = MEDIA_QUESTIONS,
) -> DataFrame:
    """Describe each distinct media URI referenced by a page or logged request, using a multimodal model.

    The model receives lists of prompt parts. The MIME type is detected from the file's bytes when a page provides
    them, falling back to the file extension. Files whose type has no matching question are skipped.
    """
    detected_type = nullif(media_type_of_bytes(col("content")), lit(DEFAULT_MIME_TYPE))
    images = read_raw_page_images(spark, data_dir, "img_path", "content")
    page_media = images.select(
        col("img_path").alias("address"), detected_type.alias("detected")
    )
    log_media = read_table(spark, data_dir, "service_logs").select(
        explode("media").alias("address")
    )
    uri = col("address")
    mime_type = col("mime_type")
    files = (
        page_media.unionByName(log_media, allowMissingColumns=True)
        .filter(uri.isNotNull())
        .groupBy(uri)
        .agg(coalesce(F.min("detected"), media_type_of_address(uri)).alias("mime_type"))
    )
    question = coalesce(
        *(
            when(mime_type.startswith(prefix), text)
            for prefix, text in questions.items()
        )
    )
    parts = when(
        question.isNotNull(), array(media_part(uri, mime_type), text_part(question))
    )
    descriptions = call_model(
        files.withColumns({"question": question, "parts": parts}), "parts", model
    )
    return Store(spark, output_dir)["media_descriptions"].replace(
        descriptions.drop("parts")
    )


def image_annotation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    annotation_model: Model,
    translation_model: Model,
    inspection_model: Model,
) -> DataFrame:
    """Run annotation, text translation and defect inspection on every page image and write the results.

    Each model takes JSON request bodies and returns JSON replies. ``errors`` lists the steps that failed.
    """
    img_path = col("img_path")
    content = col("content")
    images = read_page_images(spark, data_dir, "img_path", "content").select(
        *IMAGE_KEY,
        img_path,
        when(img_path.isNotNull(), annotation_request(array(img_path))).alias(
            "annotation"
        ),
        when(length(content) > 0, inspection_request(content)).alias("inspection"),
    )
    # Run inspection first so the image bytes are dropped before the other steps.
    inspected = _call_and_parse(
        images, "inspection", inspection_model, INSPECTION_REPLY
    )
    annotated = _call_and_parse(
        inspected, "annotation", annotation_model, ANNOTATION_REPLY
    )
    annotation = get("annotation.responses", 0)
    text = get(annotation["textAnnotations"], 0)["description"]
    to_translate = annotated.withColumn("translation", translation_request(text))
    results = _call_and_parse(
        to_translate, "translation", translation_model, REPLY_SCHEMAS["translate"]
    ).select(
        *IMAGE_KEY,
        img_path,
        text.alias("text"),
        get("translation.data.translations", 0)["translatedText"].alias(
            "translated_text"
        ),
        annotation["labelAnnotations"]["description"].alias("labels"),
        array_size(annotation["faceAnnotations"]).alias("faces"),
        annotation["landmarkAnnotations"]["description"].alias("landmarks"),
        annotation["localizedObjectAnnotations"]["name"].alias("objects"),
        col("inspection.predictionResult.label").alias("inspection_label"),
        col("inspection.predictionResult.confidence").alias("inspection_confidence"),
        array_compact(
            array("annotation_error", "translation_error", "inspection_error")
        ).alias("errors"),
    )
    return Store(spark, output_dir)["image_annotations"].replace(results)


def _call_and_parse(df: DataFrame, step: str, model: Model, schema: str) -> DataFrame:
    """Replace the request in column ``step`` with the model's parsed reply, and add ``<step>_error``."""
    replies = with_parsed_json(call_model_once_per_input(df, step, model), "reply")
    json = col("json")
    error_message = coalesce(
        "error",
        when((col("status") == "ok") & json.isNull(), "the reply is not JSON"),
        cast_to_schema(json, FAILURE_SCHEMA)["error"].cast("string"),
    )
    return replies.select(
        *df.drop(step).columns,
        cast_to_schema(json, schema).alias(step),
        concat(lit(f"{step}: "), error_message).alias(f"{step}_error"),
    )
