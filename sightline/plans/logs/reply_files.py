"""Parse model responses stored one per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from sightline.functions.replies import cast_to_schema, with_parsed_json
from sightline.plans.logs.replies import FAILURE_SCHEMA, service_reply
from sightline.sources.files import read_files
from sightline.sources.scratch import materialize
from sightline.sources.store import Store


def reply_folder_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the OCR text, translations and entities in a directory of JSON response files into one table.

    Each file holds one response, possibly multiline, and its top-level directory names the service: ``ocr``,
    ``translate`` or ``entities``. Its ``outcome`` is corrupt, error or ok. Positions are 1-based, and a file with no
    findings gets one row at position 0. Corrupt files are also written to a separate table with their raw text.
    """
    files = read_files(spark, input_dir).select(
        "path",
        substring_index("path", "/", 1).alias("service"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
        "content",
    )
    is_corrupt = col("json").isNull() | ~col("body").rlike(r"^\s*\{")
    has_error = cast_to_schema(col("json"), FAILURE_SCHEMA)["error"].isNotNull()
    responses = materialize(
        with_parsed_json(files).select(
            "path",
            when(is_corrupt, "corrupt")
            .when(has_error, "error")
            .otherwise("ok")
            .alias("outcome"),
            when(~is_corrupt & ~has_error, _extract_findings()).alias("findings"),
            when(is_corrupt, make_valid_utf8(col("content").cast("string"))).alias(
                "raw_text"
            ),
        )
    )
    exploded = responses.select(
        "path", "outcome", posexplode_outer("findings").alias("place", "finding")
    )
    position = coalesce(col("place") + 1, lit(0))
    findings, _ = Store(spark, output_dir).save_tables(
        reply_findings=exploded.select(
            "path", position.alias("position"), "outcome", "finding.*"
        ),
        corrupt_reply_files=responses.filter("outcome = 'corrupt'").select(
            "path", "raw_text"
        ),
    )
    return findings


def _extract_findings() -> Column:
    def to_finding(
        text: Column, entity_type: Column | None = None, salience: Column | None = None
    ) -> Column:
        fields = struct(text, lit(entity_type), lit(salience))
        return fields.cast(
            "struct<text: string, entity_type: string, salience: double>"
        )

    annotations = get(service_reply("ocr")["responses"], 0)["textAnnotations"]
    return coalesce(
        transform(annotations, lambda x: to_finding(x["description"])),
        transform(
            service_reply("translate")["data"]["translations"],
            lambda x: to_finding(x["translatedText"]),
        ),
        transform(
            service_reply("entities")["entities"],
            lambda x: to_finding(x["name"], x["type"], x["salience"]),
        ),
    )
