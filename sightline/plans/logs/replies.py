"""External model responses: schemas, raw archive, and the OCR, translation and entity extraction chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    get,
    length,
    lit,
    max_by,
    struct,
    when,
)

from sightline.functions.replies import cast_to_schema, with_parsed_json
from sightline.prompts.requests import entity_request, translation_request
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import read_table

# Partial schemas, covering only the fields read from each service's responses.
REPLY_SCHEMAS = {
    "ocr": "struct<responses: array<struct<textAnnotations: array<struct<description: string>>>>>",
    "translate": "struct<data: struct<translations: array<struct<translatedText: string>>>>",
    "entities": "struct<entities: array<struct<name: string, type: string, salience: double>>>",
    "inspect": "struct<predictionLatency: string>",
    "recommend": "array<struct<item: bigint, fits: boolean, explanation: string>>",
}
FAILURE_SCHEMA = "struct<error: variant>"
ERROR_SCHEMA = "struct<code: int>"
SERVICE_CHAIN = ["ocr", "translate", "entities"]


def parse_service_replies(logs: DataFrame, service: str) -> DataFrame:
    """Return a service's log entries with the body parsed into a typed ``reply`` column, null if unparseable."""
    entries = with_parsed_json(logs.filter(col("service") == service))
    return entries.withColumn("reply", service_reply(service)).drop("json")


def json_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw responses as JSON partitioned by service, read them back, and classify each ``outcome``.

    Each body is stored as a string, so a corrupt one can't affect other records. Corrupt responses are also
    written to a separate output.
    """
    store = Store(spark, output_dir)
    calls = read_table(spark, data_dir, "service_logs").filter(
        col("service").isNotNull()
    )
    raw = (
        calls.select("entry_id", "service", "body")
        .distinct()
        .withColumn("folder", col("service"))
    )
    archive = with_parsed_json(
        store["reply_archive"].replace(raw, file_format="json", partition_by=["folder"])
    )
    is_missing = coalesce("body", lit("")) == ""
    is_unparseable = col("json").isNull()
    store.save_json(
        corrupt_replies=archive.filter(~is_missing & is_unparseable).select(
            "entry_id", "service", "body"
        )
    )
    error = cast_to_schema(col("json"), FAILURE_SCHEMA)["error"]
    outcome = (
        when(is_missing, "missing")
        .when(is_unparseable, "corrupt")
        .when(error.isNotNull(), "error")
    )
    return archive.select(
        "entry_id",
        "service",
        outcome.otherwise("ok").alias("outcome"),
        cast_to_schema(error, ERROR_SCHEMA)["code"].alias("error_code"),
        length("body").alias("body_length"),
    )


def text_chain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each image request through OCR, translation and entity extraction.

    Each field takes the request's latest non-null value, so failed retries don't overwrite earlier results. Writes
    the chains, the translation and entity requests as JSON, and the unparseable responses.
    """
    store = Store(spark, output_dir)
    entries = with_parsed_json(
        read_table(spark, data_dir, "service_logs").filter(
            col("service").isin(SERVICE_CHAIN)
        )
    )
    annotations = get(service_reply("ocr")["responses"], 0)["textAnnotations"]
    is_unparseable = col("json").isNull()
    steps = materialize(
        entries.select(
            "entry_id",
            "logged_at",
            "request_id",
            "service",
            get(annotations, 0)["description"].alias("ocr_text"),
            get(service_reply("translate")["data"]["translations"], 0)[
                "translatedText"
            ].alias("translated_text"),
            array_size(service_reply("entities")["entities"]).alias("entity_count"),
            is_unparseable.alias("is_unreadable"),
            when(is_unparseable, col("body")).alias("body"),
        )
    )
    chains = store["text_chains"].replace(_build_request_chains(steps))
    store.save_json(
        translation_requests=chains.select(
            "request_id", "translation_request"
        ).dropna(),
        entity_requests=chains.select("request_id", "entity_request").dropna(),
        unreadable_chain_replies=steps.filter("is_unreadable")
        .select("entry_id", "service", "body")
        .distinct(),
    )
    return chains


def _build_request_chains(steps: DataFrame) -> DataFrame:
    def latest_non_null(name: str) -> Column:
        return max_by(
            name, when(col(name).isNotNull(), struct("logged_at", "entry_id"))
        ).alias(name)

    requests = (
        steps.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            bool_or(col("service") == "ocr").alias("is_started"),
            *map(latest_non_null, ["ocr_text", "translated_text", "entity_count"]),
        )
    )
    return requests.filter("is_started").select(
        "request_id",
        "ocr_text",
        translation_request(col("ocr_text")).alias("translation_request"),
        "translated_text",
        entity_request(col("translated_text")).alias("entity_request"),
        "entity_count",
    )


def service_reply(service: str) -> Column:
    json = col("json")
    return when(
        (col("service") == service) & json.isNotNull(),
        cast_to_schema(json, REPLY_SCHEMAS[service]),
    )
