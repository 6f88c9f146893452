"""Recommend items for a room. A request's first media URI is the room image; the rest are candidate items."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    first,
    get,
    posexplode,
    row_number,
    struct,
)

from sightline.functions.vectors import dot, is_nonzero_vector, norm
from sightline.operators.joins import lookup_join
from sightline.operators.ranking import top_k_per_group
from sightline.plans.documents.ingest import IMAGE_KEY, read_raw_page_images
from sightline.plans.logs.replies import parse_service_replies
from sightline.prompts.parts import labelled_media_parts, media_part, text_part
from sightline.search.sides import score_sort_key
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table

SERVICE = "recommend"


def media_prompt_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered list of prompt parts per request, numbering the items so the model can refer to them."""
    parts = concat(
        array(text_part("Consider the following items:")),
        labelled_media_parts(_item_images(), "item {number}:"),
        array(
            text_part("room:"),
            media_part(_room_image()),
            text_part("Which items fit the room?"),
        ),
    )
    return _filter_requests_with_items(_read_requests(spark, data_dir)).select(
        "entry_id", parts.alias("parts")
    )


def item_verdicts(replies: DataFrame) -> DataFrame:
    """Return one row per request and candidate item, with the first matching verdict from ``reply``."""
    candidates = _filter_requests_with_items(replies).select(
        "*", posexplode(_item_images()).alias("place", "candidate")
    )
    item_no = col("place") + 1
    verdict = get(F.filter("reply", lambda entry: entry["item"] == item_no), 0)
    return candidates.withColumn("verdict", verdict).select(
        "entry_id",
        item_no.alias("item_no"),
        _room_image().alias("room"),
        "candidate",
        "verdict.fits",
        "verdict.explanation",
    )


def recommendation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model's verdict on each candidate for a recommender. Unparseable replies go to a separate table."""
    replies = materialize(
        parse_service_replies(
            _read_requests(spark, data_dir, "service", "body"), SERVICE
        )
    )
    verdicts, _ = Store(spark, output_dir).save_tables(
        item_verdicts=item_verdicts(replies),
        unreadable_verdicts=replies.filter(col("reply").isNull()).select(
            "entry_id", "body"
        ),
    )
    return verdicts


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's items by cosine similarity to the room's image embedding, without calling a model."""
    image_paths = _filter_requests_with_items(_read_requests(spark, data_dir)).select(
        "entry_id", posexplode("media").alias("item_no", "img_path")
    )
    image_vectors = lookup_join(
        image_paths, _read_image_vectors(spark, data_dir), ["img_path"]
    )
    request_window = Window.partitionBy("entry_id")
    room = first(struct("embedding", "length")).over(request_window.orderBy("item_no"))
    cosine = dot(col("embedding"), col("room.embedding")) / (
        col("length") * col("room.length")
    )
    scored = (
        image_vectors.withColumn("room", room)
        .filter(col("item_no") > 0)
        .select(
            "entry_id",
            "item_no",
            col("img_path").alias("candidate"),
            cosine.alias("score"),
        )
    )
    rank_window = request_window.orderBy(score_sort_key(col("score")).desc(), "item_no")
    return scored.withColumn("rank", row_number().over(rank_window))


def _read_image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding and norm of the first page image per path, dropping paths where that embedding is invalid."""
    images = read_raw_page_images(spark, data_dir, "img_path", "embedding")
    first_per_path = top_k_per_group(images, ["img_path"], IMAGE_KEY, 1)
    vector = col("embedding")
    valid_images = first_per_path.filter(is_nonzero_vector(vector, EMBEDDING_DIMENSION))
    return valid_images.select("img_path", vector, norm(vector).alias("length"))


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    logs = read_table(spark, data_dir, "service_logs")
    return (
        logs.filter(col("service") == SERVICE)
        .select("entry_id", "media", *columns)
        .distinct()
    )


def _filter_requests_with_items(requests: DataFrame) -> DataFrame:
    return requests.filter(array_size("media") > 1)


def _room_image() -> Column:
    return get("media", 0)


def _item_images() -> Column:
    return F.slice("media", 2, array_size("media"))
