"""Find mentions of known entities in document pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from sightline.operators.phrases import count_phrases
from sightline.plans.documents.ingest import PAGE_KEY, read_page_texts
from sightline.plans.logs.replies import parse_service_replies
from sightline.sources.tables import read_table


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per page of every entity reported by the entity service.

    Names are matched word by word, case-insensitively. Matching is dictionary-based, so unlike a model it cannot
    detect new entities.
    """
    replies = parse_service_replies(
        read_table(spark, data_dir, "service_logs"), "entities"
    )
    entities = replies.select(inline_outer("reply.entities")).dropna(
        subset=["name", "type"]
    )
    dictionary = entities.select(
        col("name").alias("phrase"), col("type").alias("entity_type")
    )
    mentions = count_phrases(
        read_page_texts(spark, data_dir), PAGE_KEY, "page_text", dictionary
    )
    return mentions.withColumnRenamed("phrase", "entity")
