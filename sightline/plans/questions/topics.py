"""Assign topics to questions using k-NN, clustering, title classification or few-shot prompts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, when

from sightline.functions.splits import train_test_split
from sightline.ml.text_classifier import train_text_classifier
from sightline.operators.ranking import top_k_per_group
from sightline.plans.questions.collection import (
    read_latest_questions,
    read_question_vectors,
)
from sightline.plans.questions.similarity import NEIGHBORS
from sightline.prompts.examples import ExampleTemplate, with_example_prompts
from sightline.search.centres import cluster_vectors
from sightline.search.neighbors import predict_knn_labels
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION

TOPIC_PROMPT = ExampleTemplate(
    instruction="Decide the topic of a question.\n\n",
    example="Question: {title}\nTopic: {topic}\n\n",
    question="Question: {title}\nTopic:\n",
)


def classify_by_neighbors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Assign each unlabelled question the most frequent topic among its ``k`` nearest labelled neighbors."""
    return predict_knn_labels(
        read_question_vectors(spark, data_dir, "topic"), "topic", EMBEDDING_DIMENSION, k
    )


def cluster_questions(
    spark: SparkSession, data_dir: str, clusters: int = 24
) -> DataFrame:
    """Cluster questions by embedding and report each one's distance to its cluster centroid."""
    return cluster_vectors(
        read_question_vectors(spark, data_dir), EMBEDDING_DIMENSION, clusters
    )


def classify_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on 80% of the labelled titles and predict a topic for every question.

    Writes the predictions and the accuracy on the 20% test split.
    """
    store = Store(spark, output_dir)
    topic = col("topic")
    split = when(topic.isNull(), "unlabelled").otherwise(train_test_split(col("id")))
    questions = read_latest_questions(spark, data_dir, "title", "topic").withColumn(
        "split", split
    )
    classifier = train_text_classifier(
        questions.filter(col("split") == "train"), "title", "topic"
    )
    predictions = store["title_topics"].replace(
        classifier.predict(questions).drop("title")
    )
    accuracy = predictions.filter(col("split") == "test").agg(
        count("*").alias("test_rows"),
        avg((topic == col("predicted_topic")).cast("int")).alias("accuracy"),
    )
    store.save_json(title_topic_accuracy=accuracy)
    return predictions


def few_shot_prompts(
    spark: SparkSession, data_dir: str, shots: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Build topic prompts for unlabelled questions, drawing examples from the most viewed question per topic."""
    questions = read_latest_questions(
        spark, data_dir, "title", "topic", "view_count"
    ).filter(col("title") != "")
    most_viewed = [desc("view_count"), "id"]
    is_labelled = col("topic").isNotNull()
    examples = top_k_per_group(
        questions.filter(is_labelled), ["topic"], most_viewed, 1
    ).drop("rank")
    prompts = with_example_prompts(
        questions.filter(~is_labelled), examples, most_viewed, shots, TOPIC_PROMPT
    )
    return prompts.select("id", "shots", "prompt")
