"""Supervised text classification with multinomial naive Bayes."""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    log1p,
    map_from_entries,
    map_values,
    md5,
    posexplode,
    size,
    struct,
    transform,
    unhex,
    zip_with,
)

from sightline.functions.batches import chunk_by_bytes, chunk_by_width
from sightline.functions.names import get_unused_column_name
from sightline.functions.text import TEXT_BYTES_PER_CHUNK, split_words, words
from sightline.functions.vectors import from_matrix, to_matrix
from sightline.operators.joins import lookup_join
from sightline.operators.sizing import collect_if_small
from sightline.session import run_concurrently
from sightline.sources.scratch import materialize

# Logarithms are stored as fixed-point integers, so that their sums don't depend on summation order.
LOG_SCALE = 1_000_000
MAX_LABELS = 100_000
# The most frequent words are broadcast with a score per label. These cap the number of words and of scores.
MOST_COMMON_WORDS = 2**16
MAX_BROADCAST_SCORES = 2**20
SCORES_PER_BATCH = 2**18


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial naive Bayes on word counts. This is a bag-of-words model with no semantic knowledge.

    ``evidence`` holds each vocabulary ``word`` and its ``gains``: smoothed log counts for the labels it occurs with.
    ``classes`` lists each label with its log ``prior`` and ``cost``, the log normalizer per in-vocabulary word.
    """

    text: str
    label: str
    evidence: DataFrame
    classes: list[dict]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_<label>``; a text with no in-vocabulary words gets the most frequent training label.

        The most frequent words make up most of any text and occur with the most labels, so their scores are
        broadcast. Only the remaining words, if any, are looked up with a join.
        """
        max_words = min(MOST_COMMON_WORDS, MAX_BROADCAST_SCORES // len(self.classes))
        top_words = collect_if_small(self._commonest(max_words))
        hash_col = get_unused_column_name(rows, "digest")
        scores_col = get_unused_column_name(rows, "found")
        scored_df, scores = rows, self._classes["prior"]
        if top_words is not None:
            top_word_scores = _sum_word_scores(
                rows.sparkSession, col(self.text), top_words
            )
            scores = zip_with(scores, top_word_scores, lambda x, y: x + y)
        if top_words is None or len(top_words) == max_words:
            keyed_df = rows.withColumn(hash_col, unhex(md5(self.text)))
            texts_df = (
                keyed_df.select(hash_col, col(self.text))
                .toDF("digest", "text")
                .distinct()
            )
            scored_df = lookup_join(
                keyed_df,
                self._joined_scores(texts_df, top_words).toDF(hash_col, scores_col),
                [hash_col],
            )
            scores = coalesce(zip_with(scores, scores_col, lambda x, y: x + y), scores)
        losses = zip_with(
            scores,
            self._classes["label"],
            lambda score, label: struct((-score).alias("loss"), label.alias("label")),
        )
        return scored_df.withColumn(
            f"predicted_{self.label}", array_min(losses)["label"]
        ).drop(hash_col, scores_col)

    @property
    def _classes(self) -> Column:
        return from_json(
            lit(json.dumps(self.classes)),
            "array<struct<label: string, prior: long, cost: long>>",
        )

    def _scores(self, log_counts: Column, word_count: Column) -> Column:
        """Return the per-class log-likelihood of ``word_count`` in-vocabulary words from their summed log counts."""
        return transform(
            self._classes,
            lambda entry: coalesce(log_counts[entry["label"]], lit(0))
            - word_count * entry["cost"],
        ).alias("scores")

    def _commonest(self, limit: int) -> DataFrame:
        """Return the top words and their ``scores`` by total log count, which grows with frequency and label count."""
        total = aggregate(
            map_values("gains"), lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        top_words_df = (
            self.evidence.withColumn("total", total)
            .orderBy(desc("total"), "word")
            .limit(limit)
        )
        return top_words_df.select("word", self._scores(col("gains"), lit(1)))

    def _joined_scores(
        self, texts_df: DataFrame, top_words: pa.Table | None
    ) -> DataFrame:
        """Return ``scores`` per ``digest`` for vocabulary words outside ``top_words``, omitting texts with none."""
        tokens_df = texts_df.select("digest", explode(words(col("text"))).alias("word"))
        if top_words is not None:
            top_words_df = F.broadcast(
                texts_df.sparkSession.createDataFrame(top_words.select(["word"]))
            )
            tokens_df = tokens_df.join(top_words_df, "word", "left_anti")
        matched_df = lookup_join(tokens_df, self.evidence, ["word"], "inner")
        sums_df = (
            matched_df.select("digest", posexplode("gains"))
            .groupBy("digest", "key")
            .agg(F.sum("value").alias("gain"), count_if(col("pos") == 0).alias("words"))
        )
        log_counts = map_from_entries(collect_list(struct("key", "gain")))
        totals_df = sums_df.groupBy("digest").agg(
            log_counts.alias("gains"), F.sum("words").alias("words")
        )
        return totals_df.select("digest", self._scores(col("gains"), col("words")))


def train_text_classifier(rows: DataFrame, text: str, label: str) -> TextClassifier:
    """Train on rows with a non-null label, using Laplace smoothing and no minimum word frequency."""
    labelled_df = rows.filter(col(label).isNotNull())
    train_df = materialize(
        labelled_df.select(col(label).cast("string"), words(col(text))).toDF(
            "label", "words"
        )
    )
    counts_df = (
        train_df.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    log_count = F.round(log1p("count") * LOG_SCALE).cast("bigint")
    log_counts = map_from_entries(collect_list(struct("label", log_count)))
    vocab_df = materialize(counts_df.groupBy("word").agg(log_counts.alias("gains")))
    label_stats_df = (
        train_df.groupBy("label")
        .agg(count("*"), F.sum(size("words")))
        .limit(MAX_LABELS + 1)
    )
    vocab_size, label_stats = run_concurrently(
        rows.sparkSession, vocab_df.count, label_stats_df.collect
    )
    if not vocab_size:
        raise ValueError(f"no training row has both a {label} and a word in its {text}")
    if len(label_stats) > MAX_LABELS:
        raise ValueError(
            f"{label} has over {MAX_LABELS} values, too many to compare for every text"
        )
    classes = [
        {
            "label": name,
            "prior": _scaled_log(text_count),
            "cost": _scaled_log(word_count + vocab_size),
        }
        for name, text_count, word_count in label_stats
    ]
    return TextClassifier(text, label, vocab_df, classes)


def _sum_word_scores(spark: SparkSession, text: Column, table: pa.Table) -> Column:
    """Sum the ``scores`` of a text's words, ignoring those not in ``table``. The table must fit in a broadcast."""
    broadcast = spark.sparkContext.broadcast(
        (table["word"].combine_chunks(), to_matrix(table["scores"], np.int64))
    )

    @arrow_udf("array<bigint>")
    def sum_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, scores = broadcast.value
        for texts in chunk_by_width(batches, scores.shape[1]):
            for chunk in chunk_by_bytes(texts, TEXT_BYTES_PER_CHUNK):
                yield from_matrix(_sum_scores_by_text(chunk, vocabulary, scores))

    return sum_scores(text)


def _sum_scores_by_text(
    texts: pa.Array, vocabulary: pa.Array, scores: np.ndarray
) -> np.ndarray:
    tokens, row_ids = split_words(texts)
    word_ids = (
        pc.index_in(tokens.dictionary, vocabulary)
        .fill_null(-1)
        .to_numpy()[tokens.indices.to_numpy()]
    )
    row_ids = row_ids[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    sums = np.zeros((len(texts), scores.shape[1]), np.int64)
    batch_size = max(1, SCORES_PER_BATCH // scores.shape[1])
    for start in range(0, len(row_ids), batch_size):
        unique_row_ids, offsets = np.unique(
            row_ids[start : start + batch_size], return_index=True
        )
        sums[unique_row_ids] += np.add.reduceat(
            scores[word_ids[start : start + batch_size]], offsets
        )
    return sums


def _scaled_log(value: int) -> int:
    return round(math.log(value) * LOG_SCALE)
