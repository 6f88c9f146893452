"""Detect toxic documents and their offending sentences with multiple-instance learning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    log,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sightline.functions.names import get_unused_column_name
from sightline.functions.ranges import sizes_to_offsets, runs
from sightline.llm.arrays import unpack_strings
from sightline.llm.frames import (
    repartition_small_input,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.llm.noisy_or import (
    NoisyOrModel,
    Sentences,
    fit_noisy_or,
    count_terms,
    find_term_occurrences,
)
from sightline.session import create_local_df, run_concurrently
from sightline.sources.scratch import materialize

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 8 * 2**20
PENALTY = 0.3
BYTES_PER_CHUNK = 2**21
PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"

# A candidate term must occur in at least this many toxic documents, at this multiple of its rate in clean ones.
MIN_DOCUMENT_FREQUENCY = 2
MIN_RATE_RATIO = 3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    penalty: float = PENALTY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> NoisyOrModel:
    """Train a sentence-level toxicity model from labelled documents, using only their text as input.

    Spark finds the terms associated with toxic documents in the output of ``sample_training_data``, and where they
    occur; only those results are collected for fitting. If either class has no examples, the returned model
    scores every text 0.
    """
    sample_df = sample_training_data(
        docs, labels, label, sample_documents, sample_bytes, key=key, text=text
    )
    positive_rate = sample_df.agg(avg(col("positive").cast("int"))).first()[0]
    if positive_rate in (None, 0, 1):
        return NoisyOrModel(0.0, {})
    terms, p_values = _select_candidate_terms(sample_df, positive_rate)

    def locate_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            metadata = {
                name: chunk[name] for name in ("draw", "positive", "importance")
            }
            yield pa.record_batch(
                metadata | find_term_occurrences(chunk["text"], terms)
            )

    schema = "draw bigint, positive boolean, importance double, sentences array<int>, terms array<int>"
    return fit_noisy_or(
        sample_df.mapInArrow(locate_terms, schema).toArrow().sort_by("draw"),
        terms,
        p_values,
        penalty,
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a bounded, stratified sample of whole labelled texts, selected by id hash (``draw``).

    Each class is capped at ``sample_documents`` texts and ``sample_bytes`` in total, and texts larger than an eighth
    of that are excluded. ``importance`` is a relative sample weight that calibrates scores to the corpus's toxicity
    rate. Null ids and labels are skipped. Ids are deduplicated, and are ``positive`` if any of their labels is.
    Texts are also deduplicated, since all words of a repeated text would otherwise look like strong evidence.
    """
    texts_df = docs.select(key, text_or_empty(text)).toDF("doc_id", "text")
    labelled_df = (
        labels.select(key, col(label).cast("boolean"))
        .toDF("doc_id", "positive")
        .dropna()
    )
    labelled_df = (
        labelled_df.groupBy("doc_id")
        .agg(F.max("positive").alias("positive"))
        .join(texts_df, "doc_id", "left_semi")
    )
    labelled_df, is_positive = materialize(
        labelled_df.withColumn("draw", xxhash64("doc_id"))
    ), col("positive")
    clean_df, toxic_df = (
        labelled_df.filter(condition).orderBy("draw").limit(sample_documents)
        for condition in (~is_positive, is_positive)
    )
    text_bytes = octet_length("text")
    candidates_df = texts_df.filter(text_bytes.between(1, sample_bytes // 8)).join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    candidates_df = materialize_to_parquet(
        candidates_df.groupBy("draw", "positive").agg(F.max("text").alias("text"))
    )
    candidate_rows, class_counts = run_concurrently(
        docs.sparkSession,
        candidates_df.select("draw", "positive", xxhash64("text"), text_bytes).collect,
        labelled_df.agg(count_if(~is_positive), count_if(is_positive)).first,
    )
    selected = ({}, {})
    remaining_bytes = [sample_bytes, sample_bytes]
    for id_hash, class_id, text_hash, num_bytes in sorted(candidate_rows):
        if (
            text_hash not in selected[class_id]
            and num_bytes <= remaining_bytes[class_id]
        ):
            selected[class_id][text_hash] = id_hash
            remaining_bytes[class_id] -= num_bytes
    class_weights = {
        class_id: class_counts[class_id] / len(samples)
        for class_id, samples in enumerate(selected)
        if samples
    }
    min_weight = min(class_weights.values(), default=1)
    weight_rows = (
        (id_hash, weight / min_weight)
        for class_id, weight in class_weights.items()
        for id_hash in selected[class_id].values()
    )
    return candidates_df.join(
        broadcast(
            create_local_df(
                docs.sparkSession, weight_rows, "draw bigint, importance double"
            )
        ),
        "draw",
    )


def score_toxicity(
    docs: DataFrame,
    model: NoisyOrModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add each document's ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``offending_sentences``.

    Offending sentences are listed in order, each with its ``start``, exclusive ``end`` (in code points) and ``score``.
    They are the sentences with at least half the document's top sentence score, and are listed only for documents
    predicted toxic. A text without known terms scores the model's leak, regardless of length. Scoring needs no shuffle.
    """
    temp_col = get_unused_column_name(docs, "verdict")
    prediction = col(temp_col)
    scored_df = repartition_small_input(docs).withColumn(
        temp_col, _predict_column(text_or_empty(text), model, threshold)
    )
    output_cols = {
        "score": prediction["score"],
        "predicted": (prediction["score"] >= threshold).cast("int"),
        "offending_sentences": prediction["sentences"],
    }
    return scored_df.withColumns(output_cols).drop(temp_col)


def drop_toxic(
    docs: DataFrame,
    model: NoisyOrModel,
    threshold: float = THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the others unchanged."""
    return repartition_small_input(docs).filter(
        _predict_column(text_or_empty(text), model, threshold)["score"] < threshold
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in runs(unpack_strings(batch["text"])[1], BYTES_PER_CHUNK)
    )


def _select_candidate_terms(
    sample_df: DataFrame, positive_rate: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms associated with toxic documents and their p-values, ordered by strength and then specificity.

    Strength is the log-likelihood ratio of a term's counts under its own toxic rate versus the overall
    ``positive_rate``. The p-values are approximate, with a Bonferroni correction for the number of distinct words.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield from count_terms(
                chunk["text"], chunk["positive"].to_numpy(zero_copy_only=False)
            )

    partial_counts_df = sample_df.mapInArrow(
        count_batch_terms, "term string, kind bigint, hits bigint, misses bigint"
    )
    counts_df = partial_counts_df.groupBy("term", "kind").agg(
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    )
    toxic_count = col("hits")
    clean_count = col("misses")
    term_rate = toxic_count / (toxic_count + clean_count)
    llr = toxic_count * log(term_rate / positive_rate) + coalesce(
        clean_count * log((1 - term_rate) / (1 - positive_rate)), lit(0)
    )
    is_candidate = (toxic_count >= MIN_DOCUMENT_FREQUENCY) & (
        toxic_count * (1 - positive_rate)
        >= MIN_RATE_RATIO * clean_count * positive_rate
    )
    entries = collect_list(
        when(is_candidate, struct((-llr).alias("log_chance"), "kind", "term"))
    )
    summary = counts_df.agg(
        count_if(col("kind") == 0).alias("words"), sort_array(entries).alias("all")
    ).toArrow()
    candidates = summary["all"][0].values
    num_words = summary["words"][0].as_py()
    return candidates.field("term"), np.minimum(
        (1 + num_words) * np.exp(candidates.field("log_chance").to_numpy()), 1
    )


def _predict_column(text: Column, model: NoisyOrModel, threshold: float) -> Column:
    @arrow_udf(PREDICTION_SCHEMA)
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        row_slices = runs(unpack_strings(texts)[1], BYTES_PER_CHUNK)
        return pa.concat_arrays(
            [
                _predict_batch(texts[row_slice], model, threshold)
                for row_slice in row_slices
            ]
        )

    return predict_toxicity(text)


def _predict_batch(texts: pa.Array, model: NoisyOrModel, threshold: float) -> pa.Array:
    sentences, doc_indices = Sentences.of(texts)
    hazards = model.sentence_hazards(sentences)
    doc_scores = model.document_scores(hazards, doc_indices, len(texts))
    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    flagged = np.flatnonzero(
        (doc_scores[doc_indices] >= threshold)
        & (2 * sentence_scores >= max_scores[doc_indices])
        & (sentence_scores > 0)
    )
    sentence_offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
    doc_starts = sentence_offsets[np.searchsorted(doc_indices, doc_indices[flagged])]
    spans = [
        sentence_offsets[flagged] - doc_starts,
        sentence_offsets[flagged + 1] - doc_starts,
        sentence_scores[flagged],
    ]
    list_offsets = np.searchsorted(
        doc_indices[flagged], np.arange(len(texts) + 1)
    ).astype(np.int32)
    spans_by_doc = pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(spans, ["start", "end", "score"])
    )
    return pa.StructArray.from_arrays(
        [doc_scores, spans_by_doc], ["score", "sentences"]
    )
