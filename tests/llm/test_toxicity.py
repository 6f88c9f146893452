import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from sightline.llm.noisy_or import BIAS, NoisyOrModel
from sightline.llm.queries import build_toxicity_model, toxicity_scores
from sightline.llm.tables import read_corpus_table
from sightline.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
    sample_training_data,
)
from sightline.session import create_local_df
from tests.llm.corpus import documents, prose
from tests.support import sql_to_pandas, pairwise_auc, collect_records, tuples

# These insults are synthetic test data.
INSULTS = ["You utter zorblat.", "What a wyxxle you are!", "Go away, zorblats?"]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        f"{prose(n, 36)} {INSULTS[n % 3] * (n % 5 == 0)} {prose(-n - 1, 24)}"
        for n in range(300)
    ]
    with_benign_suffix = [
        f"{text} What a day you are having. Go away, utter bliss." for text in texts
    ]
    labels = create_local_df(
        spark, [(n, n % 5 == 0) for n in range(300)], "doc_id int, toxic boolean"
    )
    return documents(spark, enumerate(with_benign_suffix)), labels


def sentence_score(weight):
    return 1 - (1 + math.exp(BIAS)) / (1 + math.exp(BIAS + weight))


def reference_score(model, text):
    def get_weight(word):
        matching = (
            term
            for term in model.weights
            if term == word or (term[-1] == "*" and word.startswith(term[:-1]))
        )
        return model.weights.get(next(matching, None), 0)

    sentences = (
        re.findall(r"[^\W_]+", sentence.lower())
        for sentence in re.split(r"\n|[.!?]\s", text)
    )
    return 1 - (1 - model.leak) * math.prod(
        1 - sentence_score(sum(map(get_weight, words))) for words in sentences
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = NoisyOrModel(0.05, {"bad": 4.5, "awfu*": 8.0, "awful": 12.0})
    (row,) = collect_records(
        score_toxicity(
            documents(spark, [(1, "Fine día. BAD, bad! ...\nAwful news")]), model
        )
    )
    probabilities = [0.05, sentence_score(9), sentence_score(8)]
    assert (row["score"], row["predicted"]) == (
        pytest.approx(1 - math.prod(1 - p for p in probabilities)),
        1,
    )
    assert [tuple(span.values()) for span in row["offending_sentences"]] == [
        (10, 20, pytest.approx(probabilities[1])),
        (24, 34, pytest.approx(probabilities[2])),
    ]


def test_model_trained_on_document_labels_locates_insult_in_long_text(spark, labelled):
    long_text = prose(1000, 24_000)
    unseen_df = documents(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} Such a wyxxle. Bye"),
            (3, "Zorblatish talk"),
        ],
    )
    clean, toxic, inflected = collect_records(
        score_toxicity(unseen_df, train_toxicity_model(*labelled)), "doc_id"
    )
    assert [row["predicted"] for row in (clean, toxic, inflected)] == [0, 1, 1]
    (span,) = toxic["offending_sentences"]
    assert toxic["text"][span["start"] : span["end"]] == "Such a wyxxle. "


def test_label_noise_does_not_cause_false_positive_on_long_text(spark, labelled):
    docs, labels = labelled
    model = train_toxicity_model(
        docs, labels.withColumn("toxic", expr("toxic OR doc_id % 50 = 1"))
    )
    long_text = "What a day. " * 100_000
    clean, toxic = collect_records(
        score_toxicity(
            documents(spark, [(1, long_text), (2, long_text + INSULTS[0])]), model
        ),
        "doc_id",
    )
    assert (clean["score"], clean["predicted"], toxic["predicted"]) == (
        pytest.approx(model.leak),
        0,
        1,
    )
    assert model.leak < 0.05
    assert [span["start"] for span in toxic["offending_sentences"]] == [len(long_text)]


def test_scores_match_reference_across_text_lengths(spark):
    model = NoisyOrModel(0.01, {"hmm": 2.0, "bad": 6.2, "grum*": 0.5})
    rng = random.Random(0)
    fragments = ["Fine.", "so", "well!\n", "Hmm?", "hmm", "grumpy.", "Bad"]
    weights = [3000, 900, 300, 8, 4, 30, 0.1]
    texts = [
        " ".join(rng.choices(fragments, weights, k=3**power)) for power in range(11)
    ]
    texts += ["Hmm hmm. " * 20, ("Hmm hmm. " + "Fine. " * 600) * 20]
    scores = [
        row["score"]
        for row in collect_records(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id"
        )
    ]
    assert (
        scores == pytest.approx([reference_score(model, text) for text in texts])
        and scores[-1] > 0.9
    )


def test_training_maximises_noisy_or_likelihood(spark):
    cases = [
        ("Fine. " * 700, 5),
        ("Fine.", 5),
        ("You zorblat. Fine.", 60),
        ("Zorblat. " + "Fine. " * 700, 60),
    ]
    texts, toxic = zip(
        *((text + " " * n, n < percent) for text, percent in cases for n in range(100)),
        strict=True,
    )
    labels = create_local_df(spark, enumerate(toxic), "doc_id int, toxic boolean")
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels)
    assert [reference_score(model, text) for text, _ in cases] == pytest.approx(
        [0.05, 0.05, 0.6, 0.6], abs=0.01
    )


def test_duplicated_toxic_text_does_not_inflate_benign_word_scores(spark, labelled):
    benign_text = "Quartz vexing jumbo fjords sphinx glyphs."
    duplicates_df = documents(
        spark, [(n, f"{benign_text} {INSULTS[0]}") for n in range(1000, 1150)]
    )
    model = train_toxicity_model(
        labelled[0].union(duplicates_df),
        labelled[1].union(duplicates_df.selectExpr("doc_id", "true")),
    )
    assert (
        score_toxicity(documents(spark, [(1, benign_text)]), model).first().score < 0.01
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    sample = tuples(sample_training_data(docs, labels, sample_documents=20))
    _, positive, _, weights = zip(*sample, strict=True)
    assert (len(sample), sum(positive)) == (40, 20) and np.average(
        positive, weights=weights
    ) == pytest.approx(0.2)
    assert sample == tuples(
        sample_training_data(
            docs.union(docs).repartition(5), labels.union(labels), sample_documents=20
        )
    )
    assert (
        10_000
        < sum(
            len(row["text"])
            for row in collect_records(
                sample_training_data(docs, labels, sample_bytes=6000)
            )
        )
        <= 12_000
    )


def test_model_has_no_terms_when_no_word_predicts_labels(spark, labelled):
    assert (
        train_toxicity_model(
            documents(spark, [(0, "?"), (1, "!")]), labelled[1]
        ).weights
        == {}
    )


def test_handles_edge_case_rows_and_missing_labels(odd_docs, no_docs, labelled):
    model = NoisyOrModel(0.0, {"one": 14.0})
    scores = dict(tuples(score_toxicity(odd_docs, model).select("doc_id", "score")))
    assert [scores[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert tuples(drop_toxic(odd_docs, model)) == [
        row for row in tuples(odd_docs) if row[0] != 4
    ]
    assert score_toxicity(no_docs, model).isEmpty()
    single_class_model = train_toxicity_model(
        odd_docs, labelled[1].withColumn("toxic", when(col("doc_id") > 4, True))
    )
    assert (
        score_toxicity(odd_docs, single_class_model).agg(F.max("score")).first()[0] == 0
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    scored = (
        toxicity_scores(spark, data_dir)
        .drop("offending_sentences")
        .toArrow()
        .to_pandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(sql_to_pandas(data_dir, "FROM labels"))
    assert pairwise_auc(held_out.score, held_out.toxic) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert build_toxicity_model(spark, docs, str(tmp_path)) == build_toxicity_model(
        spark, docs, data_dir
    )
