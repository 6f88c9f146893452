import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sightline.functions.splits import hash_uniform
from sightline.llm.frames import identity_of
from sightline.llm.mixing import mix_sources, temperature_weights
from sightline.llm.queries import mixed_documents
from tests.llm.corpus import documents, sample_texts
from tests.support import collect_records, tuples


def poisson_quantile(probability, rate):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_target_proportions(spark, any_size):
    sizes = {"web": 3000, None: 600, "rare": 2, "unlisted": 398}
    weights = {"web": 2, None: 3, "rare": 5, "absent": 7}
    sources = list(Counter(sizes).elements())
    docs = documents(
        spark, [(doc_id, "same", "en", source) for doc_id, source in enumerate(sources)]
    )
    rates = {
        source: weights.get(source, 0) / 10 * 2 * 4000 / size
        for source, size in sizes.items()
    }
    uniform_draws = tuples(
        docs.select("doc_id", "source", hash_uniform(identity_of("doc_id", "text"), 7))
    )
    copy_counts = {
        doc_id: poisson_quantile(draw, rates[source])
        for doc_id, source, draw in uniform_draws
        if rates[source]
    }

    mixed = collect_records(mix_sources(docs, weights, epochs=2, seed=7))
    expected = [
        (doc_id, copy)
        for doc_id, count in copy_counts.items()
        for copy in range(1, count + 1)
    ]
    assert sorted((row["doc_id"], row["copy"]) for row in mixed) == expected
    proportions = {
        source: row_count / 8000
        for source, row_count in Counter(row["source"] for row in mixed).items()
    }
    assert proportions == pytest.approx({"web": 0.2, None: 0.3, "rare": 0.5}, abs=0.025)


def test_shuffle_order_is_global_random_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id, "text", "en", "ab"[doc_id < 200]) for doc_id in range(2000)]
    )
    mixed = collect_records(mix_sources(docs, temperature_weights(0)))
    assert mixed == collect_records(
        mix_sources(docs.repartition(5), temperature_weights(0))
    )
    assert mixed != collect_records(mix_sources(docs, temperature_weights(0), seed=1))
    assert [row["shuffle_key"] for row in mixed] == sorted(
        row["shuffle_key"] for row in mixed
    )
    assert (
        abs(np.corrcoef([row["doc_id"] for row in mixed], range(len(mixed)))[0, 1])
        < 0.1
    )
    assert np.mean([row["source"] == "b" for row in mixed[:500]]) == pytest.approx(
        0.5, abs=0.08
    )


def test_proportions_use_character_count_unless_size_is_given(spark):
    docs = documents(
        spark,
        [(n, "x" * (1, 9)[n % 2], "en", ("short", "long")[n % 2]) for n in range(2000)],
    )
    for size, expected_ratio in ((None, 9), (lit(1), 1)):
        row_counts = dict(
            mix_sources(docs, temperature_weights(0), size=size)
            .groupBy("source")
            .count()
            .collect()
        )
        assert row_counts["short"] / row_counts["long"] == pytest.approx(
            expected_ratio, rel=0.15
        )


def test_preserves_columns_of_edge_case_rows(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, temperature_weights(1), epochs=20)
    assert mixed_df.columns == odd_docs.columns
    output_rows, input_rows = (
        set(tuples(df.drop("copy", "shuffle_key"))) for df in (mixed_df, odd_docs)
    )
    assert output_rows == input_rows
    assert (
        mix_sources(no_docs, {"web": 1}).isEmpty()
        and mix_sources(odd_docs, {}).isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(odd_docs, {"web": -1})


def test_mixed_sample_row_count_approximates_input(spark, data_dir):
    texts = sample_texts(data_dir)
    mixed = collect_records(mixed_documents(spark, data_dir))
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed)
    assert len(mixed) == pytest.approx(len(texts), rel=0.15)
