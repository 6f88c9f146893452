"""Quality filters based on text statistics and tokenizer fertility (how efficiently public tokenizers encode a text).

Low-quality text has an unusually high token count, frequent byte fallback or low token entropy. Normal ranges
vary by language, so the acceptance bands are fitted on the corpus, per language or script.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sightline.llm.frames import (
    repartition_small_input,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.llm.text_measures import (
    COUNT_COLUMNS,
    FERTILITY_COLUMNS,
    METRICS_SCHEMA,
    NO_SCRIPT,
    measure_texts,
)
from sightline.llm.vocabularies import Vocabulary
from sightline.operators.joins import lookup_join

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Round metrics before computing exact quantiles to keep each group's cardinality low.
DECIMAL_PLACES = 3
GLOBAL_GROUP = "*"
# Source column for each metric. Entropy uses the windowed value because whole-text entropy grows with text length.
BAND_METRICS = {
    "chars_per_token": "chars_per_token",
    "fallback_share": "fallback_share",
    "token_entropy": "window_entropy",
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, band widths, and fixed limits that are independent of the fitted bands.

    A band extends ``deviations`` robust standard deviations from its group's median, with a minimum ``margin``:
    a fraction of the median in both directions for characters per token, a fraction of tokens above it for byte
    fallback, and bits below it for entropy.

    Bands of small groups are shrunk toward a prior. For a language, the prior is its script's band, whose weight
    halves with every ``texts_per_halving`` additional texts. For a script, it is the fixed limits, whose weight halves
    with each additional text. Of those, ``most_fallback`` applies to the vocabulary with the lowest fallback share.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    deviations: float = 3.0
    chars_margin: float = 0.15
    fallback_margin: float = 0.1
    entropy_margin: float = 0.2
    texts_per_halving: float = 8.0
    most_fallback: float = 0.5
    least_entropy: float = 3.0
    most_chars_per_token: float = 12.0


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return each document's ``measure_quality`` columns plus ``base_failed``, ``kept`` and ``out_of_band``.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many repeated words.
    ``out_of_band`` lists the metrics that fall outside their band for any vocabulary. A document is kept if it
    passes both checks.

    Each text is compared with the band for its language and script, regardless of length. Bands with few samples are
    shrunk toward the script's band and then the fixed limits, so a single text never sets its own baseline. Texts
    without letters are excluded from fitting and use the corpus-wide band. Null is treated as a separate language.

    ``bands`` are fitted on all of ``docs`` unless bands from a trusted corpus are passed. Duplicate rows are preserved.
    """
    metrics = materialize_to_parquet(
        measure_quality(docs, vocabularies, key=key, text=text, language=language)
    )
    bands = (
        materialize_to_parquet(fit_bands(metrics, rules)) if bands is None else bands
    )
    with_bands = metrics
    for name, group in _get_band_groups().items():
        group_bands = bands.select("group", struct("texts", "bands").alias(name))
        with_bands = lookup_join(
            with_bands.withColumn("group", group), group_bands, ["group"]
        ).drop("group")

    def check_metric(entry: Column, index: Column) -> Column:
        metric, value = entry["measure"], entry["value"]
        max_value = when(metric == "chars_per_token", rules.most_chars_per_token).when(
            metric == "fallback_share", 1
        )
        is_min_fallback = (metric == "fallback_share") & (
            value == array_min("fallback_share")
        )
        low = lit(0)
        high = when(is_min_fallback, rules.most_fallback).otherwise(max_value)
        for baseline, half_life in (
            (col("of_script"), 1),
            (col("of_language"), rules.texts_per_halving),
        ):
            weight = 1 - F.pow(0.5, (baseline["texts"] - 1) / half_life)
            band = baseline["bands"][index]
            low = coalesce(weight * band["low"] + (1 - weight) * low, low)
            high = coalesce(weight * band["high"] + (1 - weight) * high, high)
        is_low_entropy = (metric == "token_entropy") & (
            array_min("token_entropy") < rules.least_entropy
        )
        return when(
            is_low_entropy | (value < low) | (value > least(high, max_value)), metric
        )

    violations = array_distinct(array_compact(transform(_entries(), check_metric)))
    return with_bands.withColumns(
        {"base_failed": _fails_base_rule(rules), "out_of_band": violations}
    ).select(
        *("doc_id", *COUNT_COLUMNS, "base_failed"),
        (~col("base_failed") & (size("out_of_band") == 0)).alias("kept"),
        *("out_of_band", "lang", "script", *FERTILITY_COLUMNS),
    )


def measure_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    *,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, dominant ``script``, counts and fertility (0 for empty text).

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    any repeated trigram). ``chars_per_token``, ``fallback_share``, ``token_entropy`` (in bits) and ``window_entropy``
    (mean entropy over windows of ``WINDOW_TOKENS``) are arrays with one value per vocabulary.
    """
    if not vocabularies:
        raise ValueError("fertility needs at least one vocabulary")

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metrics = measure_texts(batch["text"], vocabularies)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang": batch["lang"], **metrics}
            )

    inputs = docs.select(key, col(language).cast("string"), text_or_empty(text)).toDF(
        "doc_id", "lang", "text"
    )
    id_type = inputs.schema["doc_id"].dataType.simpleString()
    return repartition_small_input(inputs).mapInArrow(
        compute_metrics, f"doc_id {id_type}, lang string, {METRICS_SCHEMA}"
    )


def fit_bands(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit the ``bands`` for each ``group``: ``low``, ``median`` and ``high`` per metric and vocabulary.

    Only ``texts`` that contain letters and pass the base rule are counted. They are deduplicated first so that
    heavily duplicated texts don't skew the baseline.
    """
    samples = (
        metrics.filter(~_fails_base_rule(rules) & (col("script") != NO_SCRIPT))
        .drop("doc_id")
        .distinct()
    )
    values = samples.select("script", "lang", inline(_entries()))
    counts = (
        values.withColumn("value", F.round("value", DECIMAL_PLACES))
        .groupBy(*values.columns)
        .count()
    )
    grouped = counts.withColumn(
        "group", explode(array(*_get_band_groups().values(), lit(GLOBAL_GROUP)))
    )
    group_stats = grouped.groupBy("group", "measure", "vocabulary").agg(
        F.sum("count").alias("texts"),
        percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
    )
    metric, (q1, median, q3) = col("measure"), (col("quartiles")[i] for i in range(3))
    margin = (
        when(metric == "chars_per_token", rules.chars_margin * median)
        .when(metric == "fallback_share", rules.fallback_margin)
        .otherwise(rules.entropy_margin)
    )
    half_width = greatest(rules.deviations * (q3 - q1) / NORMAL_IQR, margin)
    band = struct(
        "measure",
        "vocabulary",
        when(metric != "fallback_share", median - half_width).alias("low"),
        median.alias("median"),
        when(metric != "token_entropy", median + half_width).alias("high"),
    )
    return group_stats.groupBy("group", "texts").agg(
        sort_array(collect_list(band)).alias("bands")
    )


def _fails_base_rule(rules: QualityRules) -> Column:
    n_words = col("n_words")
    return (n_words < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeated_percent * n_words
    )


def _get_band_groups() -> dict[str, Column]:
    """Return the join keys used to look up a text's script and language bands."""
    script = col("script")
    return {
        "of_script": when(script == NO_SCRIPT, GLOBAL_GROUP).otherwise(script),
        "of_language": concat(script, coalesce(concat(lit("="), "lang"), lit("/"))),
    }


def _entries() -> Column:
    """Return a text's metric values as an array of structs, in the same order as the bands."""

    def build_entries(metric: str) -> Column:
        label = lit(metric).alias("measure")
        return transform(
            BAND_METRICS[metric],
            lambda x, i: struct(label, i.alias("vocabulary"), x.alias("value")),
        )

    return concat(*map(build_entries, sorted(BAND_METRICS)))
