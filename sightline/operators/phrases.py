"""Dictionary phrase counting using joins on word n-grams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
)

from sightline.functions.text import words
from sightline.operators.joins import lookup_join
from sightline.operators.sizing import broadcast_if_small

NGRAM_SIZE = 3


def count_phrases(
    texts: DataFrame, key_cols: Sequence[str], text_col: str, dictionary: DataFrame
) -> DataFrame:
    """Count the occurrences of each phrase in each text, including overlapping matches.

    ``key_cols`` identify a text. ``dictionary`` has a ``phrase`` column and optional metadata columns. The
    result has the key columns, the phrase as space-separated tokens, the metadata columns, and ``mentions``.

    Texts are split into n-grams of one to three words, regardless of the dictionary. A longer phrase is split
    into trigrams and matches where all of them imply the same start position, so any phrase length is supported.
    """
    tokenized_df = texts.select(*key_cols, words(col(text_col)).alias("_words"))
    tokens = tokenized_df.select(
        "*", posexplode_outer("_words").alias("_position", "_word")
    )
    phrase_ngrams = _phrase_ngrams(dictionary)
    broadcast_ngrams = broadcast_if_small(phrase_ngrams)
    if broadcast_ngrams is None:
        spans = tokens.withColumn("_length", explode(sequence(lit(1), lit(NGRAM_SIZE))))
        ngram_matches = lookup_join(
            _text_ngrams(spans, key_cols), phrase_ngrams, ["_run"], "inner"
        )
    else:
        # With a broadcast dictionary, only build n-grams whose first word and length match a dictionary n-gram.
        prefixes = broadcast_ngrams.selectExpr(
            "substring_index(_run, ' ', 1) AS _word",
            "size(split(_run, ' ')) AS _length",
        )
        ngram_matches = _text_ngrams(
            tokens.join(broadcast(prefixes.distinct()), "_word"), key_cols
        ).join(broadcast_ngrams, "_run")
    # Phrases with a single n-gram need no alignment, so their matches are aggregated together before the shuffle.
    phrase_start = when(col("_runs") > 1, col("_position") - col("_offset")).alias(
        "_start"
    )
    match_counts = ngram_matches.groupBy(
        *key_cols, *dictionary.columns, "_runs", phrase_start
    ).count()
    full_matches = match_counts.filter(col("count") >= col("_runs"))
    mentions = F.sum(floor(col("count") / col("_runs")))
    return full_matches.groupBy(*key_cols, *dictionary.columns).agg(
        mentions.alias("mentions")
    )


def _text_ngrams(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    valid_spans = spans.filter(col("_position") + col("_length") <= size("_words"))
    return valid_spans.select(
        *key_cols, "_position", _run(col("_position"), col("_length")).alias("_run")
    )


def _phrase_ngrams(dictionary: DataFrame) -> DataFrame:
    normalized_df = dictionary.distinct().withColumn(
        "phrase", array_join(words(col("phrase")), " ")
    )
    phrases = normalized_df.distinct().withColumn("_words", split("phrase", " "))
    num_words = size("_words")
    # The last n-gram overlaps the previous one if needed, so that it is as selective as the others.
    offsets = transform(
        sequence(lit(0), num_words - 1, lit(NGRAM_SIZE)),
        lambda offset: greatest(least(offset, num_words - NGRAM_SIZE), lit(0)),
    )
    return phrases.withColumn("_offset", explode(offsets)).select(
        *dictionary.columns,
        "_offset",
        ceil(num_words / NGRAM_SIZE).alias("_runs"),
        _run(col("_offset"), lit(NGRAM_SIZE)).alias("_run"),
    )


def _run(position: Column, length: Column) -> Column:
    tokens = (
        when(length > offset, get("_words", position + offset))
        for offset in range(NGRAM_SIZE)
    )
    return concat_ws(" ", *tokens)
