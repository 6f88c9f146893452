"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    inline,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    transform,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sightline.llm.arrays import unpack_binaries, compute_checksums, unpack_lists
from sightline.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from sightline.llm.frames import text_or_empty
from sightline.llm.inner_products import is_finite_vector, top_inner_products
from sightline.llm.labelled_pages import generate_labelled_pages
from sightline.llm.lexical_search import rank_documents
from sightline.llm.line_templates import drop_template_lines, find_recurring_templates
from sightline.llm.main_text import extract_main_text, train_block_tree
from sightline.llm.mixing import mix_sources, temperature_weights
from sightline.llm.noisy_or import NoisyOrModel
from sightline.llm.packing import pack_documents, get_packed_id_dtype
from sightline.llm.quality import evaluate_quality
from sightline.llm.simhash import cluster_near_duplicates
from sightline.llm.substrings import drop_repeated_spans
from sightline.llm.tables import read_corpus_table
from sightline.llm.token_counts import count_section_tokens, split_prose_sections
from sightline.llm.token_files import (
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from sightline.llm.toxicity import score_toxicity, train_toxicity_model
from sightline.llm.vocabularies import JsonVocabulary, load_vocabulary, vocabulary_path
from sightline.operators.joins import join_null_safe
from sightline.sources.scratch import new_scratch_path

TRAINING_VOCABULARY = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", TRAINING_VOCABULARY)
SEQUENCE_LENGTH = 1024
MIX_EXPONENT = 0.5
QUERY_SAMPLE_INTERVAL = 100
QUANTISATION_STEPS = 1024


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mix of documents, weighting each source by the square root of its size."""
    return mix_sources(
        _read_documents(spark, data_dir), temperature_weights(MIX_EXPONENT)
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead paragraph and body, using the majority rule."""
    counts = count_section_tokens(
        _read_documents(spark, data_dir),
        split_prose_sections(),
        load_training_vocabulary(spark),
    )
    return counts.withColumn("tokens", col("tokens").cast("bigint"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by inner product, after quantising to integers."""
    finite_vectors = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector(col("embedding"))
    )
    quantised = transform(
        "embedding", lambda x: floor(QUANTISATION_STEPS * x.cast("double"))
    )
    vectors = finite_vectors.withColumn("embedding", quantised)
    neighbours = top_inner_products(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document piece."""
    return compute_piece_digests(_read_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    return with_char_count(drop_template_lines(_read_documents(spark, data_dir)))


def boilerplate_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring line templates and the number of distinct texts containing each."""
    return find_recurring_templates(_read_documents(spark, data_dir))


def stored_token_digests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to ORC files, read them back and return each document's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark)
    write_token_files(
        _read_documents(spark, data_dir), folder, load_training_vocabulary(spark)
    )

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = unpack_lists(batch["ids"])
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", compute_checksums(ids, offsets[:-1], offsets[1:])
            )

    stored_tokens = read_token_files(spark, folder)
    digests = stored_tokens.mapInArrow(
        add_checksums, stored_tokens.drop("ids").schema.add("ids_crc32", "long")
    )
    return with_start_offsets(digests).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and whether its label was held out of training."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fertility under two vocabularies and whether it passes the quality filters."""
    vocabularies = [
        load_vocabulary(spark, vocabulary_path(name)) for name in FERTILITY_VOCABULARIES
    ]
    return evaluate_quality(_read_documents(spark, data_dir), vocabularies)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    tree = train_block_tree(generate_labelled_pages(spark))
    return with_char_count(
        extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree).drop(
            "html"
        )
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that also occur in an earlier document."""
    return with_char_count(drop_repeated_spans(_read_documents(spark, data_dir)))


def kept_word_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and the SHA-256 of the rest, joined by single spaces."""
    normalised_text = trim(
        regexp_replace(text_or_empty("text"), r"[\t-\r]\s*| \s+", " ")
    )
    deduplicated = documents_without_repeats(spark, data_dir)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, as candidates for benchmark contamination."""
    return rank_documents(
        read_corpus_table(spark, data_dir, "benchmark"),
        _read_documents(spark, data_dir),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation with well-formed turns, the errors found and the repairs applied."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))


def compute_repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit log and the SHA-256 of its repaired ``role:text`` lines.

    A ``conv_id`` that is in ``expected`` but missing from ``turns`` is treated as an empty conversation.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    parts = (
        repair_conversations(turns)
        .withColumn("lines", array_join(lines, "\n"))
        .drop("turns")
    )
    unsplit = parts.where("parts = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(unsplit.schema)

    def hash_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Hash each multipart conversation incrementally, in order, since partial SHA-256 digests can't be merged."""
        for part in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            if part["part"] == 0:
                totals, audits, hasher, separator = (
                    dict.fromkeys(COUNT_COLUMNS, 0),
                    [],
                    hashlib.sha256(),
                    b"",
                )
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["lines"]:
                hasher.update(separator + part["lines"].encode())
                separator = b"\n"
            if part["part"] == part["parts"] - 1:
                row = (
                    part
                    | totals
                    | {"audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    sorted_parts = (
        parts.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    expected_ids, actual_ids = (
        df.select("conv_id").distinct() for df in (expected, turns)
    )
    missing_ids = join_null_safe(
        expected_ids, actual_ids.hint("merge"), ["conv_id"], "left_anti"
    )
    empty_digests = missing_ids.select(
        "conv_id", *[lit(0)] * len(COUNT_COLUMNS), lit(""), sha2(lit(""), 256)
    )
    digests = unsplit.union(
        sorted_parts.mapInArrow(hash_sorted_parts, unsplit.schema)
    ).union(empty_digests)
    return digests.withColumn("gaps", col("gaps").try_cast("bigint"))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> NoisyOrModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third of them for evaluation."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    )


def load_training_vocabulary(spark: SparkSession) -> JsonVocabulary:
    return JsonVocabulary(spark, vocabulary_path(TRAINING_VOCABULARY))


def build_training_sequences(
    docs: DataFrame, vocabulary: JsonVocabulary, as_bytes: bool = False
) -> DataFrame:
    return pack_documents(
        docs, vocabulary, SEQUENCE_LENGTH, pad_powers_of_two=False, as_bytes=as_bytes
    )


def compute_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with a checksum of the token ids in its slice of the sequence."""
    vocabulary = load_training_vocabulary(docs.sparkSession)
    sequences = build_training_sequences(docs, vocabulary, as_bytes=True)
    id_type = get_packed_id_dtype(vocabulary)

    def checksum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = unpack_binaries(batch["input_ids"], id_type)
            sequence_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            starts = offsets[sequence_indices] + pieces["offset"].to_numpy()
            output = pieces.append_column(
                "sequence_id", batch["sequence_id"].take(sequence_indices)
            )
            yield output.append_column(
                "ids_crc32",
                compute_checksums(ids, starts, starts + pieces["length"].to_numpy()),
            )

    schema = sequences.select(inline("pieces"), "sequence_id").schema.add(
        "ids_crc32", "long"
    )
    digests = sequences.mapInArrow(checksum_pieces, schema)
    return digests.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
