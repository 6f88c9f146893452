"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
returns the documents table schema. All stages accept null and empty texts, null ids, duplicate rows, extra columns
and empty tables; see the operator docstrings for how each case is handled.

    python corpus_pipeline.py --input <data folder> --output <new folder>
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.llm import queries
from sightline.llm.frames import materialize_to_parquet
from sightline.llm.line_templates import drop_template_lines
from sightline.llm.mixing import mix_sources, temperature_weights
from sightline.llm.simhash import drop_near_duplicates
from sightline.llm.tables import read_corpus_table
from sightline.llm.toxicity import drop_toxic
from sightline.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.build_toxicity_model(spark, docs, sf_dir)).select(
        DOCUMENT_COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents left blank as a result.

    A recurring line is kept only in the first document that contains it and that document's near-duplicates.
    """
    cleaned_df = drop_template_lines(docs.select(DOCUMENT_COLUMNS), keep_first=True)
    should_keep = (col("dropped_lines") == 0) | col("text").rlike(r"\S")
    return queries.with_char_count(cleaned_df.filter(should_keep)).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources, downsample large ones and shuffle. Upsampled rows keep their original document id."""
    return mix_sources(docs, temperature_weights(queries.MIX_EXPONENT)).select(
        DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return queries.compute_piece_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run_preprocessing_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage before packing, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the documents in ``sf_dir``."""
    _, last_stage = STAGES[-1]
    return materialize_to_parquet(
        last_stage(spark, run_preprocessing_stages(spark, sf_dir), sf_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the documents and labels tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    parser.add_argument(
        "--as-bytes",
        action="store_true",
        help="store each sequence's ids as one binary value",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus_pipeline")
    docs = run_preprocessing_stages(spark, args.input)
    sequences_df = queries.build_training_sequences(
        docs, queries.load_training_vocabulary(spark), args.as_bytes
    )
    materialize_to_parquet(sequences_df).orderBy("sequence_id").write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
