"""Split text into overlapping chunks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    substr,
)

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 100
CHUNKS_PER_SECTION = 64


def chunk_text(
    df: DataFrame, text_col: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Return one row per chunk, replacing ``text_col`` with a 1-based ``chunk_number`` and ``chunk_text``.

    Chunks cover the whole text. Each holds up to ``size`` code points and overlaps the previous chunk by
    ``overlap`` code points. Null and empty texts produce no rows.
    """
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be at least 0 and less than the chunk size")
    stride = size - overlap
    # Seeking to a code point scans from the start of the string, so split long texts into sections first.
    non_empty_df = df.filter(col(text_col) != "")
    sections_df = _split_into_windows(
        non_empty_df,
        text_col,
        stride * CHUNKS_PER_SECTION,
        overlap,
        "_section",
        "_section_text",
    )
    chunks_df = _split_into_windows(
        sections_df, "_section_text", stride, overlap, "_chunk", "chunk_text"
    )
    chunk_number = col("_section") * CHUNKS_PER_SECTION + col("_chunk") + 1
    return chunks_df.select(
        *df.drop(text_col).columns, chunk_number.alias("chunk_number"), "chunk_text"
    )


def _split_into_windows(
    df: DataFrame,
    text_col: str,
    stride: int,
    overlap: int,
    index_col: str,
    output_col: str,
) -> DataFrame:
    last_start = greatest(length(text_col) - overlap, lit(1))
    starts = posexplode(sequence(lit(1), last_start, lit(stride))).alias(
        index_col, "_start"
    )
    windows_df = df.select("*", starts).withColumn(
        output_col, substr(text_col, "_start", lit(stride + overlap))
    )
    return windows_df.drop(text_col, "_start")
