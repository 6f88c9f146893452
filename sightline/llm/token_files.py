"""Read and write a tokenized corpus as ORC files.

ORC stores token ids as run-length encoded integers, in stripes that tasks can read in parallel. Each stripe indexes
its row groups with min/max statistics and a Bloom filter on ``doc_id``, so a lookup of a few documents skips
files, stripes and row groups using only their metadata.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from sightline.llm.frames import text_or_empty
from sightline.llm.vocabularies import Vocabulary
from sightline.operators.running import with_running_sums
from sightline.sources.scratch import materialize

SCHEMA = "doc_id bigint, text_hash bigint, n_tokens bigint, ids array<int>"
SORT_COLUMNS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Rows are whole documents, so the row index stride is far below ORC's default of 10,000."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | float]:
        return {
            "compression": self.compression,
            # This format version enables adaptive run-length encoding of integers (RLE v2).
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids plus ``end_id`` to a new folder, sorted by document id in file name order.

    An empty text produces only ``end_id``. Every row is written: null document ids sort first, and ties are broken
    by text hash. Sorting happens before encoding so that each text is encoded only once.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, ids, offsets in vocabulary.encode_documents(
                batch["text"], end_id
            ):
                encoded = (
                    batch[row_slice]
                    .select(SORT_COLUMNS)
                    .append_column("n_tokens", pa.array(np.diff(offsets)))
                )
                yield encoded.append_column(
                    "ids", pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                )

    input_df = docs.select(
        col(key).cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
        # Salt the sort key so that heavily duplicated rows can be split across files.
        spark_partition_id().alias("origin"),
        text_or_empty(text).alias("text"),
    )
    input_df.orderBy(*SORT_COLUMNS, "origin").mapInArrow(
        encode_batches, SCHEMA
    ).write.options(**layout.options()).orc(folder)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally filtered to ``doc_ids`` using the ORC indexes and Bloom filters."""
    tokens_df = spark.read.schema(SCHEMA).orc(folder)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, each document's token offset in the corpus. This sorts the rows, so drop ``ids`` first."""
    running_sums_df = with_running_sums(
        materialize(tokens_df), [], SORT_COLUMNS, {"_ids": col("n_tokens")}
    )
    return running_sums_df.withColumn("start", col("_ids_before")).drop(
        "_ids_before", "_ids_total"
    )
