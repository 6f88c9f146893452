"""Product quantisation (Jégou et al., 2011): compress a vector to one byte per four dimensions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.functions.vectors import from_matrix, to_matrix
from sightline.search import kmeans

ELEMENTS_PER_BYTE = 4
CODEWORDS = 256
KMEANS_ITERATIONS = 8


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subspace: ``words[part, byte]`` is a codeword. Dimensions map to subspaces round-robin."""

    words: np.ndarray
    dimension: int

    @classmethod
    def blank(cls, dimension: int) -> "Codebooks":
        num_subspaces = max(1, dimension // ELEMENTS_PER_BYTE)
        return cls(
            np.zeros(
                (num_subspaces, CODEWORDS, -(-dimension // num_subspaces)), np.float32
            ),
            dimension,
        )

    @classmethod
    def from_arrow(cls, table: pa.Table, dimension: int) -> "Codebooks":
        codewords = cls.blank(dimension).words
        codewords[table["part"].to_numpy()] = to_matrix(table["words"]).reshape(
            -1, *codewords.shape[1:]
        )
        return cls(codewords, dimension)

    def to_arrow(self) -> pa.Table:
        return pa.table(
            {
                "part": np.arange(self.parts),
                "words": from_matrix(self.words.reshape(self.parts, -1)),
            }
        )

    @property
    def parts(self) -> int:
        return len(self.words)

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Split the vectors into zero-padded subvectors, grouped by subspace."""
        padded = np.pad(vectors, ((0, 0), (0, -self.dimension % self.parts)))
        return np.ascontiguousarray(
            padded.reshape(len(vectors), -1, self.parts).transpose(2, 0, 1)
        )

    def encode(self, vectors: np.ndarray) -> pa.Array:
        codes = np.uint8(
            np.column_stack(
                list(map(kmeans.nearest, self.split(vectors), self.words.astype(float)))
            )
        )
        return pa.Array.from_buffers(
            pa.binary(self.parts), len(codes), [None, pa.py_buffer(codes)]
        ).cast(pa.binary())

    def bytes_of(self, codes: pa.Array) -> np.ndarray:
        """Convert a column of codes to a byte matrix with one row per subspace."""
        packed = codes.cast(pa.binary(self.parts))
        flat = np.frombuffer(
            packed.buffers()[1],
            np.uint8,
            len(packed) * self.parts,
            packed.offset * self.parts,
        )
        return np.ascontiguousarray(flat.reshape(-1, self.parts).T)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        subvectors = self.words[np.arange(self.parts)[:, None], codes]
        return subvectors.transpose(1, 2, 0).reshape(codes.shape[1], -1)[
            :, : self.dimension
        ]

    def dot_products(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute each query's dot product with each encoded vector, using one lookup per byte instead of decoding."""
        lookup_tables = self.words @ self.split(np.float32(queries)).transpose(0, 2, 1)
        scores = np.zeros((codes.shape[1], len(queries)), np.float32)
        for lookup_table, subspace_codes in zip(lookup_tables, codes, strict=True):
            scores += lookup_table.take(subspace_codes, axis=0)
        return scores.T


def fit_codebooks(sample_df: DataFrame, dimension: int) -> Codebooks:
    """Fit each subspace's codebook in a single task, on a bounded sample of ``residual`` vectors sorted by ``draw``."""
    layout = Codebooks.blank(dimension)

    def split_by_subspace(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = from_matrix(batch["draw"].to_numpy()[None])
            for part, subvectors in enumerate(
                layout.split(to_matrix(batch["residual"], np.float32))
            ):
                yield pa.record_batch(
                    {
                        "part": [part],
                        "draws": keys,
                        "pieces": from_matrix(subvectors.reshape(1, -1)),
                    }
                )

    def fit_subspace(group: pa.Table) -> pa.Table:
        keys, subvectors = (
            group[name].combine_chunks().flatten().to_numpy()
            for name in ("draws", "pieces")
        )
        points = subvectors.reshape(len(keys), -1)[np.argsort(keys)].astype(float)
        weights = np.ones(len(keys))
        words = kmeans.settled(
            points,
            weights,
            kmeans.sample_seeds(points, weights, CODEWORDS),
            KMEANS_ITERATIONS,
        )
        return pa.table(
            {
                "part": group["part"][:1],
                "words": from_matrix(np.resize(words, (1, layout.words[0].size))),
            }
        )

    split_df = sample_df.mapInArrow(
        split_by_subspace, "part bigint, draws array<double>, pieces array<float>"
    )
    by_part_df = split_df.repartition(
        min(layout.parts, 2 * sample_df.sparkSession.sparkContext.defaultParallelism),
        "part",
    )
    codebooks_df = by_part_df.groupBy("part").applyInArrow(
        fit_subspace, "part bigint, words array<double>"
    )
    return Codebooks.from_arrow(codebooks_df.toArrow(), dimension)
