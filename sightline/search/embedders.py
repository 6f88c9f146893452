"""Text embedding with a user-supplied model or with feature hashing."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when

from sightline.functions.names import check_column_conflicts
from sightline.functions.text import TEXT_DIMENSION, hashed_word_vector
from sightline.functions.vectors import is_nonzero_vector, vector_defect
from sightline.operators.inference import Model
from sightline.operators.ledger import ReplyLedger, call_model_once_per_input


@dataclass(frozen=True)
class Embedder:
    """An embedding model and its dimension. Without a model, hashed vectors capture word overlap, not semantics.

    A ``ledger`` caches responses, so text embedded in any earlier run is never sent to the model again.
    """

    model: Model | None = None
    dimension: int = TEXT_DIMENSION
    ledger: ReplyLedger | None = None

    @property
    def properties(self) -> dict[str, str]:
        """Table properties that identify this embedder, so that queries can be embedded the same way."""
        return {
            "embedder": f"{self.model.identity if self.model else 'hashed words'} in {self.dimension} dimensions"
        }

    def check(self, stored_properties: dict) -> None:
        """Raise if the stored vectors came from a different embedder, as their scores would be meaningless."""
        if not self.properties.items() <= stored_properties.items():
            actual = stored_properties.get("embedder")
            expected = self.properties["embedder"]
            raise ValueError(f"the stored vectors are of {actual}, not of {expected}")

    def add(self, df: DataFrame, text_col: str, vector_col: str) -> DataFrame:
        """Embed ``text_col`` into ``vector_col``. Empty text and zero vectors produce null.

        A model is called eagerly. Failed calls produce a null vector and a message in ``<vector_col>_error``.
        """
        if self.model is None:
            return df.withColumn(
                vector_col, hashed_word_vector(col(text_col), self.dimension)
            )
        inputs_df = df.select(
            struct("*").alias("row"), nullif(text_col, lit("")).alias("text")
        )
        nonzero_vector = when(
            is_nonzero_vector(col("embedding"), self.dimension), col("embedding")
        )
        embedded_df = embed(inputs_df, "text", self.model, self.dimension, self.ledger)
        return embedded_df.select(
            "row.*",
            nonzero_vector.alias(vector_col),
            col("error").alias(f"{vector_col}_error"),
        )


def embed(
    df: DataFrame,
    input_col: str,
    model: Model,
    dimension: int,
    ledger: ReplyLedger | None = None,
) -> DataFrame:
    """Add ``status``, ``embedding`` and ``error``. A response that is not a valid vector counts as a failure."""
    check_column_conflicts(df, "embedding")
    call_model = ledger.answer if ledger else call_model_once_per_input
    responses_df = call_model(
        df,
        input_col,
        model,
        "array<float>",
        partial(vector_defect, dimension=dimension),
    )
    return responses_df.withColumnRenamed("reply", "embedding")
