"""Search inputs (queries and items) and match ranking."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint

from sightline.operators.ranking import top_k_per_group
from sightline.search.matchers import SCORE_ROUNDING_SCALE


@dataclass(frozen=True)
class Side:
    """The query or item side of a search: its rows, unique key, comparison column and pass-through columns."""

    rows: DataFrame
    key: Sequence[str]
    column: str
    payload: Sequence[str] = ()

    def as_block_input(self, alias: str, *extra_columns: str) -> DataFrame:
        return self.rows.select(
            *self.key, *self.payload, col(self.column).alias(alias), *extra_columns
        )


def score_sort_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return rint(score * SCORE_ROUNDING_SCALE) + 0.0


def top_k_matches(
    matches: DataFrame,
    query_key: Sequence[str],
    item_key: Sequence[str],
    k: int,
    lowest: bool = False,
) -> DataFrame:
    """Return each query's ``k`` highest (or ``lowest``) scoring matches, with a ``rank`` column after the query key."""
    sort_key = score_sort_key(col("score"))
    ranked = top_k_per_group(
        matches, query_key, [sort_key if lowest else sort_key.desc(), *item_key], k
    )
    return ranked.select(*query_key, "rank", *matches.drop(*query_key).columns)
