"""Reusable named dimensions and measures for building reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(value: Column) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over the rows whose dimensions match ``filters``.

    The filters apply only to this measure and don't remove rows from the report.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    filters: Mapping[str, object] = field(default_factory=dict)
    display: Callable[[Column], Column] | None = None

    def column(self) -> Column:
        value = self.value
        for dimension, filter_value in self.filters.items():
            value = when(col(dimension) == filter_value, value)
        return self.aggregate(value)


def yes_no(condition: Column) -> Column:
    """Return a dimension that is ``'Yes'`` where the condition is true and ``'No'`` where it is false or null."""
    return when(condition, "Yes").otherwise("No")


@dataclass(frozen=True)
class Fields:
    """Named dimensions and measures. Input columns are dimensions too, and a dimension may reference earlier ones."""

    dimensions: Mapping[str, Column] = field(default_factory=dict)
    measures: Mapping[str, Measure] = field(default_factory=dict)

    def __or__(self, other: "Fields") -> "Fields":
        """Merge the fields of two tables, for reports over their join."""
        return Fields(
            {**self.dimensions, **other.dimensions}, {**self.measures, **other.measures}
        )

    def summarize(
        self, df: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate the measures for each ``by`` group. A measure with a display format adds ``<name>_display``."""
        for name, expr in self.dimensions.items():
            df = df.withColumn(name, expr)
        selected_measures = {name: self.measures[name] for name in measures}
        report = df.groupBy(*by).agg(
            *(
                measure.column().alias(name)
                for name, measure in selected_measures.items()
            )
        )
        display_cols = (
            m.display(col(n)).alias(f"{n}_display")
            for n, m in selected_measures.items()
            if m.display
        )
        return report.select("*", *display_cols)
