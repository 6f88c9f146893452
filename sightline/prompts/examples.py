"""Build few-shot prompts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, explode, lit

from sightline.functions.text import render_template
from sightline.operators.ranking import Order, ordered_list, top_k


@dataclass(frozen=True)
class ExampleTemplate:
    """A few-shot prompt's instruction, labelled-example template and question template."""

    instruction: str
    example: str
    question: str


def with_example_prompts(
    inputs: DataFrame,
    examples: DataFrame,
    order: Order,
    shots: Sequence[int],
    template: ExampleTemplate,
) -> DataFrame:
    """Return one row per input and count in ``shots``, with a ``prompt`` of that many examples ranked by ``order``.

    The small set of selected examples is shared across all inputs through a single scalar subquery.
    """
    top_examples = top_k(examples, order, max(shots)).agg(
        ordered_list(render_template(template.example), "rank")
    )
    examples_text = array_join(F.slice(top_examples.scalar(), 1, col("shots")), "")
    prompt = concat(
        lit(template.instruction), examples_text, render_template(template.question)
    )
    return inputs.withColumn("shots", explode(lit(list(shots)))).withColumn(
        "prompt", prompt
    )
