"""Extract the main text of web pages with a decision tree on shallow text features (Kohlschütter et al., 2010).

Each page is parsed into a flat array of blocks. MLlib trains the tree on a small labelled dataset. The tree is then
evaluated as a column expression over each page's array, so neighbouring blocks are available without a shuffle.
"""

from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    expr,
    inline,
    split,
)

from sightline.functions.names import get_unused_column_name
from sightline.functions.ranges import runs
from sightline.llm.arrays import unpack_strings
from sightline.llm.frames import repartition_small_input, text_or_empty
from sightline.llm.html_blocks import Block, text_blocks
from sightline.session import cached

BYTES_PER_CHUNK = 2**20
BLOCK_FEATURES = Block._fields[1:]
# Each feature is a (field, offset) pair for the current (0), previous (-1) or next (1) block.
FEATURES = (
    *((name, 0) for name in BLOCK_FEATURES),
    *((name, offset) for offset in (-1, 1) for name in ("words", "link_density")),
)


class Split(NamedTuple):
    """A decision tree node. Each child is another node or a boolean leaf predicting whether a block is main text."""

    feature: str
    side: int
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 12, min_blocks_per_node: int = 8
) -> Split | bool:
    """Train a tree on rows of ``html`` and ``main_text``. A block is positive if it equals a line of ``main_text``.

    No splits are hard-coded. Markup hints are ordinary features alongside word counts and link densities.
    """
    pages = labelled_pages.select(
        _parse_blocks(text_or_empty("html")).alias("blocks"),
        text_or_empty("main_text").alias("wanted"),
    )
    features_sql = ", ".join(
        _build_feature_sql("blocks", *feature) for feature in FEATURES
    )
    blocks = inline(
        expr(
            f"transform(blocks, (block, place) -> struct(block.text, array({features_sql}) AS values))"
        )
    )
    training_df = (
        pages.coalesce(1)
        .select("wanted", blocks)
        .select(
            array_to_vector(col("values")).alias("features"),
            array_contains(split("wanted", "\n"), col("text"))
            .cast("double")
            .alias("label"),
        )
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_blocks_per_node,
        maxBins=128,
        impurity="entropy",
        seed=0,
    )
    with cached(training_df):
        if training_df.isEmpty():
            raise ValueError("the labelled pages hold no text to learn from")
        return _from_mllib(classifier.fit(training_df)._call_java("rootNode"))


def extract_main_text(
    pages: DataFrame, tree: Split | bool, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks that the tree classifies as main text, in page order, one per line.

    HTML entities are decoded. Whitespace within a block collapses to one space, as does a single ``<br>``. Scripts,
    styles and hidden elements are ignored. A null or empty page, or one without main text, yields an empty string.
    """
    blocks_col = get_unused_column_name(pages, "blocks")

    def build_prediction_sql(node: Split | bool) -> str:
        if isinstance(node, bool):
            return str(node)
        condition = f"{_build_feature_sql(blocks_col, node.feature, node.side)} <= {node.threshold}D"
        return f"if({condition}, {build_prediction_sql(node.up_to)}, {build_prediction_sql(node.above)})"

    main_blocks = expr(
        f"filter({blocks_col}, (block, place) -> {build_prediction_sql(tree)})"
    )
    parsed_pages = repartition_small_input(pages).withColumn(
        blocks_col, _parse_blocks(text_or_empty(html))
    )
    return parsed_pages.withColumn("text", array_join(main_blocks["text"], "\n")).drop(
        blocks_col
    )


def _parse_blocks(html: Column) -> Column:
    block_type = pa.struct(
        {"text": pa.string(), **dict.fromkeys(BLOCK_FEATURES, pa.float64())}
    )

    @arrow_udf(
        f"array<struct<text: string, {', '.join(f'{name}: double' for name in BLOCK_FEATURES)}>>"
    )
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (
            pages[row_slice].to_pylist()
            for row_slice in runs(unpack_strings(pages)[1], BYTES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [
                pa.array(map(text_blocks, chunk), pa.list_(block_type))
                for chunk in chunks
            ]
        )

    return parse_pages(html)


def _build_feature_sql(blocks_col: str, feature: str, offset: int) -> str:
    """Build the SQL for a feature of the ``block`` at index ``place``. A missing neighbour counts as an empty block."""
    return (
        f"coalesce(get({blocks_col}, place + {offset}).{feature}, 0D)"
        if offset
        else f"block.{feature}"
    )


def _from_mllib(node: JavaObject) -> Split | bool:
    if not node.numDescendants():
        return bool(node.prediction())
    feature = FEATURES[node.split().featureIndex()]
    return Split(
        *feature,
        node.split().threshold(),
        _from_mllib(node.leftChild()),
        _from_mllib(node.rightChild()),
    )
