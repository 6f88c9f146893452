"""Incremental updates to the question index from a stream of revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sightline.plans.questions.indexing import INDEX, INDEXED_COLUMNS, merge_revisions
from sightline.search.index import VectorIndex
from sightline.search.updates import split_overfull_cells
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION
from sightline.streaming.sinks import (
    Pace,
    await_all,
    start_foreach_batch,
    read_sink_table,
)


def index_updates_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    dimension: int = EMBEDDING_DIMENSION,
    growth: float | None = None,
) -> DataFrame:
    """Merge incoming question revisions into the stored index, which is searchable after every micro-batch.

    Late and replayed rows are resolved by revision number, so the query needs no watermark or state. A cell is split
    when it exceeds ``growth`` times the initial mean cell size. Without ``growth``, the limit scales with the index.
    """
    store = Store(spark, output_dir)
    revisions_df = pace.read(spark, landing_dir, "questions").select(INDEXED_COLUMNS)
    merge_batch = partial(
        merge_revisions, store=store, dimension=dimension, growth=growth
    )
    await_all(
        start_foreach_batch(revisions_df, merge_batch, store[INDEX].location, pace)
    )
    return read_sink_table(
        store[INDEX], "id bigint, revision bigint, embedding array<float>, cell int"
    )


def index_growth_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    growth: float = 2.0,
) -> DataFrame:
    """Keep the index in ``output_dir`` balanced as questions stream in, even if they are skewed toward a few topics.

    After every micro-batch, no cell exceeds ``growth`` times the initial mean cell size, unless its vectors are
    all identical. Returns each question's ``cell`` and ``root_cell``, that cell's ancestor in the initial index.
    """
    table = Store(spark, output_dir)[INDEX]
    dimension = VectorIndex.open(table).dimension
    split_overfull_cells(table, growth)
    index_updates_job(spark, landing_dir, output_dir, pace, dimension, growth)
    index = VectorIndex.open(table)
    return index.vectors.join(index.tree.lineage(spark), "cell").select(
        "id", "root_cell", "cell"
    )
