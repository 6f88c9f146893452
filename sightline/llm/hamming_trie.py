"""Self-join 64-bit fingerprints by Hamming distance using a binary trie.

Node pairs are traversed top down, starting with the root paired with itself. Differing bits accumulate along the
way, and a pair is pruned with all its descendants as soon as it exceeds the maximum distance.

Spark traverses the top of the trie with joins on a table of node pairs. Once both nodes of a pair are small, one task
receives their fingerprints and continues to the leaves. Oversized nodes are thus split further, never capped. With a
maximum distance of 2, a node at depth d pairs with about d²/2 others, and its fingerprints are shuffled to each,
at 8 bytes per fingerprint.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    shiftrightunsigned,
)

from sightline.llm.frames import get_shuffle_partitions, materialize_to_parquet
from sightline.operators.joins import lookup_join
from sightline.session import create_local_df
from sightline.sources.scratch import materialize

FINGERPRINT_BITS = 64
LEVELS_PER_JOIN = 4
MAX_NODE_ROWS = 2**20
PAIRS_PER_BATCH = 2**14


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, node_rows: int = MAX_NODE_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of close fingerprint pairs.

    ``fingerprints_df`` has one ``bigint`` column. A pair is close if at most ``max_distance`` bits differ. Each task
    returns a spanning forest of its close pairs, so a dense cluster produces about as many edges as it has members.
    """
    members_df = materialize(fingerprints_df.toDF("fingerprint").distinct())
    pairs_df = create_local_df(
        members_df.sparkSession, [(0, 0)], "left bigint, right bigint"
    )
    is_small = greatest("left_rows", "right_rows") <= node_rows
    edge_dfs = []
    for depth in range(LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, LEVELS_PER_JOIN):
        members_df = members_df.withColumn(
            "node", shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        )
        pairs_df = materialize(
            _expand_child_pairs(
                pairs_df, members_df.groupBy("node").count(), max_distance
            )
        )
        small_count, oversized_count = pairs_df.agg(
            count_if(is_small), count_if(~is_small)
        ).first()
        if not oversized_count:
            return reduce(
                DataFrame.union,
                edge_dfs,
                _find_subtree_edges(pairs_df, members_df, max_distance),
            )
        if small_count:
            edge_dfs.append(
                _find_subtree_edges(
                    pairs_df.filter(is_small),
                    _filter_paired_members(members_df, pairs_df.filter(is_small)),
                    max_distance,
                )
            )
            pairs_df = pairs_df.filter(~is_small)
            members_df = materialize(_filter_paired_members(members_df, pairs_df))
    raise ValueError(f"a node must hold at least one fingerprint, not {node_rows}")


def find_close_pairs(
    values: np.ndarray, bounds: tuple[int, int, int, int], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the close pairs between two trie nodes, or within one, as index arrays of shape (2, n).

    ``values`` must be sorted, distinct and unsigned, so that a node is a contiguous range; ``bounds`` holds the
    start and stop of both ranges. The traversal is depth-first over batches of pairs to limit memory use.
    """
    stack = [(FINGERPRINT_BITS - 1, np.array([[*bounds, 0]]).T)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_BATCH:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # Once each node holds a single fingerprint the trie stops branching, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[0:3:2, is_leaf_pair]
        distances = np.bitwise_count(values[leaves[0]] ^ values[leaves[1]])
        yield leaves[:, (distances > 0) & (distances <= max_distance)]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _descend(
                        values, pairs.compress(~is_leaf_pair, axis=1), bit, max_distance
                    ),
                )
            )


def _descend(
    values: np.ndarray, pairs: np.ndarray, bit: int, max_distance: int
) -> np.ndarray:
    """Return the child pairs within ``max_distance``. Rows hold both ranges' bounds and the accumulated distance."""
    a_start, a_stop, b_start, b_stop, distances = pairs
    a_middle, b_middle = (
        np.clip(np.searchsorted(values, (values[start] >> bit | 1) << bit), start, stop)
        for start, stop in ((a_start, a_stop), (b_start, b_stop))
    )
    may_differ = distances < max_distance
    children = [
        ((a_start, a_middle, b_start, b_middle, distances), True),
        ((a_middle, a_stop, b_middle, b_stop, distances), True),
        ((a_start, a_middle, b_middle, b_stop, distances + 1), may_differ),
        # Skip self-pairs, for which this would be a symmetric duplicate of the previous pair.
        (
            (a_middle, a_stop, b_start, b_middle, distances + 1),
            may_differ & (a_start != b_start),
        ),
    ]
    valid = [
        np.flatnonzero(allowed & (child[0] < child[1]) & (child[2] < child[3]))
        for child, allowed in children
    ]
    return np.hstack(
        [
            [row[indices] for row in child]
            for (child, _), indices in zip(children, valid, strict=True)
        ]
    )


def _expand_child_pairs(
    pairs_df: DataFrame, node_sizes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs ``LEVELS_PER_JOIN`` levels down whose prefixes are within ``max_distance``, with node sizes."""
    expanded_df = pairs_df.select(
        col("left").alias("left_parent"), col("right").alias("right_parent")
    )
    children_df = node_sizes_df.select(
        shiftrightunsigned("node", LEVELS_PER_JOIN), "node", "count"
    )
    for side in ("left", "right"):
        expanded_df = expanded_df.join(
            children_df.toDF(f"{side}_parent", side, f"{side}_rows"), f"{side}_parent"
        )
    deduped_df = expanded_df.filter("left_parent != right_parent OR `left` <= `right`")
    return deduped_df.filter(f"bit_count(`left` ^ `right`) <= {max_distance}").drop(
        "left_parent", "right_parent"
    )


def _explode_pair_nodes(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        "left", "right", explode(array_distinct(array("left", "right"))).alias("node")
    )


def _filter_paired_members(members_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    return lookup_join(
        members_df,
        materialize_to_parquet(_explode_pair_nodes(pairs_df).select("node").distinct()),
        ["node"],
        "inner",
    )


def _find_subtree_edges(
    pairs_df: DataFrame, members_df: DataFrame, max_distance: int
) -> DataFrame:
    """Traverse each pair of small nodes to its leaves in one task. ``members_df`` must contain only small nodes."""

    def build_spanning_forest(nodes: pa.Table) -> pa.Table:
        sides = sorted(
            (np.sort(row.values.to_numpy().view(np.uint64)) for row in nodes["held"]),
            key=np.min,
        )
        values = np.concatenate(sides)
        split = len(sides[0])
        parents = np.arange(len(values))
        for close_pairs in find_close_pairs(
            values, (0, split, split % len(values), len(values)), max_distance
        ):
            _union_sets(parents, close_pairs)
        non_roots = np.flatnonzero(parents != np.arange(len(values)))
        return pa.table(
            {
                "a": values[non_roots].view(np.int64),
                "b": values[_find_roots(parents, non_roots)].view(np.int64),
            }
        )

    nodes_df = members_df.groupBy("node").agg(collect_list("fingerprint").alias("held"))
    pair_nodes_df = (
        _explode_pair_nodes(pairs_df)
        .join(nodes_df, "node")
        .repartition(get_shuffle_partitions(pairs_df), "left", "right")
    )
    return pair_nodes_df.groupBy("left", "right").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``indices``, applying path compression."""
    roots = parents[indices]
    while (roots != (ancestors := parents[roots])).any():
        parents[indices] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, edges: np.ndarray) -> None:
    while edges.size:
        edges = _find_roots(parents, edges)
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
