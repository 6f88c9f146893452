import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from sightline.llm.components import find_connected_components
from sightline.llm.hamming_trie import find_close_pairs, find_spanning_edges
from sightline.llm.queries import simhash_components
from sightline.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from sightline.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, sample_texts
from tests.support import tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_clustered_fingerprints(count, seed=0):
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = np.random.default_rng(seed)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *rng.integers(2**64, size=count // 10, dtype=np.uint64).tolist(),
    ]
    while len(fingerprints) < count:
        flipped_bits = rng.choice(64, rng.integers(1, 5), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_traversal_finds_each_close_pair_once(budget):
    fingerprints = make_clustered_fingerprints(2000)
    actual = np.hstack(
        list(find_close_pairs(fingerprints, (0, len(fingerprints)) * 2, budget))
    )
    assert sorted(actual.T.tolist()) == brute_force_hamming_pairs(fingerprints, budget)


def test_splitting_oversized_trie_nodes_preserves_connectivity(spark):
    fingerprints = np.union1d(
        make_clustered_fingerprints(600), make_clustered_fingerprints(300, seed=1) >> 9
    )
    signed = fingerprints.view(np.int64).tolist()
    edges = tuples(
        find_spanning_edges(
            create_local_df(spark, zip(signed * 2), "print bigint"), 2, node_rows=100
        )
    )
    expected = [
        (signed[a], signed[b]) for a, b in brute_force_hamming_pairs(fingerprints, 2)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        (7, 7),
        (-5, 50),
        (50, -5),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = tuples(
        find_connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_components_match_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sample_texts(data_dir).items()
    }
    doc_ids = list(fingerprints)
    pairs = brute_force_hamming_pairs(
        np.array(list(fingerprints.values()), np.uint64), 2
    )
    roots = reference_connected_components(
        doc_ids, [(doc_ids[a], doc_ids[b]) for a, b in pairs]
    )
    sizes = Counter(roots.values())
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id], sizes[roots[doc_id]])
        for doc_id, value in fingerprints.items()
    ]
    assert tuples(simhash_components(spark, data_dir)) == expected and len(sizes) < len(
        doc_ids
    )


def test_keeps_one_row_per_cluster_when_most_rows_are_duplicates(spark, any_size):
    text = prose(0, 6000)
    duplicates = [
        (doc_id, text.upper() if doc_id % 2 else f"{text} edit{doc_id % 7}")
        for doc_id in range(10, 60)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*duplicates, (99, prose(1)), (5, prose(2))])
    )
    assert tuples(deduped_df.select("doc_id")) == [(5,), (10,), (99,)]


def test_edge_case_rows_are_clustered_and_deduplicated(odd_docs, no_docs):
    root_by_text = {None: 1, "": 1, EDGE_CASE_ROWS[2][1]: 1, prose(1): -(2**63)}
    expected = Counter(
        (doc_id, reference_simhash(text), root_by_text.get(text, doc_id))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    clusters = tuples(cluster_near_duplicates(odd_docs))
    assert (
        Counter(
            (doc_id, value % 2**64, component)
            for doc_id, value, component, _ in clusters
        )
        == expected
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [doc_id for doc_id, *_ in tuples(deduped_df)] == [
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    assert cluster_near_duplicates(no_docs).isEmpty()


def test_hash_collisions_do_not_drop_distinct_documents(spark, monkeypatch):
    monkeypatch.setattr("sightline.llm.simhash.identity_of", lambda key, text: lit(7))
    docs = documents(
        spark, [(1, prose(1)), (2, prose(2)), (3, prose(1)), (None, prose(4))]
    )
    deduped_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert dict(tuples(deduped_df)) == {1: prose(1), 2: prose(2), None: prose(4)}
