from collections import Counter
from itertools import accumulate

import pyarrow.orc

from sightline.llm.queries import stored_token_digests
from sightline.llm.token_files import (
    OrcLayout,
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    documents,
    ids_with_end,
    prose,
    sample_texts,
)
from tests.support import collect_records, settings, tuples


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sample_token_ids_round_trip_in_order(spark, data_dir, tmp_path):
    ids_by_doc = {
        doc_id: ids_with_end(text) for doc_id, text in sample_texts(data_dir).items()
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), checksum(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            tuples(stored_token_digests(spark, data_dir, str(tmp_path / "ids")))
            == expected
        )
    files = sorted((tmp_path / "ids").glob("*.orc"))
    tables = map(pyarrow.orc.read_table, files)
    pyarrow_rows = [
        (row["doc_id"], row["ids"]) for table in tables for row in table.to_pylist()
    ]
    assert len(files) > 1 and pyarrow_rows == list(ids_by_doc.items())


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, vocabulary, tmp_path
):
    docs = documents(spark, [(2 * n, prose(n, 20)) for n in range(4000)])
    output_dir = tmp_path / "ids"
    write_token_files(
        docs,
        str(output_dir),
        vocabulary,
        layout=OrcLayout(stripe_bytes=2**14, bloom_false_positives=1e-6),
    )
    (orc_path,) = output_dir.glob("*.orc")
    orc_file = pyarrow.orc.ORCFile(orc_path)
    assert orc_file.nstripes > 2 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(2**15)}):
        assert (
            read_token_files(spark, str(output_dir))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    filtered_df = read_token_files(spark, str(output_dir), [2500])
    assert [row["ids"] for row in collect_records(filtered_df)] == [
        ids_with_end(prose(1250, 20))
    ]
    assert 0 < rows_scanned(filtered_df) <= 1000
    # This odd-numbered ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert rows_scanned(read_token_files(spark, str(output_dir), [2501])) == 0


def test_all_edge_case_rows_are_written_with_contiguous_offsets(
    spark, odd_docs, no_docs, vocabulary, tmp_path
):
    write_token_files(odd_docs, str(tmp_path / "odd"), vocabulary)
    stored_rows = collect_records(
        with_start_offsets(read_token_files(spark, str(tmp_path / "odd"))), "start"
    )
    expected = Counter(
        (doc_id, *ids_with_end(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in stored_rows) == expected
    assert [row["doc_id"] for row in stored_rows[:3]] == [None, -(2**63), 1]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in stored_rows[:-1]),
    ]
    write_token_files(no_docs, str(tmp_path / "none"), vocabulary)
    assert with_start_offsets(read_token_files(spark, str(tmp_path / "none"))).isEmpty()
