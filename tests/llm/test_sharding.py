import zlib
from collections import Counter

import pyarrow.parquet as pq

from rentloom.functions.sql import create_literal_df
from rentloom.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SOURCE_SIZES = {
    "large": 700,
    "middle": 203,
    None: 60,
    "small": 9,
    **{f"single{n}": 1 for n in range(80)},
}


def make_mixed_source_docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return create_literal_df(
        spark, list(enumerate(sources)), "doc_id long, source string"
    )


def test_shards_are_stratified_by_source(spark, either_path):
    rows = sharding.with_shards(make_mixed_source_docs(spark)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1052))
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) in (
            list(range(131)),
            list(range(132)),
        )
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 8) <= 1 + 0.06 * size / 8
            for source, size in SOURCE_SIZES.items()
        )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    def assign_shards(docs_df, seed):
        return sorted(
            sharding.with_shards(docs_df, 3, seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )

    assert (
        assign_shards(make_mixed_source_docs(spark).repartition(5), 1)
        == assign_shards(make_mixed_source_docs(spark), 1)
        != assign_shards(make_mixed_source_docs(spark), 2)
    )


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a", "a", None, "b", "b"], [1, 1, None, None, 2]),
        "Shard",
        "rank",
        "_slice",
    )
    rows = sharding.with_shards(docs_df.selectExpr("*", "map(1, 2) AS extra")).collect()
    assert len({row.shard for row in rows}) == 5
    assert {(row.slot, row.rank, row["_slice"]) for row in rows} == {
        (0, "mine", "mine")
    }


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_on_cluster):
    sharding.write_shards(
        sharding.with_shards(make_mixed_source_docs(spark), 2), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == list(range(526))


def test_manifest_reports_size_in_bytes(spark, odd_corpus):
    for row, text in zip(
        sorted(queries.stratified_shards(spark, odd_corpus).collect()), EDGE_CASE_TEXTS
    ):
        content = (text or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            None,
        )
