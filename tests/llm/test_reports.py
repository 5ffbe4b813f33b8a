from random import Random

import pytest

from rentloom.llm import queries, queries_sql
from rentloom.llm.__main__ import main
from tests.llm.corpus import (
    assert_report_matches_sql,
    write_data_folder,
    documents,
    generate_words,
)

SQL_BY_REPORT = {
    queries.license_scan: queries_sql.LICENSE_PHRASES,
    queries.quality_rules: queries_sql.QUALITY_COUNTS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.importance_resampling: queries_sql.IMPORTANCE_DRAW,
    queries.ranked_search: queries_sql.BEST_MATCHES,
    queries.minhash_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}
REPORTS_WITHOUT_SQL = [
    queries.personal_data,
    queries.piece_round_trip,
    queries.stratified_shards,
    queries.repeated_passages,
]


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir"])
@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, report, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    assert_report_matches_sql(
        report(spark, data_dir),
        SQL_BY_REPORT[report],
        data_dir,
        ("documents", "benchmark"),
    )


@pytest.mark.parametrize(
    "report", [*SQL_BY_REPORT, *REPORTS_WITHOUT_SQL, queries.main_text]
)
def test_empty_corpus_returns_empty_report(spark, report, empty_corpus):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("report", [queries.license_scan, queries.quality_rules])
def test_rule_based_reports_avoid_python_udfs_and_cross_joins(
    spark, report, odd_corpus
):
    plan = report(spark, odd_corpus)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_cli_writes_report(spark, odd_corpus, tmp_path):
    main(["main_text", "--data", odd_corpus, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/results/main_text").count() == 10


@pytest.fixture(scope="module")
def long_corpus(spark, tmp_path_factory) -> str:
    """Write two near-duplicate, single-line documents longer than one chunk and return the data directory.

    The fictitious email address, benchmark overlap and license notice all appear at the very end of the text.
    """
    text = " ".join(
        [
            *generate_words(Random(14), 149_995, 10**5),
            "ana@example.org",
            "under",
            "the",
            "MIT",
            "License",
        ]
    )
    benchmark_df = spark.sql("SELECT 1L AS item_id, 'org under the' AS text")
    return write_data_folder(
        tmp_path_factory.mktemp("long"),
        documents=documents(spark, [f"a {text}", text]),
        benchmark=benchmark_df,
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (queries.personal_data, "n_email = 1"),
        (queries.piece_round_trip, "spanned_bytes > 1100000"),
        (queries.jaccard_join, "component_id = 0 AND n_shingles > 149000"),
        (queries.license_scan, "last_word = n_words - 2 AND score = 1"),
        (queries.repeated_passages, "n_removed_words = 150000"),
        (queries.quality_rules, "n_words = 150000 AND kept"),
        (queries.language_model_scores, "n_known = 150001"),
        (queries.benchmark_contamination, "n_hit = 3"),
        (queries.stratified_shards, "size > 1100000"),
        (queries.importance_resampling, "n_features = 150002"),
        (queries.ranked_search, "rank = 1"),
        (
            queries.minhash_groups,
            "component_id = 0 AND n_shingles > 149000 AND NOT kept",
        ),
    ],
)
def test_long_document_is_not_truncated(spark, long_corpus, report, expected):
    assert report(spark, long_corpus).where(f"doc_id = 1 AND {expected}").count() == 1
