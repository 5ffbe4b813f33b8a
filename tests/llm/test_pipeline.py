from random import Random

import pytest

import corpus_pipeline
from rentloom.functions.sql import create_literal_df
from rentloom.llm.pieces import Tokenizer, with_decoded_text
from rentloom.storage import files
from rentloom.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(13)
    words = [generate_words(rng, 150) for _ in range(22)]
    benchmark_text = " ".join(generate_words(rng, 20))
    clean_texts = list(map(" ".join, words[:20]))
    # The email address is fictitious.
    pii_text = " ".join(words[20]) + " ana@example.org"
    contaminated_text = " ".join([*words[21], benchmark_text])
    rejected_texts = [
        contaminated_text,
        clean_texts[0],
        " ".join(apply_random_edits(rng, words[1], 1)),
        "### ".join(generate_words(rng, 90)),
        *EDGE_CASE_TEXTS[:6],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, pii_text, *rejected_texts]), "kept", "ids"
    )
    benchmark_df = create_literal_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    data_dir = write_data_folder(
        tmp_path,
        documents=docs.union(docs.filter("doc_id = 5")),
        benchmark=benchmark_df,
    )
    rows = (
        with_decoded_text(corpus_pipeline.run(spark, data_dir), Tokenizer(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == [
        *clean_texts,
        pii_text.replace("ana@example.org", "[EMAIL]"),
    ]
    assert all(row.n_chars == len(row.decoded) and row.kept == "mine" for row in rows)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [10, 10]),
        ("near_duplicates", [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, None]),
        ("decontamination", [0, 1, 2, 3, 6, 7, 8, 9, 10, 10, None]),
        ("personal_data", [*range(11), 10, None]),
        ("sentencepiece", [*range(11), 10, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, kept_ids
):
    long_text = " ".join(generate_words(Random(17), 150_000, 10**5))
    docs = documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text], [*range(11), 10])
    docs = with_conflicting_columns(
        docs.union(spark.sql("SELECT NULL, NULL, NULL, NULL, NULL")),
        "kept",
        "label",
        "item_ids",
    )
    benchmark_df = create_literal_df(
        spark, [(1, "two three"), (None, None)], "item_id long, text string"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, materialize(docs), write_data_folder(tmp_path, benchmark=benchmark_df)
    )
    rows = (
        result.orderBy(result.doc_id.asc_nulls_last())
        .select("doc_id", "kept")
        .collect()
    )
    assert list(map(tuple, rows)) == [(doc_id, "mine") for doc_id in kept_ids]
    assert name == "sentencepiece" or result.columns == docs.columns


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(tmp_path, documents=documents(spark, "abc"))
    output_dir = str(tmp_path / "out")
    scratch_dfs = []

    def drop_first_doc(spark, docs, sf_dir):
        scratch_dfs.append(materialize(docs.filter("doc_id > 0")))
        return scratch_dfs[-1]

    def set_stages(condition):
        stages = [
            ("first", drop_first_doc),
            ("second", lambda spark, docs, sf_dir: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    set_stages("assert_true(doc_id < 2, 'cut short') IS NULL")
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    set_stages("true")
    assert sorted(
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ) == ["b", "c"]
    assert len(scratch_dfs) == 1 and not files.exists(
        spark, scratch_dfs[0].inputFiles()[0]
    )

    documents(spark, "d", [3]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 3
