from random import Random

import pytest

from rentloom.functions.sql import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    apply_random_edits,
    generate_words,
)


def _write_corpus_folder(spark, data_dir, texts, benchmark_texts, pages) -> str:
    return write_data_folder(
        data_dir,
        documents=documents(spark, texts),
        benchmark=create_literal_df(
            spark, list(enumerate(benchmark_texts)), "item_id long, text string"
        ),
        pages=create_literal_df(
            spark,
            [(i, None, html) for i, html in enumerate(pages)],
            "page_id long, url string, html string",
        ),
    )


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = Random(1)
    base_docs = [generate_words(rng, rng.randint(3, 150)) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in [
            *base_docs,
            *base_docs[:3],
            *[apply_random_edits(rng, words, 1) for words in base_docs[:9]],
        ]
    ]
    license_notices = [
        "CC BY, cc-by; The MIT\nLicense.",
        "gnu GNU General Public License apache license",
    ]
    benchmark_texts = [None, "", "two three", "ONE", *texts[20:33], "la " * 20]
    return _write_corpus_folder(
        spark,
        tmp_path_factory.mktemp("odd"),
        [*EDGE_CASE_TEXTS, *texts, *license_notices],
        benchmark_texts,
        EDGE_CASE_TEXTS,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus_folder(spark, tmp_path_factory.mktemp("no_corpus"), [], [], [])
