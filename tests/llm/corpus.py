"""Helpers for building small synthetic corpora and comparing reports with their reference SQL."""

import re
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rentloom.functions.sql import create_literal_df
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE four",
    "one  two\tthree\nfour",
    "a b c İSTANBUL Ärger K 日本語のテキスト 😀😀 \x00\x1c\x85 end",
    "x" * 70_000,
    "la " * 400,
    "line\nline\n\n \n \nline\r\nline #$% <a>|&*",
]


def generate_words(rng: Random, n_words: int, vocab_size: int = 3000) -> list[str]:
    """Generate random words, about a third of which are stop words."""

    def generate_rare_word() -> str:
        return "".join(
            "abcdefghij"[int(digit)] + "o" for digit in str(rng.randrange(vocab_size))
        )

    return [
        (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 0.35
            else generate_rare_word()
        )
        for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


def split(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_literal_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with output or intermediate columns, plus one that needs quoting."""
    for name in (*names, "row", "id", "words", "a.b c"):
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df


def write_data_folder(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_report_matches_sql(
    report_df: DataFrame, sql: str, data_dir: str, tables=("documents",)
) -> None:
    """Assert that the report matches the DuckDB query result, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(
                name,
                report_df.sparkSession.read.parquet(
                    f"{data_dir}/{name}.parquet"
                ).toArrow(),
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(report_df.select(expected.column_names).toArrow(), expected)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
