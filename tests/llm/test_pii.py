"""All names, addresses, numbers and secrets in these tests are fictitious."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from pydoc_data.topics import topics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm import crf, pii, queries
from rentloom.llm.pii_examples import generate_synthetic_examples
from rentloom.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_synthetic_examples(spark))


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(digits):
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (é1", "1.", "255.", "256", "0000", "4242 4242", "@b.c", "+49"]
        ),
        max_size=16,
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_pattern_matching_takes_linear_time_on_repetitive_input():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 " + " @b.c" * 100_000
        )
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            emissions[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        best_tags += list(paths[weights.argmax()])
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert list(crf.viterbi(emissions, transitions, bounds)) == best_tags
    assert all(
        map(
            np.allclose,
            crf.forward_backward(emissions, transitions, bounds),
            (marginals, transition_counts),
        )
    )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = pii.with_pii_spans(
        generate_synthetic_examples(spark, 600, seed=99), tagger
    ).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.pii_spans}
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_no_false_positives_in_plain_prose(spark, tagger, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "NOT text RLIKE '[0-9]{2}|=|@'"
    )
    assert pii.with_pii_spans(docs, tagger).filter("size(pii_spans) > 0").count() == 0


# Hand-written examples, with PII spans marked by braces.
ANNOTATED_TEXT = """\
{John Smith} met {Maria Garcia} at the station.
In 1929 Wall Street crashed, and by 1932 shares had lost 89% of their value.
The second edition, ISBN 978-0-306-40615-7, has 412 pages and costs $34.50.
Please send the parcel to Mrs. {Okafor} at {17 Linden Road} before Friday.
You can reach our office on {(555) 010-4477} between 9:00 and 17:30.
Write to {press@example.org} or call {555-010-8842} for an interview.
The server at {192.0.2.44} answered after 250 ms.
Her card, {4242 4242 4242 4242}, expires in 2031.
The script had password = "{tr0ub4dor99}" on line 12.
Prof. {Lindqvist} thanked {Sarah Nguyen} and {Oluwaseun Adeyemi} for their help.
Version 3.11.4 fixed object.__getattr__(self, name) and @functools.wraps.
The results were 12, 48, 96 and 192 for the four groups of 1,200 patients each.
"""


def test_detects_pii_in_annotated_examples(spark, tagger):
    lines = ANNOTATED_TEXT.splitlines()
    rows = pii.with_pii_spans(
        documents(spark, [re.sub("[{}]", "", line) for line in lines]), tagger
    ).collect()
    predicted = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.pii_spans
    }
    annotated = {
        (n, value)
        for n, line in enumerate(lines)
        for value in re.findall("{(.*?)}", line)
    }
    # Names are only detected when they have a title or a common given name.
    assert predicted == annotated - {(9, "Oluwaseun Adeyemi")}


def test_few_false_positives_in_technical_documentation(spark, tagger):
    def count_tagger_spans(min_confidence):
        pydoc_df = documents(spark, list(topics.values()))
        rows = pii.with_pii_spans(
            pydoc_df, replace(tagger, min_confidence=min_confidence)
        ).collect()
        return sum(not span.by_pattern for row in rows for span in row.pii_spans)

    assert count_tagger_spans(tagger.min_confidence) < min(20, count_tagger_spans(0))


def test_redact_handles_edge_case_rows(spark, tagger):
    text = "é😀 ask Dr. Ana Example, at (555) 010-0199 or ana@example.org, in 2021.\n"
    text += 'token = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d" ok'
    docs = with_conflicting_columns(
        documents(spark, [text, text, *EDGE_CASE_TEXTS], [0, 0, *range(1, 11)]),
        "pii_spans",
    )
    redacted_df = pii.redact(docs, tagger)
    expected = (
        'é😀 ask Dr. [PERSON], at [PHONE] or [EMAIL], in 2021.\ntoken = "[SECRET]" ok'
    )
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        expected,
        expected,
        *EDGE_CASE_TEXTS,
    ]


def test_untrained_tagger_still_finds_pattern_spans(spark):
    untrained_tagger = pii.train_tagger(generate_synthetic_examples(spark, 0))
    rows = pii.with_pii_spans(
        documents(spark, ["a 192.0.2.1 b", None]), untrained_tagger
    ).collect()
    assert [list(map(tuple, row.pii_spans)) for row in rows] == [
        [("ip", 2, 11, True)],
        [],
    ]


def test_report_orders_spans_by_kind_and_uses_code_point_offsets(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        documents=documents(
            spark, ["😀 192.0.2.1 and a@example.org or 1234567812345678 too"]
        ),
    )
    row = queries.personal_data(spark, data_dir).first()
    assert row[1:6] == (1, 1, 0, 0, sha256(b"email:16:29,ip:2:11").hexdigest())
    assert row.spans == "email:16:29,ip:2:11,card:33:49"
