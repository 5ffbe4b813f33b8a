from itertools import groupby

import pyarrow as pa

from rentloom.llm.batches import iter_chunks, align_batches_to_groups
from rentloom.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, split


def test_chunked_tokenization_matches_reference_split():
    actual = []
    for chunk in iter_chunks([pa.array(EDGE_CASE_TEXTS * 2)], limit=30):
        words = Words.of(chunk, lower=True)
        tokens = [words.distinct()[code].decode() for code in words.codes]
        actual += [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [split(text, lower=True) for text in EDGE_CASE_TEXTS * 2]


def test_groups_are_not_split_across_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    for batch_size in (1, 2, 3, 5, 20):
        batches = [
            batch["key"].to_pylist()
            for batch in align_batches_to_groups(
                pa.table({"key": keys}).to_batches(batch_size), "key"
            )
        ]
        assert [list(group) for batch in batches for _, group in groupby(batch)] == [
            list(group) for _, group in groupby(keys)
        ]
