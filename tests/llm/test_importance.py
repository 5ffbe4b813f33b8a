import hashlib
import math
import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, strategies

from rentloom.llm import hashed_features
from rentloom.llm.hashed_features import HashedFeatures
from rentloom.llm.importance import (
    SamplingConfig,
    compute_importance_weights,
    with_sample_rank,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    documents,
    generate_words,
    with_conflicting_columns,
)


def reference_buckets(text, features):
    words = tokenize_words(text)
    ngram_sizes = range(features.shortest, features.longest + 1)
    ngrams = [
        b" ".join(words[start : start + n])
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(ngram) % features.n_buckets for ngram in ngrams]


def reference_sample(ids, texts, target_texts, features, config):
    source_counts, target_counts = (
        Counter(
            bucket for text in corpus for bucket in reference_buckets(text, features)
        )
        for corpus in (texts, target_texts)
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    rows = []
    for doc_id, text in zip(ids, texts):
        buckets = reference_buckets(text, features)
        weight = sum(
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in buckets
        )
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        score = (
            None
            if doc_id is None
            else weight
            + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        )
        rows.append(
            [doc_id, len(tokenize_words(text)), len(buckets), weight, score, None]
        )
    eligible_rows = [
        row for row in rows if row[0] is not None and row[1] >= config.min_words
    ]
    eligible_rows.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(
        eligible_rows[: config.percent * len(eligible_rows) // 100], 1
    ):
        row[5] = rank
    return Counter(map(tuple, rows))


@given(
    texts=strategies.lists(
        strategies.text("aB9 .\n\x00é日😀\x85"), min_size=1, max_size=4
    ),
    widths=strategies.sampled_from([(1, 1), (1, 2), (2, 4)]),
)
def test_segment_boundaries_do_not_affect_features(texts, widths):
    features = HashedFeatures(*widths, n_buckets=97)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hashed_features, "SEGMENT_BYTES", 3)
        result = features.histograms(pa.array(texts))
    histograms = [
        dict(zip(*lists))
        for lists in zip(result["buckets"].to_pylist(), result["counts"].to_pylist())
    ]
    assert histograms == [Counter(reference_buckets(text, features)) for text in texts]
    assert list(result["n_words"]) == [len(tokenize_words(text)) for text in texts]


@pytest.mark.parametrize(
    ("features", "draw", "n_target"),
    [
        (HashedFeatures(), SamplingConfig(), 14),
        (HashedFeatures(1, 3, 50), SamplingConfig(60, 0, 7), 14),
        (HashedFeatures(), SamplingConfig(100), 0),
    ],
)
def test_sampling_matches_python_reference(
    spark, as_on_cluster, features, draw, n_target
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(rng, rng.randint(15, 60), 300)) for _ in range(90)],
    ]
    ids = [*range(-5, len(texts) - 5), 50, 50, None]
    texts += [texts[55], texts[55], texts[56]]
    weights_df = compute_importance_weights(
        documents(spark, texts, ids), documents(spark, texts[:n_target]), features
    )
    actual = Counter(map(tuple, with_sample_rank(weights_df, draw).collect()))
    assert actual == reference_sample(ids, texts, texts[:n_target], features, draw)


def test_score_ties_are_broken_by_smallest_id(spark):
    df = spark.range(20).selectExpr(
        "id AS doc_id", "30L AS n_words", "30L AS n_features"
    )
    tied_df = df.withColumn("weight", -SamplingConfig().noise(df.doc_id))
    assert dict(
        with_sample_rank(tied_df).dropna().select("doc_id", "rank").collect()
    ) == {0: 1, 1: 2}


def test_resample_selects_in_domain_documents_and_preserves_columns(spark):
    rng = Random(4)
    in_domain, out_of_domain = (
        [" ".join(generate_words(rng, 40, vocab_size)) for _ in range(n_docs)]
        for vocab_size, n_docs in ((20, 30), (10**5, 90))
    )
    docs_df = with_conflicting_columns(
        documents(spark, in_domain[:10] + out_of_domain), "rank", "weight", "buckets"
    )
    sampled_rows = (
        resample(docs_df, documents(spark, in_domain[10:])).orderBy("rank").collect()
    )
    assert [row.rank for row in sampled_rows] == list(range(1, 11))
    assert {(row.text, row.weight, row["a.b c"]) for row in sampled_rows} == {
        (text, "mine", "mine") for text in in_domain[:10]
    }
