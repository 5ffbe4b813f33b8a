import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from rentloom.llm import excerpts, hash_arrays, kneser_ney, ngram_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    split,
    with_conflicting_columns,
)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *kneser_ney.estimate_discounts(
                    [count_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [" start"] * (self.order - 1) + split(text, lower=True) + [" end"]
        return [
            tuple(tokens[n : n + self.order])
            for n in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.masses:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def corpus(seed, n_texts):
    rng = Random(seed)
    return [
        " ".join(generate_words(rng, rng.randint(0, 80), 400)) for _ in range(n_texts)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_across_many_shards(spark, order, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_TEXT_BYTES", 12_000)
    train_texts = [*corpus(6, 200), *EDGE_CASE_TEXTS]
    texts = [*train_texts[150:], *corpus(7, 30), "never seen words the of"]
    model = kneser_ney.train(documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert (
        model.layout.n_shards > 8
        and model.layout.word_shards > 1
        and model.layout.frequent_ids > 5
    )
    rows = sorted(kneser_ney.with_perplexity(documents(spark, texts), model).collect())
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize(("fan_out", "n_shuffles"), [(6, 1), (3, 2)])
def test_scores_match_reference_when_shards_share_blocks_and_files(
    spark, fan_out, n_shuffles, monkeypatch, tmp_path
):
    monkeypatch.setattr(kneser_ney, "SHARD_TEXT_BYTES", 12_000)
    monkeypatch.setattr(kneser_ney, "FAN_OUT", fan_out)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    train_texts = [*corpus(6, 200), *EDGE_CASE_TEXTS]
    texts = [*train_texts[150:], *corpus(7, 30), "never seen words the of"]
    kneser_ney.train(documents(session, train_texts), model_dir=str(tmp_path))
    model = kneser_ney.load(spark, str(tmp_path))
    expected = list(map(ReferenceKneserNeyModel(train_texts, 3).score, texts))
    assert len(model.layout.widths) == n_shuffles and model.layout.widths[-1] > 1
    assert len(list(tmp_path.glob("*/grams3-*"))) == math.ceil(
        model.layout.n_shards / model.layout.widths[-1]
    )
    for limit in (kneser_ney.MAX_MAPPED_BYTES, 100):
        rows = sorted(
            kneser_ney.with_perplexity(
                documents(spark, texts), model, max_mapped_bytes=limit
            ).collect()
        )
        assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("n_shards", [1, 256, 257, 7_000, 65_536, 65_537, 15_000_000])
def test_shuffle_plan_respects_fan_out_limit(n_shards):
    widths = kneser_ney.plan_shuffle_range_widths(n_shards)
    assert len(widths) == (1 if n_shards <= kneser_ney.FAN_OUT**2 else 2)
    assert all(
        wider / narrower <= kneser_ney.FAN_OUT
        for wider, narrower in pairwise([n_shards, *widths, 1])
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(corpus(6, 200), 3)
    for context in (("the", "of"), (" start", " start"), ("bo", "the"), ("new", "new")):
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], "new"]
        ) == pytest.approx(1)


def test_estimate_discounts_known_values_and_fallback(caplog):
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([5, 0, 1, 1])
        == kneser_ney.estimate_discounts([9, 1, 50, 1])
        == (0.5, 1.0, 1.5)
    )
    assert caplog.text.count("no usable discounts") == 2


def test_saved_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    rng = Random(8)
    phrases = [" ".join(generate_words(rng, 4)) for _ in range(50)]
    *train_texts, held_out = [" ".join(rng.choices(phrases, k=20)) for _ in range(60)]
    kneser_ney.train(documents(spark, train_texts), model_dir=str(tmp_path / "a model"))
    with pytest.raises(FileExistsError):
        kneser_ney.train(
            documents(spark, train_texts), model_dir=str(tmp_path / "a model")
        )
    docs = with_conflicting_columns(
        documents(spark, [held_out, " ".join(rng.sample(split(held_out), 80))]), "score"
    )
    original, shuffled = sorted(
        kneser_ney.with_perplexity(
            docs, kneser_ney.load(spark, str(tmp_path / "a model"))
        ).collect()
    )
    assert original.score > original.base_score == pytest.approx(shuffled.base_score)
    assert 5 * original.perplexity < shuffled.perplexity


def test_empty_model_assigns_probability_one(spark):
    row = kneser_ney.with_perplexity(
        documents(spark, ["a b"]), kneser_ney.train(documents(spark, []))
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_unmounted_model_is_copied_to_executors(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    texts = corpus(6, 20)
    rows = sorted(
        kneser_ney.with_perplexity(
            documents(spark, texts), kneser_ney.train(documents(spark, texts), 2)
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(ReferenceKneserNeyModel(texts, 2).score, texts))
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_scores_match_reference_when_model_exceeds_mmap_limit(
    spark, is_mounted, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "SHARD_TEXT_BYTES", 12_000)
    monkeypatch.setattr(excerpts, "BATCH_BYTES", 3_000)
    monkeypatch.setattr(
        spark.sparkContext,
        "addFile",
        lambda *_, **__: pytest.fail("the model was copied"),
    )
    if not is_mounted:
        monkeypatch.setattr(hash_arrays, "_mounted_path", lambda folder: None)
    train_texts = [*corpus(6, 200), *EDGE_CASE_TEXTS]
    texts = [
        *train_texts[150:],
        *corpus(7, 30),
        "never seen words the of",
        train_texts[150],
    ]
    model = kneser_ney.train(documents(spark, train_texts), max_mapped_bytes=100)
    reference = ReferenceKneserNeyModel(train_texts, 3)
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "batch", "row_no"
    )
    rows = kneser_ney.with_perplexity(docs, model, max_mapped_bytes=100).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(row.text) for row in rows], rel=1e-9
    )
    assert {(row.batch, row.row_no) for row in rows} == {("mine", "mine")}


def test_batched_scoring_matches_full_model_when_all_lookups_miss(spark):
    model = kneser_ney.train(documents(spark, []), 2)
    for docs in (documents(spark, [None, "", "a b"]), documents(spark, [])):
        batched_df, full_model_df = (
            kneser_ney.with_perplexity(docs, model, max_mapped_bytes=limit)
            for limit in (-1, 100)
        )
        assert batched_df.columns == full_model_df.columns and sorted(
            batched_df.collect()
        ) == sorted(full_model_df.collect())


def test_large_values_and_colliding_keys_round_trip(tmp_path):
    table_dir = f"file:{tmp_path}"
    values_by_hash = {
        1 << 32: 62,
        2 << 32: 63,
        3 << 32: 2**40,
        4 << 32: 1,
        4 << 32 | 1: 2,
    }
    missing_hashes = [1 << 32 | 64, 2 << 32 | 1, 4 << 32 | 2, 5 << 32]
    table_specs = hash_arrays.TableSpec(
        table_dir, "narrow", ("<u4", "<u2")
    ), hash_arrays.TableSpec(table_dir, "wide", ("<u8", "<u8"))
    with hash_arrays.shard_writer() as write_shard:
        ngram_tables._write_shard_values(
            write_shard,
            table_specs,
            0,
            *np.array(list(values_by_hash.items()), np.uint64).T,
        )
    hashes = np.array([*values_by_hash, *missing_hashes], np.uint64)
    actual = ngram_tables._lookup_values(
        hash_arrays.MmapTableReader(), table_specs, np.zeros_like(hashes), hashes
    )
    assert actual.tolist() == [*values_by_hash.values(), 0, 0, 0, 0]
