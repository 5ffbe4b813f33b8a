"""Task-level logic for a Kneser-Ney model: building its n-gram count tables and scoring texts against them.

Four kinds of table are stored as sorted hash arrays.

- ``words``: each word's hash, id and count. Frequent words get small ids, which compress well.
- ``grams<n>``: six bytes per n-gram, made up of a 32-bit hash key, 10 more hash bits and a 6-bit value.
- ``wide<n>``: the full hash and value of the few n-grams whose value overflows or whose key collides.
- ``contexts<n>``: each context's total count, and how many words follow it once, twice and three or more times.

N-grams are not pruned. However, most contexts are singleton-only: each following word occurs once, so the backoff
weight equals the first discount. These contexts need no row, and their n-grams store the context total instead of
a count of 1.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentloom.llm.arrays import (
    mix64,
    coalesce_arrays,
    hash_rows,
    find_run_boundaries,
    stable_argsort,
)
from rentloom.llm.batches import Columns, iter_chunks
from rentloom.llm.hash_arrays import (
    Lookup,
    TableSpec,
    TableReader,
    ShardWriter,
    shard_writer,
)
from rentloom.llm.packed import unpack_blocks, pack_by_shard, sum_by_key
from rentloom.llm.words import Words

START, END, UNKNOWN, FIRST_WORD = range(4)
# Number of n-grams a task buffers and pre-aggregates before emitting them.
NGRAM_BUFFER_SIZE = 800_000
UNIGRAM_PRIOR = 0.1
# Row types of a shuffle block. N-gram rows start with their n word ids; all other rows start with a single key.
WORDS = "words"
GRAMS = "grams"
CONTEXTS = "contexts"
TALLY = "tally"

_CHECK_BITS, _NUMBER_BITS = 0xFFC0, 0x3F
_OVERFLOW_SENTINEL = _NUMBER_BITS


class _ShuffleBlock(NamedTuple):
    """Packed rows destined for the shard range starting at ``shard``."""

    kind: str
    n: int
    shard: int
    block: pa.Scalar


def _iter_shuffle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_ShuffleBlock]:
    for batch in batches:
        yield from map(
            _ShuffleBlock,
            *(batch[name].to_pylist() for name in ("kind", "n", "shard")),
            batch["block"],
        )


def _aggregate_counts(kind: str, n: int, rows: np.ndarray) -> np.ndarray:
    return sum_by_key(rows, n if kind == GRAMS else 1)


def _write_shard_values(
    write_shard: ShardWriter,
    table_specs: tuple[TableSpec, TableSpec],
    shard: int,
    hashes: np.ndarray,
    values: np.ndarray,
) -> None:
    order = stable_argsort(hashes)
    hashes, values = hashes[order], values[order]
    keys = (hashes >> 32).astype(np.uint32)
    key_counts = np.diff(find_run_boundaries(keys))
    is_wide = np.repeat(key_counts > 1, key_counts) | (values >= _OVERFLOW_SENTINEL)
    entries = np.where(is_wide, _OVERFLOW_SENTINEL, hashes & _CHECK_BITS | values)
    narrow_table, wide_table = table_specs
    write_shard(narrow_table, shard, [keys, entries])
    if is_wide.any():
        write_shard(wide_table, shard, [hashes[is_wide], values[is_wide]])


def _lookup_values(
    tables: TableReader,
    table_specs: tuple[TableSpec, TableSpec],
    shards: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    narrow_table, wide_table = table_specs
    (entries,) = tables.find(narrow_table, shards, hashes >> 32)
    values = np.where((entries ^ hashes) & _CHECK_BITS, 0, entries & _NUMBER_BITS)
    wide_indices = np.flatnonzero(entries == _OVERFLOW_SENTINEL)
    (values[wide_indices],) = tables.find(
        wide_table, shards[wide_indices], hashes[wide_indices]
    )
    return values


@dataclass(frozen=True)
class ShardLayout:
    """Storage paths and sharding of a model's tables. Ids below ``frequent_ids`` may form heavily skewed contexts.

    Counts are routed to their shards with one shuffle per entry in ``widths``, which gives the number of adjacent
    shards per block in that shuffle. Shards that share a block in the final shuffle are written to the same files.
    """

    stem: str
    order: int
    n_shards: int
    word_shards: int
    widths: Sequence[int]
    frequent_ids: int = FIRST_WORD

    @property
    def words_folder(self) -> str:
        """The directory of the vocabulary, which is fully written before n-grams are counted."""
        return f"{self.stem}-words"

    @property
    def grams_folder(self) -> str:
        """The directory of the n-gram and context tables."""
        return f"{self.stem}-grams"

    @property
    def words_table(self) -> TableSpec:
        """The vocabulary table spec."""
        return TableSpec(self.words_folder, "words", ("<u8",) * 3, self.widths[-1])

    def contexts_table(self, n: int) -> TableSpec:
        """Return the context table spec for order ``n``."""
        return TableSpec(
            self.grams_folder, f"contexts{n}", ("<u8",) * 5, self.widths[-1]
        )

    def number_tables(self, n: int) -> tuple[TableSpec, TableSpec]:
        """Return the narrow and wide (overflow) n-gram table specs for order ``n``."""
        narrow_table = TableSpec(
            self.grams_folder, f"grams{n}", ("<u4", "<u2"), self.widths[-1]
        )
        return narrow_table, narrow_table._replace(
            name=f"wide{n}", types=("<u8", "<u8")
        )

    @property
    def catalog(self) -> list[TableSpec]:
        """The specs of all the model's tables."""
        tables = [self.words_table]
        for n in range(1, self.order + 1):
            tables += [self.contexts_table(n), *self.number_tables(n)]
        return tables

    def shards_of(self, n: int) -> int:
        """Return the number of shards in the tables for order ``n``."""
        return self.n_shards if n > 1 else self.word_shards

    def locate(
        self, ngrams: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the context hash, n-gram hash, shard and skew flag for n-grams given as columns of word ids.

        N-grams are sharded by context. If all words in the context are frequent, they are sharded by n-gram hash
        instead, which spreads them across all shards.
        """
        context_hashes = hash_rows(ngrams[:-1], len(ngrams[0]))
        is_skewed = np.ones(len(ngrams[0]), bool)
        for ids in ngrams[:-1]:
            is_skewed &= ids < self.frequent_ids
        ngram_hashes = hash_rows([context_hashes + ngrams[-1]], len(context_hashes))
        shard_keys = np.where(is_skewed, mix64(ngram_hashes), context_hashes)
        return (
            context_hashes,
            ngram_hashes,
            shard_keys % self.shards_of(len(ngrams)),
            is_skewed,
        )

    def word_lookups(self, texts: pa.Array) -> Iterator[Lookup]:
        """Yield the vocabulary lookups that ``tokens`` performs for these texts."""
        hashes = Words.of(texts, lower=True).vocabulary_hashes()
        yield self.words_table, hashes % self.word_shards, hashes

    def gram_lookups(self, texts: pa.Array, tables: TableReader) -> Iterator[Lookup]:
        """Yield all context and n-gram lookups that may be needed to score these texts."""
        ngrams = self.tokens(texts, tables)[0]
        for n in range(1, self.order + 1):
            context_hashes, ngram_hashes, shards, _ = self.locate(ngrams[-n:])
            narrow_table, wide_table = self.number_tables(n)
            yield self.contexts_table(n), context_hashes % self.shards_of(
                n
            ), context_hashes
            yield narrow_table, shards, ngram_hashes >> 32
            yield wide_table, shards, ngram_hashes

    def tokens(
        self, texts: pa.Array, tables: TableReader
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word or END token, each word's count, and each text's start offset."""
        words = Words.of(texts, lower=True)
        hashes = words.vocabulary_hashes()
        ids, counts = tables.find(self.words_table, hashes % self.word_shards, hashes)
        ids[counts == 0] = UNKNOWN
        text_offsets = words.bounds[:-1] + np.arange(len(texts))
        ngrams = np.empty((self.order, len(words.codes) + len(texts)), np.uint64)
        ngrams[-1] = np.insert(ids[words.codes], words.bounds[1:], END)
        for pos in reversed(range(self.order - 1)):
            ngrams[pos, 1:] = ngrams[pos + 1, :-1]
            ngrams[pos, text_offsets] = START
        return ngrams, np.insert(counts[words.codes], words.bounds[1:], 0), text_offsets

    def _dealt(
        self, kind: str, n: int, rows: np.ndarray, width: int | None = None
    ) -> Columns:
        """Sum rows by key and partition them into one block per ``width`` shards (default: the first shuffle's)."""
        rows = _aggregate_counts(kind, n, rows)
        width = width or self.widths[0]
        shards = (
            self.locate(rows[:n])[2]
            if kind == GRAMS
            else rows[0] % (1 if kind == TALLY else self.shards_of(n))
        )
        packed = pack_by_shard(rows, shards // width * width)
        return {
            "kind": [kind] * len(packed["shard"]),
            "n": [n] * len(packed["shard"]),
            **packed,
        }

    def deal_on(
        self, batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[Columns]:
        """Merge the sorted blocks for each shard range and repartition their rows into narrower ranges."""
        for (kind, n, _), blocks in groupby(
            _iter_shuffle_blocks(batches), lambda block: block[:3]
        ):
            for rows in coalesce_arrays(
                (unpack_blocks([block.block]) for block in blocks), NGRAM_BUFFER_SIZE
            ):
                yield self._dealt(kind, n, rows, width)

    def count_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Count the words in the input texts, yielding blocks of (hash, count) rows."""

        def count_chunk(chunk: pa.RecordBatch) -> np.ndarray:
            words = Words.of(chunk["text"], lower=True)
            return np.array(
                [words.vocabulary_hashes(), np.bincount(words.codes).astype(np.uint64)]
            )

        for word_counts in coalesce_arrays(
            map(count_chunk, iter_chunks(batches)), 2 * NGRAM_BUFFER_SIZE
        ):
            yield self._dealt(WORDS, 1, word_counts)

    def _store_words(
        self,
        write_shard: ShardWriter,
        shard: int,
        hashes: np.ndarray,
        counts: np.ndarray,
    ) -> Columns:
        """Write one vocabulary shard and return a histogram of its word counts."""
        ids = np.empty(len(hashes), np.uint64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            FIRST_WORD + shard + self.word_shards * np.arange(len(ids))
        )
        write_shard(self.words_table, shard, [hashes, ids, counts])
        distinct_counts, n_words = np.unique(
            counts.astype(np.int64), return_counts=True
        )
        return {
            "shard": np.full(len(distinct_counts), shard, np.int32),
            "count": distinct_counts,
            "n_words": n_words,
        }

    def count_grams(
        self, batches: Iterable[pa.RecordBatch], tables: TableReader
    ) -> Iterator[Columns]:
        """Count the highest-order n-grams in the input texts, yielding blocks of (ids, count) rows."""
        for ngrams in coalesce_arrays(
            (self.tokens(chunk["text"], tables)[0] for chunk in iter_chunks(batches)),
            NGRAM_BUFFER_SIZE,
        ):
            yield self._dealt(
                GRAMS, self.order, np.vstack([ngrams, np.ones_like(ngrams[0])])
            )

    def _store_grams(
        self, write_shard: ShardWriter, n: int, shard: int, rows: np.ndarray
    ) -> Iterator[Columns]:
        """Write one n-gram shard and yield its counts of counts, context stats and lower-order continuation counts."""
        rows = rows.take(
            stable_argsort(hash_rows(rows[: n - 1], rows.shape[1])), axis=1
        )
        counts, (context_hashes, ngram_hashes, _, is_skewed) = rows[-1], self.locate(
            rows[:-1]
        )
        bounds = find_run_boundaries(context_hashes)
        totals = np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
        needs_context_row = is_skewed | (
            totals != np.repeat(np.diff(bounds), np.diff(bounds))
        )
        _write_shard_values(
            write_shard,
            self.number_tables(n),
            shard,
            ngram_hashes,
            np.where(needs_context_row, counts, totals),
        )

        counts_of_counts = np.bincount(
            np.minimum(counts, 5).astype(np.int64), minlength=5
        )[1:5]
        yield self._dealt(
            TALLY, 0, np.array([n, *counts_of_counts], np.uint64)[:, None]
        )
        counts = counts[needs_context_row]
        context_stats = np.array(
            [
                context_hashes[needs_context_row],
                counts,
                counts == 1,
                counts == 2,
                counts > 2,
            ],
            np.uint64,
        )
        yield self._dealt(CONTEXTS, n, context_stats)
        if n > 1:
            rows[-1] = 1
            yield self._dealt(GRAMS, n - 1, rows[1:])

    def store(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Aggregate sorted blocks shard by shard, append each shard to its files and yield the next stage's input."""
        blocks_by_file = groupby(
            _iter_shuffle_blocks(batches),
            lambda block: (block.kind, block.n, block.shard // self.widths[-1]),
        )
        for (kind, n, _), file_blocks in blocks_by_file:
            with shard_writer() as write_shard:
                for shard, blocks in groupby(file_blocks, lambda block: block.shard):
                    rows = _aggregate_counts(
                        kind, n, unpack_blocks(block.block for block in blocks)
                    )
                    if kind == WORDS:
                        yield self._store_words(write_shard, shard, *rows)
                    elif kind == GRAMS:
                        yield from self._store_grams(write_shard, n, shard, rows)
                    elif kind == CONTEXTS:
                        write_shard(self.contexts_table(n), shard, rows)
                    else:
                        yield self._dealt(TALLY, 0, rows)


@dataclass(frozen=True)
class LanguageModel:
    """A trained Kneser-Ney model. ``discounts[n - 1]`` holds the discounts for n-grams with counts of 1, 2 and 3+."""

    layout: ShardLayout
    n_texts: int
    n_tokens: int
    n_distinct: int
    discounts: Sequence[Sequence[float]]

    def probabilities(self, ngrams: np.ndarray, tables: TableReader) -> np.ndarray:
        """Return each token's probability given its context, interpolated over all orders. Expects text order."""
        probability = np.full(ngrams.shape[1], 1 / (self.n_distinct + 1))
        # A context is known if it is the start of a text or was matched as an n-gram at the previous token.
        positions = np.arange(ngrams.shape[1])
        for n, discounts in enumerate(self.discounts if self.n_tokens else (), 1):
            context_hashes, ngram_hashes, shards, _ = self.layout.locate(
                ngrams[-n:].take(positions, axis=1)
            )
            total, *successor_counts = tables.find(
                self.layout.contexts_table(n),
                context_hashes % self.layout.shards_of(n),
                context_hashes,
            )
            value = _lookup_values(
                tables, self.layout.number_tables(n), shards, ngram_hashes
            )
            is_singleton_only = total == 0
            count = np.where(is_singleton_only, value > 0, value)
            total = np.where(is_singleton_only, np.maximum(value, 1), total)
            discounted = (
                count - np.array([0, *discounts])[np.minimum(count, 3).astype(np.int64)]
            )
            backoff = np.where(
                is_singleton_only,
                discounts[0],
                sum(map(np.multiply, discounts, successor_counts)) / total,
            )
            probability[positions] = (
                discounted / total + backoff * probability[positions]
            )
            if n < self.layout.order:
                has_known_context = np.append(ngrams[-2] == START, False)
                has_known_context[positions[value > 0] + 1] = True
                positions = np.flatnonzero(has_known_context[:-1])
        return probability

    def score(self, texts: pa.Array, tables: TableReader) -> Columns:
        """Return the token counts, log10 probabilities and perplexity of each text."""
        ngrams, counts, text_offsets = self.layout.tokens(texts, tables)
        counts[ngrams[-1] == END] = self.n_texts
        unigram_probs = (counts + UNIGRAM_PRIOR) / (
            self.n_tokens + UNIGRAM_PRIOR * (self.n_distinct + 1)
        )
        score = np.add.reduceat(
            np.log10(self.probabilities(ngrams, tables)), text_offsets
        )
        n_tokens = np.diff(text_offsets, append=len(counts))
        return {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, text_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), text_offsets),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
