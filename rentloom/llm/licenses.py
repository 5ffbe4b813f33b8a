"""Licence notice detection using an exact set-similarity join between text blocks and templates, in pure Spark SQL.

A block contains a template if it includes a given fraction of the template's distinct words. For a template of up
to w words, where w is a power of two, blocks are sliding windows of 2w words with a stride of w. At least one block
therefore covers the whole notice, regardless of its position or line breaks.

The join uses prefix filtering, with words ranked by ascending corpus frequency. A block missing at most m of a
template's words must include one of its m + 1 rarest, so only those words are used as join keys, and blocks are
only built around them.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import column, text_literal
from rentloom.llm.frames import with_columns_evaluated_once, sanitize_text
from rentloom.llm.license_templates import LICENSE_PHRASES, TEMPLATES, LicenseTemplate
from rentloom.llm.separators import WHITESPACE_AND_PUNCTUATION, lower_ascii, split_words
from rentloom.operators.joins import join_null_safe
from rentloom.storage.scratch import materialize

# Limit template size because templates are broadcast and their words are embedded in the query plan.
MAX_TEMPLATE_WORDS = 50_000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_PREFIX_SCHEMA = (
    "family string, label string, names array<string>, stride int, template array<int>, required int, token int, "
    "template_place int"
)


class _PrefixToken(NamedTuple):
    """One of a template's rarest words. Tokens are 1-based frequency ranks; ``required`` is the minimum overlap."""

    family: str
    label: str
    names: list[str]
    stride: int
    template: list[int]
    required: int
    token: int
    template_place: int


def _words(text: str) -> list[str]:
    return [
        word
        for word in re.split(WHITESPACE_AND_PUNCTUATION, text.encode().lower().decode())
        if word
    ]


def _to_sql_list(words: Sequence[str]) -> str:
    return ", ".join(map(text_literal, words))


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return an array of (place, label) structs, one per occurrence of the phrase in the ``words`` column."""
    phrase_words = _words(phrase)

    def matches_at(pos: Column) -> Column:
        return reduce(
            and_,
            [
                F.get("words", pos + offset) == word
                for offset, word in enumerate(phrase_words)
            ],
        )

    has_all_words = reduce(
        and_, [F.array_contains("words", word) for word in phrase_words]
    )
    positions = F.when(
        has_all_words, F.sequence(F.lit(0), F.size("words") - 1)
    ).otherwise(F.array().cast("array<int>"))
    return F.transform(
        F.filter(positions, matches_at),
        lambda pos: F.struct(
            pos.cast("long").alias("place"), F.lit(label).alias("label")
        ),
    )


def _materialize_tokenized_texts(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Tokenize the texts and materialize the columns used downstream. In ``known``, non-template words are null."""
    template_words = [_words(template.text) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates must each have words, and at most {MAX_TEMPLATE_WORDS} together"
        )
    vocabulary_sql = _to_sql_list(
        sorted({word for words in template_words for word in words})
    )
    df = docs.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    df = with_columns_evaluated_once(
        df, words=split_words(lower_ascii(F.col("text")), WHITESPACE_AND_PUNCTUATION)
    )
    empty_matches = F.array().cast("array<struct<place: long, label: string>>")
    return materialize(
        df.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            F.concat(
                empty_matches,
                *[_find_phrase_positions(*entry) for entry in phrases.items()],
            ).alias("phrases"),
            F.expr(
                f"transform(words, word -> if(word IN ({vocabulary_sql}), word, NULL))"
            ).alias("known"),
        )
    )


def _rank_vocabulary_by_frequency(
    texts: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Return the template vocabulary sorted by ascending corpus frequency."""
    occurrences = texts.select(F.explode("known").alias("word")).dropna()
    counts = dict(occurrences.groupBy("word").count().collect())
    vocabulary = {word for template in templates for word in _words(template.text)}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_template_prefixes(
    templates: Sequence[LicenseTemplate], ranked_words: list[str], percent: int
) -> list[_PrefixToken]:
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words, 1)}
    rows = []
    for family, label, text, names in templates:
        words, padded_names = _words(text), [
            f" {' '.join(_words(name))} " for name in names
        ]
        tokens = sorted({rank_by_word[word] for word in words})
        stride = 1 << (len(words) - 1).bit_length()
        required_overlap = -(-len(tokens) * percent // 100)
        prefix = tokens[: len(tokens) - required_overlap + 1]
        rows += [
            _PrefixToken(
                family,
                label,
                padded_names,
                stride,
                tokens,
                required_overlap,
                token,
                pos,
            )
            for pos, token in enumerate(prefix)
        ]
    return rows


def _build_candidate_blocks(
    texts: DataFrame, ranked_words: list[str], strides_by_word: Mapping[str, set[int]]
) -> DataFrame:
    """Return blocks containing a prefix word of a template with the same stride, as sorted distinct tokens and text."""

    def build_extents_sql(stride: int) -> str:
        words_sql = _to_sql_list(
            [word for word, strides in strides_by_word.items() if stride in strides]
        )
        block_indices = f"transform(filter(places, at -> known[at] IN ({words_sql})), at -> int(at div {stride}))"
        with_previous = f"array_distinct(flatten(transform({block_indices}, n -> array(greatest(n - 1, 0), n))))"
        return f"transform({with_previous}, n -> named_struct('stride', {stride}, 'start', n * {stride}))"

    prefix_words = _to_sql_list(list(strides_by_word))
    positions = f"array_compact(transform(known, (word, at) -> if(word IN ({prefix_words}), at, NULL)))"
    extents = ", ".join(
        map(build_extents_sql, sorted(set().union(*strides_by_word.values())))
    )
    block_words = "slice(known, extent.start + 1, 2 * extent.stride)"
    distinct_words = f"array_distinct(array_compact({block_words}))"
    block_text = f"concat(' ', array_join({block_words}, ' ', '-'), ' ')"
    tokens = f"sort_array(transform({distinct_words}, word -> int(array_position(array({_to_sql_list(ranked_words)}), word))))"
    blocks = f"transform(concat({extents}), extent -> struct(extent.stride, extent.start, {tokens}, {block_text}))"
    candidate_texts = texts.filter(f"exists(known, word -> word IN ({prefix_words}))")
    return with_columns_evaluated_once(
        candidate_texts, places=F.expr(positions)
    ).select(
        *_DOCUMENT_KEYS,
        "n_words",
        F.inline(F.expr(blocks)).alias("stride", "start", "block", "wording"),
    )


def _match_templates(
    texts: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError(
            "the containment threshold must be above 0 and at most 100 percent"
        )
    ranked_words = _rank_vocabulary_by_frequency(texts, templates)
    prefixes = _build_template_prefixes(templates, ranked_words, percent)
    strides_by_word: dict[str, set[int]] = {}
    for prefix in prefixes:
        strides_by_word.setdefault(ranked_words[prefix.token - 1], set()).add(
            prefix.stride
        )
    prefixes_literal = F.from_json(
        F.lit(json.dumps([prefix._asdict() for prefix in prefixes])),
        f"array<struct<{_PREFIX_SCHEMA}>>",
    )
    prefix_table = texts.sparkSession.range(1, numPartitions=1).select(
        F.inline(prefixes_literal)
    )

    min_overlap = min(prefix.required for prefix in prefixes)
    blocks = _build_candidate_blocks(texts, ranked_words, strides_by_word).filter(
        F.size("block") >= min_overlap
    )
    block_prefix = F.slice("block", 1, F.size("block") - min_overlap + 1)
    return (
        blocks.select("*", F.posexplode(block_prefix).alias("block_place", "token"))
        .join(F.broadcast(prefix_table), ["stride", "token"])
        .filter("size(block) >= required")
        .filter(
            "least(size(block) - block_place, size(template) - template_place) >= required"
        )
        # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first.
        .filter(
            "NOT arrays_overlap(slice(block, 1, block_place), slice(template, 1, template_place))"
        )
        .withColumn("n_shared", F.size(F.array_intersect("block", "template")))
        .filter("n_shared >= required")
        .select(
            *_DOCUMENT_KEYS,
            F.col("start").cast("long"),
            F.least(F.col("start") + 2 * F.col("stride"), "n_words").alias("end"),
            "family",
            "label",
            "n_shared",
            (F.col("n_shared") / F.size("template")).alias("containment"),
            F.expr("forall(names, name -> contains(wording, name)) AS is_named"),
        )
    )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every (block, template) pair with a containment of at least ``percent``.

    The output has ``doc_id``, the block's ``start`` and ``end`` word offsets, ``family``, ``label``, ``n_shared``,
    ``containment`` and ``is_named`` (whether the block contains the template's names word for word). Null or empty
    texts produce no blocks, and duplicate input rows produce duplicate matches.
    """
    return _match_templates(
        _materialize_tokenized_texts(docs, templates, {}, id_col, text_col),
        templates,
        percent,
    ).drop("text_hash")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan documents for licences, returning ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each input row.

    ASCII letters are lowercased, and text is split on whitespace and ASCII punctuation. ``phrases`` lists (place,
    label) for each exact phrase match. ``notices`` lists (label, containment, start, end) for the best ``is_named``
    match in each template family, ranked by highest containment, then most shared words, then position and label.

    Null texts have no words, long texts are not truncated, and both arrays are empty if nothing matches. Rows with
    a null or duplicate id are each matched on their own text. Other columns are ignored, and empty input produces
    an empty result.
    """
    texts = _materialize_tokenized_texts(docs, templates, phrases, id_col, text_col)
    sort_key = F.struct(
        -F.col("containment"), -F.col("n_shared"), "start", "label", "end"
    )
    notices = (
        _match_templates(texts, templates, percent)
        .filter("is_named")
        .groupBy(*_DOCUMENT_KEYS, "family")
        .agg(
            F.min_by(F.struct("label", "containment", "start", "end"), sort_key).alias(
                "notice"
            )
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("notice")).alias("notices"))
    )
    joined = join_null_safe(texts.drop("known"), notices, _DOCUMENT_KEYS, "left")
    return joined.select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )
