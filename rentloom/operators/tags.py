"""Amenity tag features, decoded from three packed string columns per listing using the tag master table.

A listing has a tag if the tag's id is a substring of the column for its scope. The delimiters in the
source feed are too unreliable to split on.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.sql import quoted
from rentloom.functions.substrings import make_substring_matcher

# Maps the tag master's scope notes for "belongs to the building" and "belongs to the unit" to the listing
# column that holds those tags. All other tags are statuses.
SCOPE_COLUMNS = {"棟に紐づくもの": "building_tag_id", "戸に紐づくもの": "unit_tag_id"}
STATUS_COLUMN = "statuses"
PACKED_COLUMNS = (*SCOPE_COLUMNS.values(), STATUS_COLUMN)

# Every tag becomes a column, so a tag master above this size is rejected.
MAX_TAGS = 10_000


class Tag(NamedTuple):
    """A tag id, its feature name and the listing column to search for it."""

    tag_id: str
    tag_name_id: str
    source_column: str


def build_tag_dictionary(tag_master: DataFrame) -> DataFrame:
    """Derive each tag's source column and feature name, suffixed with the id because names are not unique."""
    source_column = F.lit(STATUS_COLUMN)
    for scope_note, name in SCOPE_COLUMNS.items():
        source_column = F.when(F.col("scope_note") == scope_note, name).otherwise(
            source_column
        )
    feature_name = F.concat("tag_name", "tag_id")
    return tag_master.select(
        "tag_id",
        feature_name.alias("tag_name_id"),
        "scope_note",
        source_column.alias("source_column"),
    )


def collect_tags(tag_dictionary: DataFrame) -> list[Tag]:
    """Collect the tag dictionary to the driver, sorted by id, for building feature columns."""
    rows = tag_dictionary.select(*Tag._fields).take(MAX_TAGS + 1)
    if len(rows) > MAX_TAGS:
        raise ValueError(
            f"the tag master has more than {MAX_TAGS} tags, too many for one column each"
        )
    return sorted(Tag(*row) for row in rows)


def expand_tags(
    listings: DataFrame, tags: Sequence[Tag], count: bool = False
) -> DataFrame:
    """Replace the three packed columns with one 0/1 column per tag, plus their sum ``n_tags`` if ``count`` is set."""
    flag_columns = {
        tag.tag_name_id: F.expr(
            f"int(bit_get(_words[{index // 64}], {63 - index % 64}))"
        )
        for index, tag in enumerate(tags)
    }
    expanded_df = (
        _with_tag_bitmask(listings, tags).withColumns(flag_columns).drop("_words")
    )
    return expanded_df if count else expanded_df.drop("n_tags")


def summarize_tags(expanded_df: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    """Collapse the ``expand_tags`` columns into ``tag_flags``, a string with one 0/1 digit per tag, and ``n_tags``."""
    flag_names = [tag.tag_name_id for tag in tags]
    bit_string = F.expr(
        f"array_join(CAST(array({', '.join(map(quoted, flag_names))}) AS ARRAY<STRING>), '')"
    )
    summary_df = expanded_df.withColumn("tag_flags", bit_string).drop(*flag_names)
    return summary_df.withColumn("n_tags", F.expr("length(replace(tag_flags, '0'))"))


def count_listings_per_tag(
    listings: DataFrame, tags: Sequence[Tag], name: str = "n_listings"
) -> DataFrame:
    """Return the number of listings per ``tag_id``, omitting tags that never occur."""
    match_tags = _build_tag_matcher(tags)
    tag_ids = pa.array([tag.tag_id for tag in tags], pa.string())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (match_tags(*batch.columns).sum(axis=0) for batch in batches),
            np.zeros(len(tag_ids), np.int64),
        )
        yield pa.record_batch({"tag_id": tag_ids, "n": totals})

    partial_counts = listings.select(*PACKED_COLUMNS).mapInArrow(
        count_partition, "tag_id string, n bigint"
    )
    return partial_counts.filter("n > 0").groupBy("tag_id").agg(F.sum("n").alias(name))


def filter_used_tags(listings: DataFrame, tags: Sequence[Tag]) -> list[Tag]:
    """Return the tags that occur in at least one listing. The rest would be all-zero features."""
    used_tag_ids = {
        row.tag_id for row in count_listings_per_tag(listings, tags).collect()
    }
    return [tag for tag in tags if tag.tag_id in used_tag_ids]


def _build_tag_matcher(tags: Sequence[Tag]) -> Callable[..., np.ndarray]:
    """Return a function that maps a batch of the packed columns to a boolean (listings x tags) matrix."""
    indices_by_column = [
        [i for i, tag in enumerate(tags) if tag.source_column == name]
        for name in PACKED_COLUMNS
    ]
    matchers = [
        make_substring_matcher([tags[i].tag_id for i in indices])
        for indices in indices_by_column
    ]
    tag_order = np.argsort([i for indices in indices_by_column for i in indices])
    return lambda *arrays: np.hstack(
        [matcher(texts) for matcher, texts in zip(matchers, arrays)]
    )[:, tag_order]


def _with_tag_bitmask(listings: DataFrame, tags: Sequence[Tag]) -> DataFrame:
    """Replace the packed columns with ``n_tags`` and ``_words``, a tag bitmask with the most significant bit first."""
    match_tags = _build_tag_matcher(tags)
    n_words = len(tags) // 64 + 1

    @F.arrow_udf("array<bigint>")
    def encode_bitmask(
        building: pa.Array, unit: pa.Array, status: pa.Array
    ) -> pa.Array:
        flags = match_tags(building, unit, status)
        bits = np.pad(flags, ((0, 0), (0, 64 * n_words - flags.shape[1])))
        words = np.packbits(bits).view(">i8").astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(flags) + 1, dtype=np.int32) * n_words, words
        )

    n_tags = F.expr(" + ".join(f"bit_count(_words[{i}])" for i in range(n_words)))
    return (
        listings.withColumn("_words", encode_bitmask(*PACKED_COLUMNS))
        .withColumn("n_tags", n_tags)
        .drop(*PACKED_COLUMNS)
    )
