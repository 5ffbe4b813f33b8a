"""Extract the main text of web pages by labelling blocks as content or boilerplate with a minimum cut.

A logistic classifier predicts each block's log odds of being content. This is the cost difference between its
two labels and is used as its terminal capacity. Consecutive blocks and DOM siblings incur a smoothness penalty
when their labels differ. A max-flow computation finds the labelling with the lowest total cost.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.causal.newton import minimize_log_loss
from rentloom.llm.batches import Columns, make_chunked_udf, iter_chunks, map_batches
from rentloom.llm.frames import sanitize_text, with_struct_fields
from rentloom.llm.html_blocks import Element, ParsedPage
from rentloom.llm.html_examples import generate_synthetic_pages
from rentloom.llm.html_features import FEATURES, extract_block_features
from rentloom.llm.min_cut import find_min_cut_source_side

# Penalties for differing labels, in log odds: one for consecutive blocks, plus one for blocks close in the DOM tree.
ADJACENCY_COST = 0.25
PROXIMITY_COST = 1.5
_FARTHEST = 6
# Capacities must be integers, so log odds are scaled by this factor and rounded.
_STEPS = 1000


def _tree_distance(first: Element, second: Element) -> int:
    for distance in range(_FARTHEST):
        if first is second:
            return distance
        first, second = (
            (first.parent, second)
            if first.depth >= second.depth
            else (first, second.parent)
        )
    return _FARTHEST


def _smoothness_edges(page: ParsedPage) -> Iterator[tuple[int, int, int]]:
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(page.blocks):
        for prev_index in {
            index - 1,
            last_child_index.get(block.element.parent, -1),
        } - {-1}:
            proximity = (
                1
                - _tree_distance(page.blocks[prev_index].element, block.element)
                / _FARTHEST
            )
            cost = (
                ADJACENCY_COST * (prev_index == index - 1)
                + PROXIMITY_COST * proximity**2
            )
            yield prev_index, index, round(_STEPS * cost)
        last_child_index[block.element.parent] = index


def main_text(html: str, weights: Mapping[str, float] | None = None) -> str:
    """Return a page's content blocks joined by blank lines. ``weights`` defaults to ``starter_weights``."""
    page, weights = ParsedPage(html), weights or starter_weights()
    logits = [
        sum(weights[name] * value for name, value in features.items())
        for features in extract_block_features(page)
    ]
    content_mask = find_min_cut_source_side(
        [round(_STEPS * logit) for logit in logits], _smoothness_edges(page)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _extract_main_texts(pages: pa.Array, weights: Mapping[str, float]) -> Columns:
    return {"text": [main_text(html, weights) for html in pages.to_pylist()]}


def with_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    html_col: str = "html",
) -> DataFrame:
    """Add or replace ``text``: the article without menus, headers, footers, sidebars, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order by two newlines. Null pages and pages without content produce an empty string. Malformed or truncated
    markup is parsed on a best-effort basis, and long pages are not truncated. Ties between labellings are broken
    in favour of the fewest content blocks. Duplicate rows are preserved, and empty input returns an empty result.
    """
    resolved_weights = dict(weights or starter_weights())
    extract_udf = make_chunked_udf(
        lambda: partial(_extract_main_texts, weights=resolved_weights), "text string"
    )
    return with_struct_fields(pages, extract_udf(sanitize_text(html_col)))


def _build_training_examples(labelled_pages: Iterable[tuple[str, str]]) -> Columns:
    """Build each block's ``features`` and ``is_content`` label from (HTML, main text) pairs."""
    features, labels = [], []
    for html, text in labelled_pages:
        page, content_texts = ParsedPage(html), set(text.split("\n\n"))
        features += [
            [float(values[name]) for name in FEATURES]
            for values in extract_block_features(page)
        ]
        labels += [block.text in content_texts for block in page.blocks]
    return {"features": features, "is_content": labels}


def _fit_logistic_regression(examples: Columns, penalty: float) -> dict[str, float]:
    features = np.reshape(examples["features"], (-1, len(FEATURES)))
    labels = np.array(examples["is_content"])
    solver = minimize_log_loss(np.full(len(FEATURES), penalty), len(labels) + 1)
    sums = None
    try:
        while True:
            sums = solver.send(sums).sums(features, labels, np.ones(len(labels)))
    except StopIteration as stop:
        return dict(zip(FEATURES, stop.value.tolist()))


@cache
def starter_weights() -> Mapping[str, float]:
    """Return the default classifier weights, trained on ``generate_synthetic_pages``."""
    return _fit_logistic_regression(
        _build_training_examples(generate_synthetic_pages()), penalty=1.0
    )


def fit_weights(
    labelled_df: DataFrame, penalty: float = 1.0, max_blocks: int = 200_000
) -> dict[str, float]:
    """Fit an L2-regularised logistic regression on pages with ``html`` and ground-truth main ``text``.

    Features are extracted from all pages in Spark. The model is fitted on the driver, using a hash-based sample of
    at most ``max_blocks`` blocks.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _build_training_examples(
                zip(chunk["html"].to_pylist(), chunk["text"].to_pylist())
            )
            for chunk in iter_chunks(batches)
        )

    pages = labelled_df.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    blocks = map_batches(pages, featurize, "features array<double>, is_content boolean")
    return _fit_logistic_regression(
        blocks.orderBy(F.xxhash64("features")).limit(max_blocks).toArrow().to_pydict(),
        penalty,
    )
