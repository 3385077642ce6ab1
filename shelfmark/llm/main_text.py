"""Extract the main text of web pages by labeling their blocks with a minimum cut.

A logistic classifier and markup hints give each block its log-odds of being content, which set the
capacity of its edge to the source or sink. Smoothness edges connect each block to the next, weighted
by DOM proximity, and to its previous sibling, skipping any blocks in between. As a result, the cut
keeps a short line inside an article but drops a long one inside a menu.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import to_python_strings
from shelfmark.llm.boosted_trees import logistic
from shelfmark.llm.frames import transform_columns
from shelfmark.llm.html_blocks import Block, parse_blocks, tree_distance
from shelfmark.llm.min_cut import label_nodes

# Classifier features and their initial weights.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "length": 1.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 1.0,
    "is_heading": 1.0,
    "is_central": 5.0,
    "is_notice": -7.0,
}
# A short block containing one of these phrases is treated as a legal or technical notice.
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "use cookies",
    "uses cookies",
    "enable javascript",
)
MAX_NOTICE_CHARS = 200
TRAINING_PAGES = 2000
TRAINING_BLOCKS = 50_000

# In log-odds: the classifier score cap, markup adjustments, and penalties for labeling nearby blocks differently.
MAX_LOG_ODDS = 4.0
IN_CONTENT = 8.0
OUTSIDE_CONTENT = -5.0
IN_BOILERPLATE = -20.0
ADJACENCY, KINSHIP = 1.5, 0.5
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100
_PRIOR_STRENGTH, _NEWTON_STEPS = 0.05, 12
_PARAGRAPH_TAGS = ("p", "pre", "blockquote")
_PRIOR = tuple(PRIOR_WEIGHTS.values())


def extract_main_text(pages: DataFrame, weights: Sequence[float] = _PRIOR) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Rows are processed independently, regardless of id, with no limit on page length or depth.
    Null pages and pages without content yield an empty string. Other columns pass through unless an
    output column has the same name. Empty input returns an empty result.
    """

    def extract_batch(column: pa.Array) -> list:
        texts = [main_text(html, weights) for html in to_python_strings(column)]
        return [texts, [len(text) for text in texts]]

    return transform_columns(
        pages, ["html"], "text string, n_chars long", extract_batch
    )


def train_block_classifier(
    pages: DataFrame,
    training_pages: int = TRAINING_PAGES,
    training_blocks: int = TRAINING_BLOCKS,
) -> tuple[float, ...]:
    """Fit weights for :func:`extract_main_text`, using content and boilerplate markup hints as weak labels.

    The hints are not used as features, so the model generalizes to pages without them. Training uses a
    hash-based sample of at most ``training_blocks`` blocks from about ``training_pages`` pages. The
    weights are regularized toward ``PRIOR_WEIGHTS`` and equal them if no block is labeled.
    """
    is_sampled = (
        F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < training_pages
    )
    page_examples = transform_columns(
        pages.select("html").filter(is_sampled).distinct(),
        ["html"],
        "examples array<array<double>>",
        lambda column: [
            [
                _build_training_examples(parse_blocks(html))
                for html in to_python_strings(column)
            ]
        ],
    )
    examples = page_examples.select(F.explode("examples").alias("example")).orderBy(
        F.xxhash64("example"), "example"
    )
    values = np.asarray(
        pc.list_flatten(examples.limit(training_blocks).toArrow()["example"])
    )
    training_data = values.reshape(-1, len(_PRIOR) + 1)
    return (
        _fit_logistic(training_data[:, :-1], training_data[:, -1])
        if len(training_data)
        else _PRIOR
    )


def main_text(html: str, weights: Sequence[float] = _PRIOR) -> str:
    if not (blocks := parse_blocks(html)):
        return ""
    scores = np.rint(_log_odds(blocks, weights) * _CAPACITY_SCALE).astype(int).tolist()
    edges = (
        (u, v, round(weight * _CAPACITY_SCALE))
        for u, v, weight in _smoothness_edges(blocks)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, label_nodes(scores, edges))
        if is_content
    )


def _extract_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    return [
        (
            1.0,
            math.tanh(len(block.text) / 150),
            block.link_chars / len(block.text),
            float(block.text[-1] in ".!?…。"),
            float(block.element.box.tag in _PARAGRAPH_TAGS),
            float(block.is_heading),
            float(block.element.central),
            float(
                len(block.text) <= MAX_NOTICE_CHARS
                and _has_notice_phrase(block.text.lower())
            ),
        )
        for block in blocks
    ]


def _has_notice_phrase(text: str) -> bool:
    return any(phrase in text for phrase in NOTICE_PHRASES)


def _log_odds(blocks: list[Block], weights: Sequence[float]) -> np.ndarray:
    non_boilerplate = [block for block in blocks if not block.element.boilerplate]
    content_chars = sum(
        block.prose for block in non_boilerplate if block.element.content
    )
    has_content_markup = 4 * content_chars > sum(
        block.prose for block in non_boilerplate
    )

    def score_markup(block: Block) -> float:
        if block.element.boilerplate:
            return IN_BOILERPLATE
        if block.element.content:
            return IN_CONTENT * max(0.0, 1 - 2 * block.link_chars / len(block.text))
        return OUTSIDE_CONTENT * has_content_markup

    classifier_scores = np.clip(
        np.array(_extract_features(blocks)) @ weights, -MAX_LOG_ODDS, MAX_LOG_ODDS
    )
    return classifier_scores + [score_markup(block) for block in blocks]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    for index, (first, second) in enumerate(pairwise(blocks)):
        yield index, index + 1, ADJACENCY / (
            1 + tree_distance(first.group, second.group, _MAX_TREE_DISTANCE)
        )
    last_index_by_group = {}
    for index, block in enumerate(blocks):
        if block.group in last_index_by_group:
            yield last_index_by_group[block.group], index, KINSHIP
        last_index_by_group[block.group] = index


def _build_training_examples(blocks: list[Block]) -> list[list[float]]:
    """Return ``[*features, label]`` for each block with a markup hint. Link-heavy content is skipped as ambiguous."""
    return [
        [*features, float(not block.element.boilerplate)]
        for block, features in zip(blocks, _extract_features(blocks))
        if block.element.boilerplate
        or block.element.content
        and 2 * block.link_chars < len(block.text)
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    weights = np.array(_PRIOR)
    # The second derivative of the logistic loss is at most 1/4, so Newton steps using this bound never overshoot.
    hessian_bound = features.T @ features / (
        4 * len(features)
    ) + _PRIOR_STRENGTH * np.eye(len(weights))
    for _ in range(_NEWTON_STEPS):
        gradient = features.T @ (logistic(features @ weights) - labels) / len(
            features
        ) + _PRIOR_STRENGTH * (weights - _PRIOR)
        weights -= np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())
