"""Logistic regression that classifies page blocks as article content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_NEWTON_STEPS = 25

# Log-odds weight of each `PageGraph` feature, fitted by `main_text.fit_weights` on the labelled
# test pages. The tests verify that these values match the fitted ones.
DEFAULT_WEIGHTS = {
    "after_main": -2.13,
    "article": 0.24,
    "before_main": 1.72,
    "before_opening": -2.17,
    "content": 1.39,
    "doubtful": -4.94,
    "doubtful_section": 0.42,
    "form": -7.69,
    "furniture": -9.81,
    "header": -3.23,
    "heading": 1.34,
    "in_main": 3.16,
    "length_0": -0.56,
    "length_1": 0.1,
    "length_2": -0.74,
    "length_3": -0.28,
    "length_4": 2.04,
    "links_1": 0.89,
    "links_2": -5.61,
    "opening": -0.29,
    "other_article": 0.78,
    "other_tag": -0.67,
    "paragraph": 0.39,
    "part_has_heading": 1.97,
    "part_has_label": -3.36,
    "part_has_links": -4.88,
    "part_is_bare": -0.28,
    "part_is_nested": -1.01,
    "part_is_sibling": 2.09,
    "part_is_twin": 3.62,
    "part_length_0": -3.65,
    "part_length_1": -1.86,
    "part_length_2": 0.34,
    "part_length_3": 3.06,
    "part_named_content": 0.46,
    "part_within_content": -0.34,
    "record": -6.9,
    "suspect": -7.01,
    "suspect_section": 0.03,
    "text_tag": -0.48,
    "titled_furniture": -10.09,
}


def label_blocks(texts: Iterable[str], article: str) -> Iterator[bool]:
    """Yield whether each block matches the article's next span. Long blocks may skip ahead."""
    normalized = f" {' '.join(article.split())} "
    offset = 0
    for text in texts:
        match_start = normalized.find(
            f" {text} ", offset, None if len(text) > 60 else offset + len(text) + 2
        )
        offset = offset if match_start < 0 else match_start + len(text) + 1
        yield match_start >= 0


def fit_logistic_regression(
    examples: Sequence[tuple[Sequence[str], int, int]], l2_penalty: float
) -> dict[str, float]:
    """Fit L2-regularized weights to (feature set, block count, content block count) examples."""
    names = sorted({name for features, _, _ in examples for name in features})
    if not names:
        return {}
    design = np.array(
        [[name in features for name in names] for features, _, _ in examples], float
    )
    n_blocks, n_content = np.array([counts for _, *counts in examples], float).T
    weights = np.zeros(len(names))
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (n_content - n_blocks * probs) - l2_penalty * weights
        hessian = (
            design.T * (n_blocks * probs * (1 - probs))
        ) @ design + l2_penalty * np.eye(len(names))
        weights += np.linalg.solve(hessian, gradient)
    return dict(zip(names, weights.tolist()))
