"""MinHash band hashes of texts, and exact Jaccard similarity between texts within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lastro.llm.batches import (
    counts_to_offsets,
    build_hash_list_array,
    concat_ranges,
    find_run_starts,
)
from lastro.llm.words import RollingHash, TokenizedTexts, generate_odd_constants, mix64

# Maximum number of cells of the text-by-n-gram matrix held in memory at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH banding: texts are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves `recall` for a pair at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and the n-gram count per text.

    A text with fewer than n words yields one n-gram, and a text without words yields none.
    """
    words = TokenizedTexts(texts)
    widths = np.minimum(words.counts, n)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return RollingHash(words.hashes())(starts, np.repeat(widths, counts)), counts


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, pa.ListArray]:
    """Return the number of distinct word n-grams in each text, and their hashes."""
    hashes, counts = ngram_hashes(texts, n)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    hashes = hashes[np.lexsort([hashes, text_ids])]
    distinct = find_run_starts(hashes, text_ids)
    sizes = np.bincount(text_ids[distinct], minlength=len(counts))
    return sizes, build_hash_list_array(counts_to_offsets(sizes), hashes[distinct])


def band_hashes(texts: pa.Array, n: int, banding: Banding) -> pa.ListArray:
    """Return one hash per band for each text, or an empty list for a text without words."""
    hashes, counts = ngram_hashes(texts, n)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    bands = np.repeat(
        generate_odd_constants(banding.bands, seed=2)[:, None], len(starts), axis=1
    )
    if len(starts):
        multipliers = generate_odd_constants(
            banding.bands * banding.rows, seed=3
        ).astype(np.uint32)
        for row in multipliers.reshape(banding.rows, banding.bands):
            min_hashes = [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in row
            ]
            bands = mix64(bands + np.array(min_hashes, np.uint64))
    return build_hash_list_array(
        counts_to_offsets((counts > 0) * banding.bands), bands.T.ravel()
    )


def jaccard_matrix(
    hashes: np.ndarray, counts: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the `left` and `right` texts' n-gram sets."""
    text_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    order = np.argsort(hashes, kind="stable")
    hashes, text_ids = hashes[order], text_ids[order]
    distinct = find_run_starts(hashes, text_ids)
    hashes = hashes[distinct]
    text_ids = text_ids[distinct]
    sizes = np.bincount(text_ids, minlength=len(counts))

    # Only n-grams that occur in at least two texts can contribute to an intersection.
    doc_freqs = np.diff(find_run_starts(hashes), append=len(hashes))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    chunk_size = math.ceil(_MATRIX_CELLS / len(counts))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk_freqs = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(counts), len(chunk_freqs)), np.float32)
        columns = np.repeat(np.arange(len(chunk_freqs)), chunk_freqs)
        incidence[
            text_ids[offsets[start] : offsets[start + len(chunk_freqs)]], columns
        ] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[None, right] - intersection)
