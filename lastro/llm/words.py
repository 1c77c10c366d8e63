"""Vectorized tokenization and hashing of words and word n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm.batches import counts_to_offsets, concat_ranges

# Spark regex for a word: one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class TokenizedTexts:
    """Texts split into words, stored as byte ranges of a shared buffer. Null texts have no words.

    The words of text `i` have indices `bounds[i]` to `bounds[i + 1]` (exclusive), and the text
    itself starts at byte offset `text_starts[i]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
    ):
        raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        separator_table = bytes.maketrans(separators.encode(), b" " * len(separators))
        self.data = b" ".join([b"", *raw, b" " * 16]).translate(separator_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in raw], np.int64)) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words, so formatting does not affect the result."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls(
            normalized, "".join(c for c in map(chr, range(128)) if not c.isalnum())
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the text of the words at `indices`, which must be in ascending order."""
        offsets = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))

    def eight_bytes(self, offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes of a word from each offset into a collision-free uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (strided_view[offsets] ^ _EIGHT_SPACES) & _LOW_BYTE_MASKS.take(
            ends - offsets, mode="clip"
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        salt = generate_odd_constants(1, seed)
        hashes = mix64(self.eight_bytes(self.starts, self.ends) ^ salt)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        if len(long_words):
            n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra_chunks)
            chunk_idx = concat_ranges(1, n_extra_chunks)
            chunks = self.eight_bytes(
                self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
            )
            chunks = mix64(chunks ^ mix64(chunk_idx.view(np.uint64) * salt))
            hashes[long_words] += np.add.reduceat(
                chunks, counts_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each text's `width`-word n-grams, and their count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray, seed: int = 0) -> None:
        base = int(generate_odd_constants(2, seed)[1])
        powers = np.cumprod(np.full(len(hashes), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + width] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) | 1
