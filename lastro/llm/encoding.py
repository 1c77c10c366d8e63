"""Encode texts as token ids using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lastro.llm.batches import counts_to_offsets, concat_ranges
from lastro.llm.words import TokenizedTexts, mix64

# A tokenizer pipeline that lowercases, drops whitespace and splits letters from other characters.
# It encodes each word independently of context, so results can be cached per word.
_WORD_CACHE_COMPATIBLE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# End of the Latin, Greek and Cyrillic blocks, whose letters never compose with adjacent letters.
_PLAIN_SCRIPTS_END = 0x530
# ASCII punctuation that cannot start a contraction or a special token.
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for null)."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = map(list, batched(texts.fill_null("").to_pylist(), 32))
        return _flatten_ids(
            [encoding.ids for batch in batches for encoding in encode(batch)]
        )


class CachedWordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` much faster by tokenizing only uncached words.

    The cache is a fixed-size, direct-mapped table keyed by the raw bytes of words under 16 bytes.
    A new word evicts the entry in its slot. Longer words are never cached.
    """

    def __init__(
        self, definition: str, slot_bits: int = 22, max_ids: int = 1 << 23
    ) -> None:
        super().__init__(definition)
        self._shift = 64 - slot_bits
        self._max_ids = max_ids
        # Each slot holds a word's two 8-byte halves and its pool span (offset << 32 | id count).
        self._table = np.zeros((1 << slot_bits, 3), np.uint64)
        self._pool = np.empty(0, np.min_scalar_type(self.n_ids))

        # Map each letter that does not split a letter run to its normalized, pre-tokenized form.
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._letters = {
            ord(letter): parts[0][0][1:-1]
            for letter in filter(str.isalpha, map(chr, range(_PLAIN_SCRIPTS_END)))
            if len(
                parts := pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(f"a{letter}a")
                )
            )
            == 1
        }
        self._is_plain = re.compile(f"[{''.join(map(chr, self._letters))}]+").fullmatch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > self._max_ids:
            self._table[:], self._pool = 0, self._pool[:0]
        words = TokenizedTexts(texts)
        heads = words.eight_bytes(words.starts, words.ends)
        tails = words.eight_bytes(words.starts + 8, words.ends)
        slots = (mix64(heads + 3 * tails) >> self._shift).view(np.int64)
        cached = self._table.take(slots, axis=0)
        spans = cached[:, 2].astype(np.int64)

        misses = np.flatnonzero((cached[:, 0] != heads) | (cached[:, 1] != tails))
        spans[misses] = self._add_to_pool(words, misses)
        cacheable = misses[words.ends[misses] - words.starts[misses] < 16]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        entries = [heads[to_insert], tails[to_insert], spans[to_insert].view(np.uint64)]
        self._table[slots[to_insert]] = np.column_stack(entries)

        counts = spans & 0xFFFFFFFF
        return self._pool[concat_ranges(spans >> 32, counts)], np.diff(
            counts_to_offsets(counts)[words.bounds]
        )

    def _add_to_pool(self, words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
        dict_encoded = words.spelled(indices).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, counts = _flatten_ids(self._encode_words(distinct_words))
        spans = (len(self._pool) + counts_to_offsets(counts)[:-1]) << 32 | counts
        self._pool = np.concatenate([self._pool, ids.astype(self._pool.dtype)])
        return spans[dict_encoded.indices.to_numpy()]

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Plain letters with optional trailing punctuation go directly to the tokenizer's model.
        """
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            stem = word.rstrip(_TRAILING_PUNCTUATION)
            if self._is_plain(stem):
                tokens = tokenize(stem.translate(self._letters))
                if stem != word:
                    tokens += tokenize(word[len(stem) :])
                yield [token.id for token in tokens]
            else:
                yield self._tokenizer.encode(word, add_special_tokens=False).ids


def create_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder known to reproduce this tokenizer's ids exactly."""
    config = json.loads(definition)
    same_pipeline = all(
        config.get(name) == steps
        for name, steps in _WORD_CACHE_COMPATIBLE_CONFIG.items()
    )
    adds_only_tags = all(
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
    return (
        CachedWordEncoder(definition)
        if same_pipeline and adds_only_tags
        else TextEncoder(definition)
    )


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = array("I"), array("q")
    for id_list in id_lists:
        ids.fromlist(id_list)
        counts.append(len(id_list))
    return np.asarray(ids), np.asarray(counts)
