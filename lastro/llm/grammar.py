"""Re-Pair compression of a sequence of token ids, with random access."""

from __future__ import annotations

import numpy as np

from lastro.llm.batches import counts_to_offsets, find_run_starts

# Each pass divides the frequency threshold for replacing pairs by this factor.
_BAND_RATIO = 4
# A rule costs as much storage as four symbols, so replacing rarer pairs would not save space.
_MIN_COUNT = 5
_TABLE_BITS = 18


class Grammar:
    """A `sequence` of symbols and the production rules that expand it.

    Symbols below `n_terminals` are token ids. Nonterminal `n_terminals + i` produces the two
    symbols `rules[i]` and fully expands to `lengths[i]` ids.
    """

    def __init__(
        self,
        n_terminals: int,
        rules: np.ndarray,
        lengths: np.ndarray,
        sequence: np.ndarray,
    ) -> None:
        self.n_terminals = n_terminals
        self.sequence = sequence
        self.rules, self.lengths = rules, lengths

    def packed(self) -> tuple[int, bytes, bytes, bytes]:
        """Return the sequence length, followed by the serialized rules, lengths and sequence.

        Symbols are bit-packed at minimum width, so more rules widen them by bits, not whole bytes.
        """
        n_symbols = self.n_terminals + len(self.rules)
        rules, sequence = (
            _pack(part.ravel(), n_symbols) for part in (self.rules, self.sequence)
        )
        return len(self.sequence), rules, self.lengths.tobytes(), sequence

    @classmethod
    def unpacked(
        cls,
        n_terminals: int,
        length: int,
        rules: bytes,
        rule_lengths: bytes,
        sequence: bytes,
    ) -> Grammar:
        lengths = np.frombuffer(rule_lengths, "<u4")
        n_symbols = n_terminals + len(lengths)
        pairs = _unpack(rules, 2 * len(lengths), n_symbols).reshape(-1, 2)
        return cls(n_terminals, pairs, lengths, _unpack(sequence, length, n_symbols))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in [start, stop), expanding only symbols overlapping it."""
        lengths = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        lefts, rights = np.pad(
            self.rules.T.astype(np.int64), ((0, 0), (self.n_terminals, 0))
        )
        offsets = counts_to_offsets(lengths[self.sequence])
        stop = min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)

        ids = np.empty(offsets[last] - offsets[first], "<u4")
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            symbols = symbols[nonterminals]
            positions = positions[nonterminals]
            left = lefts[symbols]
            symbols = np.concatenate([left, rights[symbols]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]


def re_pair(ids: np.ndarray, n_terminals: int) -> Grammar:
    """Compress `ids` by repeatedly replacing the most frequent adjacent pairs with new symbols.

    Stops when no pair is frequent enough to save space. Each pass replaces the next lower frequency
    band instead of a single pair. Where occurrences overlap, the more frequent pair takes priority,
    as in standard Re-Pair. Symbols are stored as uint16 for as long as they fit.
    """
    sequence = ids.astype(_symbol_dtype(n_terminals))
    rules = np.empty((0, 2), "<u4")
    lengths = np.ones(n_terminals, "<u4")
    threshold = len(sequence)
    # A rare pair never becomes frequent, so only recount frequent pairs and those with new symbols.
    candidates = np.arange(len(sequence) - 1)
    while len(candidates) >= _MIN_COUNT:
        keys = _pair_keys(sequence, candidates)
        frequent_keys, counts = _find_frequent_pairs(keys)
        if not len(frequent_keys):
            break
        threshold = min(threshold, counts[0]) // _BAND_RATIO
        pairs = frequent_keys[counts >= threshold][: 1 << 15]
        match_indices, ranks, may_be_frequent = _find_occurrences(
            keys, pairs, frequent_keys
        )
        positions, ranks = _drop_overlaps(candidates[match_indices], ranks)
        is_selected = np.bincount(ranks, minlength=len(pairs)) > _MIN_COUNT // 2
        replace_mask = is_selected[ranks]
        positions = positions[replace_mask]
        ranks = ranks[replace_mask]

        new_rules = pairs[is_selected].view(sequence.dtype).reshape(-1, 2)
        sequence = sequence.astype(
            _symbol_dtype(len(lengths) + len(new_rules)), copy=False
        )
        sequence[positions] = (len(lengths) - 1 + np.cumsum(is_selected))[ranks]
        is_candidate = np.zeros(len(sequence), bool)
        is_candidate[candidates] = may_be_frequent
        is_candidate[positions - 1] = is_candidate[positions] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence.take(keep_indices)
        candidates = np.flatnonzero(is_candidate.take(keep_indices[:-1]))
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
    return Grammar(n_terminals, rules, lengths[n_terminals:], sequence)


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols <= 2**16 else "<u4")


def _pack(symbols: np.ndarray, n_symbols: int) -> bytes:
    """Pack symbols into bit planes, least significant first."""
    bits = range((n_symbols - 1).bit_length())
    return b"".join(np.packbits(symbols & (1 << bit) != 0).tobytes() for bit in bits)


def _unpack(data: bytes, count: int, n_symbols: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(
        (n_symbols - 1).bit_length(), (count + 7) // 8
    )
    symbols = np.zeros(count, "<u4")
    for plane in planes[::-1]:
        symbols <<= 1
        symbols |= np.unpackbits(plane, count=count)
    return symbols


def _pair_keys(sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode the symbol pair starting at each position as a single integer key."""
    pairs = np.column_stack([sequence.take(positions), sequence[1:].take(positions)])
    return pairs.view(f"<u{2 * sequence.itemsize}").ravel()


def _find_frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return keys occurring at least `_MIN_COUNT` times and their counts, most frequent first."""
    sorted_keys = np.sort(keys)
    lag = _MIN_COUNT - 1
    repeated_keys = sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]]
    starts = find_run_starts(repeated_keys)
    counts = np.diff(starts, append=len(repeated_keys)) + lag
    order = np.argsort(-counts, kind="stable")
    return repeated_keys[starts[order]], counts[order]


def _find_occurrences(
    keys: np.ndarray, pairs: np.ndarray, frequent_keys: np.ndarray
) -> tuple:
    """Return the positions of `pairs` in `keys`, their ranks, and a mask of possibly frequent keys.

    On a hash collision, only the first pair is matched. The others are deferred to a later pass.
    """
    key_bits = 8 * keys.itemsize
    golden_ratio = 0x9E3779B97F4A7C15 >> (64 - key_bits)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * golden_ratio >> (key_bits - _TABLE_BITS)).astype(np.intp)

    occupied_slots, first_ranks = np.unique(hash_to_slots(pairs), return_index=True)
    table = np.full(1 << _TABLE_BITS, -2, np.int16)
    table[hash_to_slots(frequent_keys)] = -1
    table[occupied_slots] = first_ranks
    entries = table.take(hash_to_slots(keys))
    positions = np.flatnonzero(entries >= 0)
    ranks = entries[positions].astype(np.intp)
    is_match = pairs[ranks] == keys[positions]
    return positions[is_match], ranks[is_match], entries >= -1


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    overlaps = np.flatnonzero(np.diff(positions) == 1)
    left_ranks = ranks[overlaps]
    right_ranks = ranks[overlaps + 1]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[(overlaps + (left_ranks < right_ranks))[left_ranks != right_ranks]] = (
        False
    )

    # In a run of identical symbols, drop every second occurrence of the pair.
    in_run = overlaps[left_ranks == right_ranks]
    starts = find_run_starts(in_run - np.arange(len(in_run)))
    run_offsets = in_run - np.repeat(
        in_run[starts], np.diff(starts, append=len(in_run))
    )
    keep_mask[in_run[run_offsets % 2 == 0] + 1] = False
    return positions[keep_mask], ranks[keep_mask]
