from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastro.llm import queries
from lastro.llm.encoding import CachedWordEncoder, create_encoder
from lastro.llm.grammar import Grammar, re_pair
from lastro.llm.token_shards import TokenStore
from tests.builders import collect_sorted
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def reference_token_ids(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 30)),
        max_size=9,
    ),
    st.sampled_from([4, 2**16 - 2, 2**16, 100_000]),
    st.integers(0, 300),
    st.integers(0, 300),
)
def test_grammar_round_trips_any_input_slice(repeats, n_terminals, start, length):
    ids = [token for pattern, count in repeats for token in pattern * count]
    grammar = Grammar.unpacked(
        n_terminals, *re_pair(np.array(ids, "u4"), n_terminals).packed()
    )
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    grammar = re_pair(np.array([1, 2, 3] * 50 + [2, 3, 0] * 8), n_terminals=4)
    assert grammar.rules[0].tolist() == [2, 3]
    assert grammar.lengths[0] == 2 and grammar.lengths.max() >= 12
    assert len(grammar.sequence) < 20


def test_replaces_all_frequent_pairs_when_symbols_exceed_16_bits():
    n_terminals = 2**16 - 2**12
    ids = np.tile(np.random.default_rng(1).integers(0, n_terminals, 30_000), 6)
    grammar = re_pair(ids, n_terminals)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 5
    assert len(grammar.packed()[1]) == pytest.approx(
        2 * len(grammar.rules) * 17 / 8, abs=17
    )
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_cached_word_encoder_matches_reference_tokenizer(tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    random = Random(1)
    fragments = [*"aΣİß1'.- \n\t\x0b\x00\x1c\x85 ́😀", "'s", "<|endoftext|>", "abcdefg"]
    texts = [
        "".join(random.choices(fragments, k=40)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts += [" ".join("a" * n for n in range(20, 0, -1))] * 2
    texts += [" ".join(f"{c}{c} E{c}. {c}e{c}*?" for c in map(chr, range(0x600)))]
    encoder = CachedWordEncoder(
        Path(tokenizer_path).read_text(), slot_bits=6, max_ids=5000
    )
    for text, expected in zip(texts, reference_token_ids(tokenizer_path, texts)):
        ids, counts = encoder.encode(pa.array([text, None, text], pa.string()))
        assert (ids.tolist(), counts.tolist()) == (
            expected * 2,
            [len(expected), 0, len(expected)],
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, BYTE_LEVEL_FILE])
def test_store_round_trips_documents_and_token_ranges(
    spark, spread, tmp_path, tokenizer_dir, name
):
    tokenizer_path = f"{tokenizer_dir}/{name}"
    random = Random(2)
    assert isinstance(
        create_encoder(Path(tokenizer_path).read_text()), CachedWordEncoder
    ) == (name != BYTE_LEVEL_FILE)
    texts = EDGE_CASE_TEXTS + [
        generate_text(random, 150, vocabulary=20) for _ in range(60)
    ]
    rows = [*enumerate(texts, start=-3), (99, "twice"), (99, "twice"), (None, "last")]
    docs = corpus.with_clashing_columns(
        documents(spark, random.sample(rows, len(rows))), "part"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(docs, tokenizer_path, end_id=1, shard_bytes=5000)

    expected = [
        [*ids, 1]
        for ids in reference_token_ids(tokenizer_path, [text for _, text in rows])
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.documents().orderBy("start").collect()
    ] == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected)
    ]

    stream = list(enumerate(token for ids in expected for token in ids))
    assert sum(len(shard.sequence) for shard in store.shards().collect()) < len(stream)
    for start, stop in [
        (len(stream) - 9000, len(stream) - 7),
        (len(stream), len(stream) + 5),
    ]:
        assert collect_sorted(store.tokens(start, stop)) == stream[start:stop]


def test_rows_with_duplicate_ids_are_stored_in_deterministic_order(
    spark, tmp_path, tokenizer_dir
):
    rows = [(1, word) for word in ("one", "two", "three", "four")]
    results = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        store = TokenStore(spark, str(tmp_path / name))
        store.write(
            documents(spark, input_rows), f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", 1
        )
        results.append(
            [(row.start, bytes(row.ids)) for row in store.documents().collect()]
        )
    assert (
        sorted(results[0]) == sorted(results[1])
        and len({ids for _, ids in results[0]}) == 4
    )


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_dir):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, []), f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", end_id=1
    )
    assert store.documents().collect() == []


def test_sample_checksums_match_reference(spark, sample_dir, tokenizer_dir):
    rows = collect_sorted(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_per_doc = reference_token_ids(
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", [text for _, text in rows]
    )
    starts = accumulate((len(ids) + 1 for ids in ids_per_doc), initial=0)
    assert collect_sorted(queries.token_shards(spark, sample_dir)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]
