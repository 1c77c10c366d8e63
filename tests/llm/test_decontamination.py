"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from lastro.llm import decontamination
from lastro.llm.decontamination import flag_contamination
from lastro.llm.tiling import greedy_string_tiling
from lastro.llm.words import mix64
from tests.builders import make_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

ITEM_DDL = "item_id long, text string"


def brute_force_tiling(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []

    def match_length(p, t):
        return next(n for n in range(len(pattern)) if pattern[p + n] != text[t + n])

    while True:
        p, t = max(
            product(range(len(pattern)), range(len(text))),
            key=lambda pos: match_length(*pos),
        )
        if (n := match_length(p, t)) < min_match:
            return sorted(tiles)
        tiles.append((p, t, n))
        pattern[p : p + n], text[t : t + n] = ["marked"] * n, ["used"] * n


def test_greedy_string_tiling_matches_brute_force():
    rng = Random(1)
    for _ in range(400):
        alphabet_size, min_match = rng.randint(1, 4), rng.randint(1, 4)
        pair = [
            rng.choices(range(1, alphabet_size + 1), k=rng.randrange(30))
            for _ in range(2)
        ]
        tiles = greedy_string_tiling(
            *(mix64(np.array(seq, np.uint64)) for seq in pair), min_match
        )
        assert tiles == brute_force_tiling(*pair, min_match)


@pytest.mark.parametrize("common_seed_items", [64, 2])
def test_seed_join_finds_all_matching_pairs(
    spark, spread, no_broadcasts, common_seed_items
):
    rng = Random(2)
    template = generate_text(rng, 8)
    items = [f"{template} {generate_text(rng, rng.randint(2, 20))}" for _ in range(6)]
    texts = [
        apply_random_edits(rng, rng.choice(items), rng.randint(0, 4)) for _ in range(50)
    ]
    texts += [template, generate_text(rng, 30), f"{items[0]} {items[1]}"] * 2

    def compute_expected(text):
        tilings = (brute_force_tiling(item.split(), text.split(), 5) for item in items)
        covered_counts = (sum(length for _, _, length in tiles) for tiles in tilings)
        coverages = [
            n_tokens / len(item.split())
            for n_tokens, item in zip(covered_counts, items)
        ]
        count = sum(coverage >= 0.5 for coverage in coverages)
        return (
            (count, coverages.index(max(coverages)), max(coverages))
            if count
            else (0, None, None)
        )

    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_df(spark, ITEM_DDL, enumerate(items))
    flagged_df = flag_contamination(
        docs_df, benchmark_df, common_seed_items=common_seed_items
    )
    actual = collect_sorted(flagged_df, "doc_id", "n_items", "item_id", "coverage")
    assert actual == [(n, *compute_expected(text)) for n, text in enumerate(texts)]


def test_shared_template_is_tiled_once_per_document(spark, monkeypatch):
    original = decontamination._promising_pairs
    pair_counts = []

    def spy(*args):
        pairs_df = original(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_promising_pairs", spy)
    rng = Random(4)
    template = generate_text(rng, 12)
    items = [f"{template} {generate_text(rng, 8)}" for _ in range(100)]
    texts = [f"{generate_text(rng, 9)} {template}" for _ in range(98)]
    # The first item is tiled individually here, but its coverage does not exceed the template's.
    texts += [items[7], f"{template} and {' '.join(items[0].split()[8:13])}"]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), make_df(spark, ITEM_DDL, enumerate(items))
    )
    actual = [
        row[1:]
        for row in collect_sorted(
            flagged_df, "doc_id", "n_items", "item_id", "coverage"
        )
    ]
    assert actual == [(100, 0, 0.6)] * 98 + [(100, 7, 1.0), (100, 0, 0.6)]
    assert pair_counts == [102]


def test_flags_reordered_and_reformatted_leaks_among_edge_case_rows(spark):
    rng = Random(3)
    a, b, c, d = (generate_text(rng, 6) + "é" for _ in range(4))
    leaks = [
        f"{c}. {generate_text(rng, 50_000)} {a}\n{d} filler {b}",
        re.sub(" ", "’ — ", f"{a} {b} {c} {d}".upper()),
        f"{d} {a}",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, f"{a} {a} {a}", "too short"]
    items = [
        (8, f"{a} {b} {c} {d}"),
        (None, f"{a} {b} {c} {d}"),
        (1, None),
        (2, "too short"),
    ]
    rows = [*enumerate(leaks + clean_texts), (2, leaks[2]), (None, None)]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows), "coverage", "item_id"
    )
    flagged_rows = (
        flag_contamination(docs_df, make_df(spark, ITEM_DDL, items))
        .orderBy("doc_id")
        .collect()
    )
    assert len(flagged_rows) == len(rows)
    assert [
        (row.doc_id, row.n_items, row.item_id, row.coverage, len(row.tiles))
        for row in flagged_rows
        if row.contaminated
    ] == [(0, 1, 8, 1.0, 4), (1, 1, 8, 1.0, 1), (2, 1, 8, 0.5, 2), (2, 1, 8, 0.5, 2)]
    corpus.assert_clashing_columns_survive(flagged_rows)


def test_handles_empty_inputs(spark):
    rows = [(1, "a b c d e f")]
    assert (
        flag_contamination(
            documents(spark, []), make_df(spark, ITEM_DDL, rows)
        ).collect()
        == []
    )
    flagged_df = flag_contamination(
        documents(spark, rows), make_df(spark, ITEM_DDL, [])
    )
    assert collect_sorted(flagged_df, "contaminated") == [(False,)]
