from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from lastro.llm import mixing
from lastro.llm.mixing import mix_sources, compute_temperature_weights
from lastro.operators.ordered import MAX_GROUP_ROWS_SETTING
from tests.builders import make_df, collect_sorted
from tests.llm import corpus
from tests.llm.corpus import documents


def reference_schedule(weights, n_slots):
    """Return (source, block, release, deadline) per slot, scheduling earliest deadline first."""
    shares = {
        source: Fraction(w, sum(weights.values())) for source, w in weights.items() if w
    }
    n_scheduled, slots = Counter(), []
    for slot in range(n_slots):
        blocks = [
            (
                source,
                n_scheduled[source],
                n_scheduled[source] // share,
                math.ceil((n_scheduled[source] + 1) / share),
            )
            for source, share in shares.items()
        ]
        slots.append(
            min((b for b in blocks if b[2] <= slot), key=lambda block: block[3])
        )
        n_scheduled[slots[-1][0]] += 1
    return slots


def sources(spark, sizes):
    names = [name for name, count in sizes.items() for _ in range(count)]
    return documents(spark, ((n, None, name) for n, name in enumerate(names)))


@pytest.mark.parametrize(
    ("weights", "max_rows"),
    [
        ([1], 500),
        ([44, *[1] * 20], 500),
        ([90, 31, 31, 17, 8, 5, 5, 3, 2, 1, 1, 0], 500),
        (Random(6).choices(range(1, 30), k=17), 150),
    ],
    ids=["alone", "one heavy", "mixed", "spread over tasks"],
)
def test_each_source_stays_within_one_block_of_target_share(
    spark, configure, weights, max_rows
):
    configure(MAX_GROUP_ROWS_SETTING, max_rows)
    source_weights = {str(n): weight for n, weight in enumerate(weights)}
    period = sum(weights)
    rows = (
        mix_sources(sources(spark, source_weights), source_weights, block_size=1)
        .orderBy("slot")
        .collect()
    )
    actual = [(row.source, row.block, row.release, row.deadline) for row in rows]
    assert actual == reference_schedule(source_weights, period)
    for t in range(period + 1):
        counts = Counter(row.source for row in rows[:t])
        assert all(
            abs(counts[name] * period - t * weight) < period
            for name, weight in source_weights.items()
        )


def test_mix_follows_earliest_deadline_schedule_until_a_source_is_exhausted(
    spark, spread
):
    weights = {"web": 9, "books": 2, "code": 1, "wiki": 1}
    docs = sources(spark, {"web": 300, "books": 31, "code": 60, "wiki": 60})
    rows = mix_sources(docs, weights, block_size=3).orderBy("position").collect()
    expected = reference_schedule(weights, 300)
    end_slot = [block[:2] for block in expected].index(("books", 11))
    assert (
        len({row.position for row in rows}) == len({row.doc_id for row in rows}) == 451
    )
    for row in rows:
        assert (row.source, row.block, row.release, row.deadline) == expected[row.slot]
        assert row.release <= row.slot < row.deadline
        assert (row.position // 3, row.in_mix) == (row.slot, row.slot < end_slot)


def test_handles_edge_case_rows_and_sources(spark):
    rows = [(1, "t" * 99_999, "a")] * 2 + [
        (None, None, None),
        (2, "", "rare"),
        (3, "", "off"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows), "slot")
    mixed = mix_sources(
        docs, {"a": 1, "absent": 5, "off": 0, None: 1}, block_size=1
    ).collect()
    assert {row.position for row in mixed if row.source == "a"} == {0, 2}
    assert {row.position for row in mixed if row.source == "off"} == {None}
    assert sorted(row.position for row in mixed if row.in_mix) == [0, 1, 2, 3]
    corpus.assert_clashing_columns_survive(mixed)


def test_blocks_can_be_measured_in_tokens(spark):
    rows = [(n, "long", 50) for n in range(4)] + [
        (n, "unknown", None) for n in range(4, 204)
    ]
    docs = make_df(spark, "doc_id long, source string, tokens int", rows)
    mixed = mix_sources(docs, {"long": 1, "unknown": 1}, block_size=100, size="tokens")
    assert collect_sorted(mixed.groupBy("slot").count()) == [
        (0, 2),
        (1, 100),
        (2, 2),
        (3, 100),
    ]


def test_temperature_weights_downsample_only_large_sources(spark):
    docs = sources(spark, {"hot": 400, "a": 60, "b": 30, "c": 7, None: 3})
    coarse_weights, fine_weights = (
        dict(compute_temperature_weights(docs, block_size=n).collect()) for n in (10, 1)
    )
    assert coarse_weights == {"hot": 20, "a": 6, "b": 3, "c": 1, None: 1}
    assert fine_weights == {"hot": 200, "a": 60, "b": 30, "c": 7, None: 3}


def test_sources_up_to_mean_size_are_not_downsampled_in_large_corpus(spark):
    source_expr = """CASE WHEN id < 15 THEN 'tiny' WHEN id < 46 THEN 'small' WHEN id < 53 THEN NULL
        WHEN id < 20053 THEN 'hot' ELSE concat('even', id % 20) END AS source"""
    docs = spark.range(220_053).selectExpr("id AS doc_id", source_expr)
    mixed = mix_sources(docs, compute_temperature_weights(docs))
    mix_counts = dict(mixed.filter("in_mix").groupBy("source").count().collect())
    assert mix_counts["hot"] == pytest.approx(
        math.sqrt(2) * mix_counts["even0"], abs=16
    )
    assert (
        mix_counts.get("tiny", 0),
        mix_counts.get("small", 0),
        mix_counts.get(None, 0),
    ) == (15, 31, 7)


def test_preserves_per_source_shares_with_many_skewed_sources(spark, spread):
    sizes = {f"big{n:03}": 40 + 600 // (n + 1) for n in range(300)}
    sizes |= {f"small{n:04}": 1 + n % 3 for n in range(1200)}
    docs = sources(spark, sizes)
    rows = mix_sources(
        docs, compute_temperature_weights(docs, block_size=2), block_size=2
    ).collect()
    mix_counts = Counter(row.source for row in rows if row.in_mix)
    assert abs(mix_counts["big255"] - mix_counts["big256"]) <= 2

    mean_size = sum(sizes.values()) / len(sizes)
    weights = {
        name: math.ceil(min(n, math.sqrt(n * mean_size)) / 2)
        for name, n in sizes.items()
    }
    period = sum(weights.values())
    assert all(mix_counts[name] == n for name, n in sizes.items() if n <= mean_size)
    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    for row in rows:
        share = Fraction(weights[row.source], period)
        assert row.target_share == pytest.approx(float(share))
        assert row.block // share == row.release <= row.slot
        assert row.slot < row.deadline == math.ceil((row.block + 1) / share)
    slots = {row.slot for row in rows if row.in_mix}
    assert slots == set(range(len(slots)))


def test_weights_dataframe_with_chunked_block_generation(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCKS_PER_PIECE", 2)
    weights = {"web": 7, None: 2, "books": 2, "code": 2, "wiki": 1}
    docs = sources(spark, {name: 2 * weight for name, weight in weights.items()})
    weights_df = make_df(spark, "source string, weight int", reversed(weights.items()))
    rows = (
        mix_sources(docs, weights_df, block_size=1)
        .filter("in_mix")
        .orderBy("slot")
        .collect()
    )
    actual = [(row.source, row.block, row.release, row.deadline) for row in rows]
    assert actual == reference_schedule(weights, 28)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, compute_temperature_weights(docs)).collect() == []
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, {"a": 0.5})
    for rows in ([("a", 0.5)], [("a", -1.0)], [("a", None)], [("a", 1.0), ("a", 2.0)]):
        with pytest.raises(ValueError, match="whole numbers"):
            mix_sources(docs, make_df(spark, "source string, weight double", rows))
