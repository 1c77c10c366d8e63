from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from lastro.operators import timeline
from tests.builders import make_df, collect_sorted


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_lookup_matches_brute_force(spark, forward):
    rng = Random(3)
    series = {(rng.choice("ab"), rng.randrange(40)): rng.random() for _ in range(15)}
    probes = [(rng.choice("abc"), rng.randrange(-2, 42)) for _ in range(200)]
    result_df = timeline.lookup_as_of(
        make_df(spark, "key STRING, day INT", [*probes, (None, 3), ("a", None)]),
        make_df(
            spark,
            "key STRING, since INT, value DOUBLE",
            [(*k, v) for k, v in series.items()],
        ),
        ["key"],
        "day",
        "since",
        forward,
    )
    expected = set()
    for key, day in probes:
        candidate_days = [
            d for k, d in series if k == key and (d >= day if forward else d <= day)
        ]
        if candidate_days:
            matched_day = min(candidate_days) if forward else max(candidate_days)
            expected.add((key, day, matched_day, series[key, matched_day]))
    assert collect_sorted(result_df) == sorted(expected)


def test_nearest_in_time_lookup_matches_brute_force_across_midnight(spark):
    rng = Random(4)

    def generate_timestamps(count):
        return {
            rng.choice([0, 86_400]) + rng.randrange(-4000, 4000, 100)
            for _ in range(count)
        }

    probes = generate_timestamps(400)
    candidates = generate_timestamps(14)
    result_df = timeline.lookup_nearest_in_time(
        make_df(spark, "key INT, second BIGINT", [(1, ts) for ts in probes] * 2),
        make_df(
            spark,
            "key INT, second BIGINT, picked BIGINT",
            [(1, ts, ts) for ts in candidates],
        ),
        ["key"],
        "second",
        tolerance=600,
    )
    nearest = {
        ts: min(candidates, key=lambda other: (abs(other - ts), other)) for ts in probes
    }
    assert collect_sorted(result_df) == sorted(
        (1, ts, n) for ts, n in nearest.items() if abs(n - ts) <= 600
    )


def test_forward_fill_stops_at_filtered_out_row(spark):
    df = make_df(
        spark, "key INT, month INT, held INT", [(1, 1, 5), (1, 3, 0), (1, 5, 2)]
    )
    filled_df = timeline.fill_forward(
        df, ["key"], "month", lit(6), keep=col("held") > 0
    )
    assert collect_sorted(filled_df, "month", "held") == [
        (1, 5),
        (2, 5),
        (5, 2),
        (6, 2),
    ]
