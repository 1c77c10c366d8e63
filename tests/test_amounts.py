from __future__ import annotations

from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastro.functions.amounts import FixedPointAmount, exact_sum
from lastro.operators.ordered import OrderedGroups
from lastro.operators.running import with_floored_holding, with_holding
from tests.builders import make_df, collect_sorted


def test_exact_sums(spark):
    cases = {
        "cancels": ([0.1, 0.2, -0.3], 0.0),
        "keeps dust beside billions": ([5e12, 1e-8, -5e12], 1e-8),
        "rounds each amount": ([4e-9, 4e-9, 4e-9, -1.6e-8], -2e-8),
        "nothing": ([None], 0.0),
        "absurd but harmless": ([1e30, 1.0], 1e30),
    }
    rows = [
        (name, amount) for name, (amounts, _) in cases.items() for amount in amounts
    ]
    sums_df = (
        make_df(spark, "name STRING, amount DOUBLE", rows)
        .groupBy("name")
        .agg(exact_sum("amount"))
    )
    expected = {name: total for name, (_, total) in cases.items()}
    assert dict(sums_df.collect()) == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize("max_rows", [10_000, 10])
@pytest.mark.parametrize(
    ("operator", "floor"), [(with_holding, "-inf"), (with_floored_holding, 0)]
)
def test_running_holdings_match_decimal_arithmetic(spark, operator, floor, max_rows):
    rng = Random(8)
    magnitudes = [
        Decimal(rng.randrange(1, 10**digits)).scaleb(-8) for digits in (3, 8, 9, 13)
    ]
    amounts = [rng.choice(magnitudes) * rng.choice([1, -1]) for _ in range(300)]
    df = make_df(
        spark,
        "k INT, n INT, x DOUBLE",
        [(1, n, float(x)) for n, x in enumerate(amounts)],
    )
    groups = OrderedGroups.of(df, ["k"], ["n"], F.floor(col("n") / 7), max_rows)
    balances = [
        *map(
            float,
            accumulate(amounts, lambda acc, x: max(acc + x, Decimal(floor)), initial=0),
        )
    ]
    actual = collect_sorted(
        operator(groups, FixedPointAmount.of("x")).rows,
        "movement_no",
        "held_before",
        "held_after",
    )
    assert actual == [
        (n + 1, balances[n], balances[n + 1]) for n in range(len(amounts))
    ]
