from __future__ import annotations

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp, lit

from lastro.llm.components import connected_components
from lastro.llm.frames import AliasedFrame, with_prefix_sums
from lastro.llm.words import RollingHash, TokenizedTexts
from lastro.session import saved
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import words_of

texts = st.lists(st.none() | st.text("ab é\x00\x0b\x1c\n ", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(texts)
def test_tokens_match_regex_and_hash_by_content(batch):
    words = TokenizedTexts(pa.array(batch, pa.string()))
    expected = [word for text in batch for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in batch]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_rolling_hash_is_position_independent():
    letters = Random(1).choices("ab", k=3000)
    words = TokenizedTexts(pa.array([" ".join(letters)]))
    hashes = RollingHash(words.hashes())(words.windows(9)[0], 9).tolist()
    windows = [tuple(letters[n : n + 9]) for n in range(len(hashes))]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_prefix_sums_span_partitions_with_skewed_key(spark, spread):
    rows = sorted((0 if n % 2 else n % 7, n, n % 5) for n in range(300))
    df = make_df(spark, "key int, n int, size long", rows).repartition(3)
    actual = collect_sorted(
        with_prefix_sums(df, ["key", "n"], offset=col("size"), row_no=lit(1))
    )
    offsets = accumulate((size for _, _, size in rows), initial=0)
    assert actual == [
        (*row, offset, n) for n, (row, offset) in enumerate(zip(rows, offsets))
    ]


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 150))]
    edges_df = make_df(
        spark, "node long, root long", ((max(edge), min(edge)) for edge in edges)
    )
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 151)]
    assert collect_sorted(connected_components(edges_df)) == expected


def test_row_keys_distinguish_null_positions(spark):
    frame = AliasedFrame(
        make_df(spark, "a string, b string", [("x", None), (None, "x"), ("x", None)])
    )
    assert frame.rows.select(frame.row_key).distinct().count() == 2


def test_nondeterministic_input_raises_instead_of_dropping_rows(spark):
    frame = AliasedFrame(spark.range(3).withColumn("loaded_at", current_timestamp()))
    results_df = saved(frame.rows.select(frame.row_key))
    with pytest.raises(Exception, match="differs between two reads"):
        frame.join_back(results_df).count()


def test_join_back_supports_wide_tables(spark):
    frame = AliasedFrame(
        saved(spark.range(3).selectExpr(*(f"id + {n} AS c{n}" for n in range(40))))
    )
    assert collect_sorted(
        frame.join_back(saved(frame.rows.select(frame.row_key)))
    ) == collect_sorted(frame.rows)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="lacks the column text"):
        AliasedFrame(spark.range(1)).text
