from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from lastro.llm import queries, repeated_passages
from lastro.llm.repeated_passages import remove_repeated_passages
from tests.builders import collect_sorted
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def reference_repeated_words(texts, window):
    """Yield (words, removed indices, remaining words) per text, dropping previously seen n-grams."""
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield words, removed, [word for n, word in enumerate(words) if n not in removed]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 20},
        {"window": 3, "block_bytes": 9000},
        {"window": 4, "block_bytes": 15_000, "merge_fan_out": 3},
        {"window": 1},
        {"window": 6, "sketch_depth": 1, "counters_per_window": 0.01},
    ],
)
def test_removal_matches_reference_regardless_of_sketch_options(spark, spread, options):
    random = Random(1)
    passage = generate_text(random, 55)
    texts = [
        f"{generate_text(random, n % 4)}\n{passage}\t{generate_text(random, n % 3)} "
        for n in range(70)
    ]
    texts += [
        generate_text(random, 80, vocabulary=2) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    texts += ["la " * 3000, f"{generate_text(random, 30_000)} {passage}"]
    random.shuffle(texts)
    docs = documents(spark, enumerate(texts, start=-5))
    rows = remove_repeated_passages(docs, **options).orderBy("doc_id").collect()
    expected = reference_repeated_words(texts, options["window"])
    for row, (words, removed, remaining_words) in zip(rows, expected, strict=True):
        assert (row.n_words, row.n_removed, words_of(row.text)) == (
            len(words),
            len(removed),
            remaining_words,
        )
        assert [n for span in row.removed_spans for n in range(*span)] == sorted(
            removed
        )


def test_handles_whitespace_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na b c y\tb c\n"),
        (None, "x a"),
        (3, None),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows), "n_removed", "block")
    cleaned = (
        remove_repeated_passages(docs, window=2).orderBy("doc_id", "text").collect()
    )
    assert [row.text for row in cleaned] == ["", "", "a b c", " x\n\ny\n", None]
    corpus.assert_clashing_columns_survive(cleaned)


def test_deduplicates_frequent_rows_before_block_processing(
    spark, spread, no_broadcasts, monkeypatch
):
    original_clean = repeated_passages._cleaned_in_blocks
    input_counts = []

    def spy_clean(df, *args):
        input_counts.append(df.count())
        return original_clean(df, *args)

    monkeypatch.setattr(repeated_passages, "_cleaned_in_blocks", spy_clean)
    rows = [(None, " p q r\n"), (2, "a b c d"), (3, "short"), (None, None)] * 60
    rows += [(1, "c d e"), (2, "a b x"), (4, "b c"), (4, "b c")]
    docs = corpus.with_clashing_columns(documents(spark, rows), "copy", "first_copy")
    multi_block_rows, single_block_rows = (
        remove_repeated_passages(docs, window=2, block_bytes=size).collect()
        for size in (2000, 1 << 20)
    )
    assert input_counts == [8, len(rows)]
    assert sorted(map(repr, multi_block_rows)) == sorted(map(repr, single_block_rows))
    assert [row.text for row in multi_block_rows].count(" p q r\n") == 1
    corpus.assert_clashing_columns_survive(multi_block_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_digests_match_reference(spark, sample_dir):
    texts = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(words),
            len(removed),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (words, removed, remaining_words) in zip(
            texts, reference_repeated_words(texts.values(), 20)
        )
    ]
