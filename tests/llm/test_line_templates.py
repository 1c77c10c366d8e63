"""Tests for template line removal. All names, addresses and notices are synthetic."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

from lastro.llm.line_templates import TemplateTree, drop_template_lines
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of

MIN_THREE_DOCS_TREE = TemplateTree(min_docs=3)


def reference_template_matches(texts, tree):
    """Return the (line index, template) pairs that should be dropped from each text."""

    def tokenize(line):
        return tuple(
            "<*>" if any(map(str.isdigit, word)) else word for word in words_of(line)
        )

    def get_slots(line):
        return [
            (len(line), line[: tree.depth], pos, token)
            for pos, token in enumerate(line)
        ]

    support = defaultdict(int)
    docs_by_template = defaultdict(set)
    lines = {(text, tokenize(line)) for text in texts for line in text.split("\n")}
    for slot in (slot for _, line in lines for slot in get_slots(line)):
        support[slot] += 1

    def infer_template(line):
        counts = [
            support[slot] * (support[slot] >= tree.min_docs) for slot in get_slots(line)
        ]
        ranked = sorted(
            (n for n, token in zip(counts, line) if token != "<*>"), reverse=True
        )
        base_support = ranked and ranked[math.ceil(len(ranked) * tree.similarity) - 1]
        template_tokens = (
            token if 2 * n > base_support else "<*>" for n, token in zip(counts, line)
        )
        return " ".join(template_tokens) if base_support else None

    for text, line in lines:
        docs_by_template[infer_template(line)].add(text)
    parsed = (
        enumerate(infer_template(tokenize(line)) for line in text.split("\n"))
        for text in texts
    )
    return [
        [(n, t) for n, t in doc if t and len(docs_by_template[t]) >= tree.min_docs]
        for doc in parsed
    ]


def test_masks_variable_fields_and_keeps_prose_in_same_leaf(spark):
    rng = Random(1)
    bodies = [f"Posted by {generate_text(rng, 6)}" for _ in range(12)]
    texts = [
        f"Posted by {'Ana Bo Cy'.split()[n % 3]} in the {generate_text(rng, 1)} forum today\n{body}\n\n"
        f"{n}/1/2020  write to\tu{n}@mail.example\n{n}"
        for n, body in enumerate(bodies)
    ]
    docs_df = documents(spark, enumerate(texts))
    rows = drop_template_lines(docs_df, MIN_THREE_DOCS_TREE).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        f"{body}\n\n{n}" for n, body in enumerate(bodies)
    ]
    assert {tuple(row.dropped) for row in rows} == {
        ((0, "Posted by <*> in the <*> forum today"), (3, "<*> write to <*>"))
    }


def test_dropped_lines_match_reference_implementation(spark, spread, no_broadcasts):
    rng = Random(2)

    def generate_line():
        frequencies = [30, 9, 3, 1, 1, 1, 1, 2]
        return " ".join(rng.choices("abcdefg7", frequencies, k=rng.randrange(8)))

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(120)] * 2
    tree = TemplateTree(min_docs=6)
    rows = (
        drop_template_lines(documents(spark, enumerate(texts)), tree)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dropped for row in rows] == reference_template_matches(texts, tree)
    assert (
        0.2
        < sum(row.n_dropped for row in rows) / sum(row.n_lines for row in rows)
        < 0.8
    )


def test_duplicates_and_edge_case_rows_are_not_boilerplate(spark):
    long_line = generate_text(Random(3), 5000)
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "the same line\n" * 5,
        "seen twice\nx",
        "seen twice\ny",
    ] * 3
    rows = [(None, text) for text in unchanged_texts] + [
        (n, long_line + "\n" * n) for n in range(3)
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows), "dropped")
    cleaned = drop_template_lines(docs_df, MIN_THREE_DOCS_TREE).collect()
    expected = [(None, text) for text in unchanged_texts] + [
        (0, ""),
        (1, ""),
        (2, "\n"),
    ]
    assert sorted((repr((row.doc_id, row.text)) for row in cleaned)) == sorted(
        map(repr, expected)
    )
    assert {row.n_lines for row in cleaned if row.text is None} == {0}
    corpus.assert_clashing_columns_survive(cleaned)


def test_handles_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
