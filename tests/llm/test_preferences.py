"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

from lastro.llm.preferences import ChatTemplate, format_preferences
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_clashing_columns

TURN_DDL = "conv_id long, turn long, role string, text string, side string"
MINIMAL_TEMPLATE = ChatTemplate("[", ":", "]", trained_role="a")


def collect_formatted_pairs(spark, chosen, rejected):
    """Map each conv_id to its prompt, both completions, their loss mask text and the usable flag."""
    sides = {
        "chosen": chosen,
        "rejected": rejected,
        None: [(9, 0, "a", "ignored")] * len(chosen),
    }
    turns = make_df(
        spark,
        TURN_DDL,
        ((*turn, side) for side, rows in sides.items() for turn in rows),
    )
    turns = with_clashing_columns(turns, "prompt", "pair")
    pairs = {}
    for row in format_preferences(turns, MINIMAL_TEMPLATE).collect():
        mask_texts = [
            [row[side][span.start : span.end] for span in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        ]
        assert row.conv_id not in pairs
        pairs[row.conv_id] = (
            row.prompt,
            row.chosen,
            row.rejected,
            *mask_texts,
            row.usable,
        )
    return pairs


def test_prompt_ends_at_first_differing_turn(spark):
    prefix = [(1, 0, "u", "hi"), (1, 1, "a", "yes?"), (1, 2, "u", "2+2")]
    suffix = [(1, 4, "u", "ok"), (1, 5, "a", "bye")]
    chosen = [*suffix, (1, 3, "a", "4 😀"), *prefix]
    rejected = [*prefix, (1, 3, "a", "5"), *suffix]
    assert collect_formatted_pairs(spark, chosen, rejected) == {
        1: (
            "[u:hi][a:yes?][u:2+2]",
            "[a:4 😀][u:ok][a:bye]",
            "[a:5][u:ok][a:bye]",
            ["4 😀]", "bye]"],
            ["5]", "bye]"],
            True,
        )
    }


def test_handles_edge_case_pairs(spark):
    long_text = "z" * 200_000
    chosen = [
        *[(1, 0, "u", "same"), (1, 0, "u", "same"), (1, 1, "a", "same")],
        (2, 0, "a", "alone"),
        *[(3, None, None, None), (3, 0, "a", "y"), (3, 0, "a", "x")],
        (None, 0, "a", long_text),
        (5, 0, "u", "q"),
    ]
    rejected = [
        *[(1, 0, "u", "same"), (1, 1, "a", "same")],
        *[(3, None, "", ""), (3, 0, "a", "x"), (3, 0, "a", "z")],
        (None, 0, "a", None),
        *[(5, 0, "u", "q"), (5, 1, "a", "more")],
    ]
    assert collect_formatted_pairs(spark, chosen, rejected) == {
        1: ("[u:same][a:same]", "", "", [], [], False),
        2: ("", "[a:alone]", "", ["alone]"], [], False),
        3: ("[:][a:x]", "[a:y]", "[a:z]", ["y]"], ["z]"], True),
        None: ("", f"[a:{long_text}]", "[a:]", [f"{long_text}]"], ["]"], True),
        5: ("[u:q]", "", "[a:more]", [], ["more]"], False),
    }


def test_matches_reference_for_arbitrary_lengths_and_turn_numbers(spark):
    def render_turns(turns):
        return "".join(f"[{role}:{text}]" for _, _, role, text in turns)

    def generate_turns(conv_id, turn_numbers):
        return [
            (conv_id, n, random.choice("ua"), random.choice(["", "x", "é😀"]))
            for n in turn_numbers
        ]

    random = Random(1)
    chosen = []
    rejected = []
    expected = {}
    for conv_id, length in enumerate([*range(1, 9)] * 5 + [512, 1024, 5000]):
        turn_numbers = sorted(random.sample(range(-(10**12), 10**12), length))
        chosen_turns, n_shared = generate_turns(conv_id, turn_numbers), random.randint(
            0, min(length, 8)
        )
        rejected_turns = chosen_turns[:n_shared] + generate_turns(
            conv_id, turn_numbers[n_shared : random.randint(0, length)]
        )
        prompt = commonprefix([chosen_turns, rejected_turns])
        completions = [side[len(prompt) :] for side in (chosen_turns, rejected_turns)]
        mask_texts = [
            [f"{text}]" for _, _, role, text in completion if role == "a"]
            for completion in completions
        ]
        expected[conv_id] = (
            *map(render_turns, [prompt, *completions]),
            *mask_texts,
            all(mask_texts),
        )
        chosen = chosen + chosen_turns
        rejected = rejected + rejected_turns
    assert collect_formatted_pairs(spark, chosen, rejected) == expected


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turn_exprs = (
        "id % 2 AS conv_id",
        "id AS turn",
        "'u' AS role",
        "'x' AS text",
        "'chosen' AS side",
    )
    plan = get_physical_plan(format_preferences(spark.range(9).selectExpr(*turn_exprs)))
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "ExistingRDD"))


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_pairs(spark, [], []) == {}
