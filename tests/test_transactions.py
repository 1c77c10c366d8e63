"""Each uploaded file is applied to the swap table atomically. All test files are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from lastro import schemas
from lastro.jobs.transactions import apply_files
from lastro.operators import transactions
from lastro.sources.tables import Table
from tests.builders import LOAD_TIME, make_df, collect_sorted

HEADER = """date,received_amount,paid_taxes_amount,paid_amount,received_currency,\
paid_taxes_currency,paid_currency,exchange_name"""


def make_hand_swaps_file(*rows: tuple) -> tuple[str, str]:
    lines = (f"2024-01-0{day},{amount},0,1,BTC,,BRL,shop" for day, amount in rows)
    return "hand_swaps", "\n".join([HEADER, *lines])


def make_corrected_swaps_file(*rows: tuple) -> tuple[str, str]:
    lines = (f"shop_2024-01-0{day};;{amount};0;1;BTC" for day, amount in rows)
    return "corrected_swaps", "\n".join([f"id,{HEADER}".replace(",", ";"), *lines])


FILE_CASES = [
    (make_hand_swaps_file((1, 1), (2, 1)), ("committed", 2, 0, 2)),
    (make_hand_swaps_file((2, 2), (3, 2)), ("key_exists", 0, 0, 2)),
    (make_hand_swaps_file((3, 3), (3, 3)), ("repeated_key", 0, 0, 2)),
    (make_corrected_swaps_file((3, 4), (4, "junk")), ("bad_row", 0, 0, 2)),
    (make_hand_swaps_file((3, 5)), ("committed", 1, 0, 3)),
    (make_corrected_swaps_file((1, 9), (4, 6), (1, 6)), ("committed", 1, 1, 4)),
    (make_hand_swaps_file((4, 7)), ("key_exists", 0, 0, 4)),
    (make_hand_swaps_file(), ("committed", 0, 0, 4)),
    (("hand_swaps", None), ("refused", 0, 0, 4)),
    (("corrected_swaps", HEADER), ("refused", 0, 0, 4)),
]


def test_files_are_applied_in_order_after_interruption(spark, warehouse, monkeypatch):
    rows = [
        (n, 1, kind, "a.csv", LOAD_TIME, body)
        for n, ((kind, body), _) in enumerate(FILE_CASES)
    ]
    files_df = make_df(spark, schemas.EXPORT_FILES.ddl, rows)
    swaps = warehouse.table(schemas.SWAPS)

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", raise_interrupted)
        apply_files(files_df.filter("file_id < 5"), warehouse)
    assert not swaps.version

    for _ in range(2):
        log_df = apply_files(files_df, warehouse).drop(
            "user_id", "kind", "processed_at"
        )
        assert collect_sorted(log_df) == [
            (n, *outcome) for n, (_, outcome) in enumerate(FILE_CASES)
        ]
    assert swaps.version == 2
    assert collect_sorted(
        swaps.read(), "event_id", "received_amount", "origin", "processed_at"
    ) == [
        ("shop_2024-01-01", 6, "correction", LOAD_TIME),
        ("shop_2024-01-02", 1, "hand", LOAD_TIME),
        ("shop_2024-01-03", 5, "hand", LOAD_TIME),
        ("shop_2024-01-04", 6, "correction", LOAD_TIME),
    ]
    quarantined_df = warehouse.quarantine("uncommitted_files").read()
    assert collect_sorted(quarantined_df, "file_id", "body", "outcome") == [
        (n, body, outcome[0])
        for n, ((_, body), outcome) in enumerate(FILE_CASES)
        if outcome[0] != "committed"
    ]


@pytest.mark.parametrize("files_per_pass", [200, 5])
def test_transaction_log_matches_reference(spark, monkeypatch, files_per_pass):
    monkeypatch.setattr(transactions, "FILES_PER_PASS", files_per_pass)
    rng = Random(7)
    overlapping_files = [(0, True, None, [n, n + 1]) for n in range(14)]
    errors = [None] * 9 + ["bad_row"]
    random_files = [
        (
            rng.randint(1, 3),
            n % 5 > 0,
            rng.choice(errors),
            rng.choices(range(40), k=n % 4),
        )
        for n in range(120)
    ]
    existing_keys = [(1, 3), (1, 4), (2, 3), (9, 9)]

    keys_by_owner, expected = defaultdict(set), []
    for owner, k in existing_keys:
        keys_by_owner[owner].add(k)
    for n, (owner, is_insert, error, keys) in enumerate(
        overlapping_files + random_files
    ):
        owner_keys = keys_by_owner[owner]
        if is_insert and not error:
            has_duplicates = len(set(keys)) < len(keys)
            error = (
                "repeated_key"
                if has_duplicates
                else "key_exists" if owner_keys & set(keys) else None
            )
        written_keys = set() if error else set(keys)
        counts = len(written_keys - owner_keys), len(written_keys & owner_keys)
        owner_keys |= written_keys
        expected.append((n, error or "committed", *counts, len(owner_keys)))

    files = [(n, *file) for n, file in enumerate(overlapping_files + random_files)]
    rows = [(n, owner, k) for n, owner, *_, keys in files for k in keys]
    log_df = transactions.build_transaction_log(
        make_df(
            spark, "file_id BIGINT, owner INT, is_insert BOOLEAN, fault STRING", files
        ),
        make_df(spark, "file_id BIGINT, owner INT, k INT", rows),
        make_df(spark, "owner INT, k INT", existing_keys),
        ["owner", "k"],
    )
    assert collect_sorted(log_df.drop("owner", "is_insert")) == expected
