"""Tests for WARC storage. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate, groupby
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lastro.llm import queries, sql, warc_records
from lastro.llm.run_merge import merge_order, merge_runs
from lastro.llm.warc import DEFAULT_CAPTURE_TIME, WarcStore
from lastro.llm.warc_records import PLACEHOLDER_URL, escape_target_uri, to_surt_key
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_table, get_physical_plan, run_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

PAGE_DDL = "page_id long, url string, html string, fetched_at timestamp_ntz"
START_TIME = datetime(2024, 1, 1)


def make_crawl_rows(n_pages: int) -> list[tuple]:
    """Generate skewed captures: a third share one URL, and about a third share one payload."""
    random = Random(3)
    bodies = [f"<p>{generate_text(random, 40)}</p>" for _ in range(n_pages // 4)] + [
        "x" * 99,
        "y" * 100,
    ]
    return [
        (
            page_id,
            (
                f"http://{'az'[n % 2]}.example.org/{n % 11}"
                if n % 3
                else "https://m.example.org/"
            ),
            random.choice(bodies) if random.randrange(3) else bodies[0],
            START_TIME
            + timedelta(hours=random.randrange(30), microseconds=random.randrange(2)),
        )
        for n, page_id in enumerate(random.sample(range(-n_pages, n_pages), n_pages))
    ]


def build_warc_store(spark, base_dir, pages, **options) -> WarcStore:
    store = WarcStore(spark, f"{base_dir}/crawl [1]")
    store.write(pages, **options)
    return store


def list_archives(store: WarcStore) -> list[Path]:
    return [
        path
        for path in Path(store.path, "archives").glob("part-*")
        if path.stat().st_size
    ]


@given(st.lists(st.lists(st.integers(0, 30)), min_size=1, max_size=20))
def test_loser_tree_merges_any_number_of_runs(runs):
    keys = [key for run in runs for key in sorted(run)]
    order = list(merge_order(keys, list(accumulate(map(len, runs[:-1]), initial=0))))
    assert sorted(order) == list(range(len(keys)))
    assert [keys[n] for n in order] == sorted(keys)


def test_loser_tree_makes_one_comparison_per_level():
    comparisons = Counter()

    class CountingInt(int):
        def __lt__(self, other):
            comparisons["made"] += 1
            return int(self) < int(other)

    keys = [CountingInt(run + 64 * n) for run in range(64) for n in range(50)]
    assert [keys[n] for n in merge_order(keys, range(0, len(keys), 50))] == list(
        range(len(keys))
    )
    assert comparisons["made"] <= 6 * len(keys) + 63


def test_runs_are_merged_without_a_sort(spark):
    key_expr = "binary(string(1000 + id % 100 * 6 + id DIV 100)) AS k"
    runs = spark.range(600, numPartitions=6).selectExpr(key_expr)
    merged = merge_runs(runs, "k", rows_per_range=40)
    rows = merged.collect()
    assert [int(row.k) for row in rows] == list(range(1000, 1600))
    assert max(Counter(row.key_range for row in rows).values()) <= 80
    assert "Sort " not in get_physical_plan(merged)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://someone@example.org:80", "org,example)/"),
        ("https://blog.example.org:8443/x?", "org,example,blog:8443)/x"),
        ("http://[::1]:81/", "[::1]:81)/"),
        ("http://example.org/é \r\nX: y", "org,example)/%c3%a9%20%0d%0ax:%20y"),
        ("mailto:Someone", "mailto:Someone"),
        ("", PLACEHOLDER_URL),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(escape_target_uri(url.encode())) == key


@pytest.mark.parametrize("joins", ["spread", "no_broadcasts"])
def test_records_and_histories_match_reference_sort(spark, tmp_path, request, joins):
    request.getfixturevalue(joins)
    pages = make_crawl_rows(300)
    options = {"archive_bytes": 9000, "captures_per_range": 20}
    store = build_warc_store(
        spark, tmp_path, make_df(spark, PAGE_DDL, pages).repartition(3), **options
    )

    min_id_by_html = {
        html: page_id for page_id, _, html, _ in sorted(pages, reverse=True)
    }
    expected = []
    sorted_captures = sorted(
        (to_surt_key(url), time, page_id, html) for page_id, url, html, time in pages
    )
    for _, history in groupby(sorted_captures, lambda capture: capture[0]):
        prev_html = None
        for capture_no, (_, time, page_id, html) in enumerate(history, start=1):
            original_id = (
                min_id_by_html[html]
                if len(html) >= 100 and min_id_by_html[html] != page_id
                else None
            )
            record_type = "response" if original_id is None else "revisit"
            payload = len(html), hashlib.sha256(html.encode()).hexdigest()
            capture = (
                page_id,
                time,
                capture_no,
                prev_html and prev_html != html,
                record_type,
                original_id,
            )
            expected.append((len(expected), *capture, *payload))
            prev_html = html
    columns = """position page_id captured_at capture_no changed record_type refers_to payload_bytes
        payload_digest""".split()
    assert collect_sorted(store.captures(), *columns) == expected
    assert collect_sorted(
        store.pages(), "page_id", "url", "html", "captured_at"
    ) == sorted(pages)

    index_tables = [
        pq.read_table(path) for path in sorted(Path(store.path, "index").glob("part-*"))
    ]
    assert [n for table in index_tables for n in table["page_id"].to_pylist()] == [
        r[1] for r in expected
    ]
    assert max(map(len, index_tables)) <= 40 and len(list_archives(store)) > 6
    history = store.history("http://M.example.org#news").collect()
    assert [row.capture_no for row in history] == list(range(1, 101))


def test_archives_are_valid_gzip_and_support_random_access(spark, tmp_path):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    fetched_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    rows = [
        (2, "http://example.org/b", html, fetched_at),
        (1, "http://example.org/a", html, fetched_at),
    ]
    store = build_warc_store(
        spark, tmp_path, make_df(spark, PAGE_DDL.removesuffix("_ntz"), rows).coalesce(1)
    )
    (archive,) = (path.read_bytes() for path in list_archives(store))
    assert gzip.decompress(archive).endswith(b"\r\n\r\nrecords: 2\r\n\r\n\r\n")

    index_entries = collect_sorted(
        store.captures(), "page_id", "offset", "length", "record_id"
    )
    response, revisit = (
        gzip.decompress(archive[offset : offset + length]).decode()
        for _, offset, length, _ in index_entries
    )
    header, block = response.split("\r\n\r\n", 1)
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert "\r\nWARC-Date: 2024-05-06T07:08:09.000000Z\r\n" in header
    assert header.endswith(f"Content-Length: {len(block.encode()) - 4}")
    assert block.startswith("HTTP/1.1 200 OK") and block.endswith(
        f"\r\n\r\n{html}\r\n\r\n"
    )
    assert (
        f"WARC-Refers-To: {index_entries[0][3]}\r\n" in revisit and "<p>" not in revisit
    )


def test_handles_edge_case_rows(spark, tmp_path):
    shared_html = "z" * 200
    rows = [(n, None if n % 2 else "", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "urn:a", shared_html),
        *[(20, "urn:b", shared_html)] * 2,
        *[(21, "urn:c", shared_html)] * 2,
    ]
    rows += [(30, "urn:d", "t" * 200), (30, "urn:e", "t" * 200)]
    pages = with_clashing_columns(
        make_df(spark, PAGE_DDL, rows).drop("fetched_at"), "payload", "key"
    )
    store = build_warc_store(spark, tmp_path, pages)

    expected = [
        (n, url or PLACEHOLDER_URL, html or "", DEFAULT_CAPTURE_TIME)
        for n, url, html in rows
    ]
    assert Counter(
        collect_sorted(store.pages(), "page_id", "url", "html", "captured_at")
    ) == Counter(expected)
    assert collect_sorted(store.captures(), "page_id", "record_type", "refers_to") == [
        *((n, "response", None) for n in (*range(len(EDGE_CASE_TEXTS)), 20, 20)),
        *[(21, "revisit", 20)] * 2,
        (30, "response", None),
        (30, "revisit", 30),
        (None, "revisit", 20),
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = build_warc_store(spark, tmp_path, make_df(spark, PAGE_DDL, []))
    assert store.captures().isEmpty() and store.pages().isEmpty()


def test_rejects_corrupt_archive():
    # Intentionally corrupt records: truncated, bit-flipped and with a wrong Content-Length.
    record = warc_records.serialize_record(
        {"WARC-Type": "resource"}, b"some bytes" * 50
    )
    bit_flipped = record[:40] + bytes([record[40] ^ 1]) + record[41:]
    for corrupt_record in (
        record[:-3],
        bit_flipped,
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx"),
    ):
        with pytest.raises(ValueError):
            list(warc_records.parse_records(memoryview(record + corrupt_record)))


def test_detects_archive_truncated_at_record_boundary(spark, tmp_path):
    store = build_warc_store(
        spark, tmp_path, make_df(spark, PAGE_DDL, make_crawl_rows(8)).coalesce(1)
    )
    (archive,) = list_archives(store)
    _, (second_offset,), *_ = collect_sorted(store.captures(), "offset")
    archive.with_name("part-cut.txt").write_bytes(archive.read_bytes()[:second_offset])
    with pytest.raises(Exception, match="part-cut.txt is unsound"):
        store.pages().collect()


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    expected = run_duckdb(sql.ARCHIVED_RECORDS, sample_dir)
    actual = queries.archived_pages(spark, sample_dir).select(expected.column_names)
    assert_same_table(actual.toArrow(), expected)
