from __future__ import annotations

import pytest

from lastro.llm import queries, sql
from tests.builders import make_df
from tests.comparison import assert_same_table, run_duckdb


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_quality, sql.HOST_QUALITY),
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_on_sample(spark, sample_dir, query, statement):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_duckdb(statement, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.main_text,
        queries.token_shards,
        queries.repeated_passages,
        queries.benchmark_leaks,
    ],
)
def test_query_tolerates_invalid_utf8(spark, tmp_path, query):
    # These bytes are intentionally invalid UTF-8.
    invalid_df = make_df(
        spark, "id long, raw binary", [(n, b"caf\xe9 \xff one " * 9) for n in range(2)]
    )
    id_exprs = (f"id AS {prefix}_id" for prefix in ("doc", "page", "item"))
    input_df = invalid_df.selectExpr(
        *id_exprs, "string(raw) AS text", "string(raw) AS html", "'' AS url"
    )
    for table in ("documents", "pages", "benchmark"):
        input_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == 2
