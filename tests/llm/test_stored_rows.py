"""Test that storage-order sharding avoids unnecessary shuffles and matches explicit ordering."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from lastro.llm.sharding import assign_shards
from lastro.operators import keyed
from tests.builders import collect_sorted
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents, generate_text

CLASHING_COLUMNS = ("address", "file", "index", "shift", "row_no", "_metadata")


@pytest.fixture
def texts() -> list[str | None]:
    random = Random(0)
    return [None, *(generate_text(random, random.randrange(5, 60)) for _ in range(600))]


@pytest.fixture
def store(spark, tmp_path):
    """Return a helper that round-trips texts in ID order through multiple files and row groups."""

    def write_and_read(texts, file_format="parquet"):
        docs = documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
        docs = docs.withColumns(
            {name: lit(name) for name in CLASHING_COLUMNS}
        ).coalesce(1)
        writer = docs.sortWithinPartitions("doc_id").write.option(
            "maxRecordsPerFile", 250
        )
        writer.option("parquet.block.size", 4096).save(f"{tmp_path}/docs", file_format)
        return spark.read.load(f"{tmp_path}/docs", file_format, docs.schema)

    return write_and_read


def test_distinct_texts_need_no_shuffle_even_if_file_splits_change(
    store, texts, configure
):
    docs = store(texts)
    assigned = assign_shards(docs, 7, order=None)
    expected = assign_shards(docs, 7)
    configure("spark.sql.files.maxPartitionBytes", 8192)
    assert "partitioning" not in get_physical_plan(assigned)
    assert assigned.dtypes == expected.dtypes and collect_sorted(
        assigned
    ) == collect_sorted(expected)


def test_handles_file_list_too_large_to_broadcast(store, texts, monkeypatch, configure):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = store(texts)
    assert collect_sorted(assign_shards(docs, 7, order=None)) == collect_sorted(
        assign_shards(docs, 7)
    )


@pytest.mark.parametrize(
    "read",
    [
        lambda store, texts: store([*texts, texts[3], ""]),
        lambda store, texts: store(texts).filter("doc_id % 5 > 0"),
        lambda store, texts: store(texts).withColumn(
            "lang", explode(lit(["en", "en"]))
        ),
        lambda store, texts: store(texts, "json"),
        lambda store, texts: store([]),
    ],
    ids=["copies apart", "gaps", "one address twice", "not parquet", "empty"],
)
def test_falls_back_when_rows_cannot_be_numbered_by_file_offset(store, texts, read):
    docs = read(store, texts)
    assert collect_sorted(assign_shards(docs, 7, order=None)) == collect_sorted(
        assign_shards(docs, 7)
    )
