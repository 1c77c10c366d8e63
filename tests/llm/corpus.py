"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_DDL = "doc_id long, text string, source string"

# Names that the operators use for temporary columns, and names that need quoting.
CLASHING_COLUMNS = (
    "row_key digest rank draw words lines offset stream _given_0 _range a.b `q`".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "naïve café 😀 \x00 日本語",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words that contain no digits."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) rows. Trailing values may be omitted."""
    return make_df(spark, DOCUMENT_DDL, rows)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS`, a map column, and columns named after an operator's outputs."""
    extra_columns = [
        lit(f"own {name}").alias(name) for name in (*CLASHING_COLUMNS, *output_columns)
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("meta"))


def assert_clashing_columns_survive(rows: Sequence) -> None:
    assert rows
    for row in rows:
        assert [row[name] for name in CLASHING_COLUMNS] == [
            f"own {name}" for name in CLASHING_COLUMNS
        ]
        assert row["meta"] == {"k": 1}
        assert len({name.lower() for name in row.asDict()}) == len(row)
