from __future__ import annotations

import os
from collections.abc import Iterator

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def spread(configure) -> Iterator[None]:
    """Split small shuffles across multiple partitions and Arrow batches to mimic large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 13)


@pytest.fixture
def no_broadcasts(configure, monkeypatch) -> None:
    """Force the code paths used when a join side is too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("lastro.operators.keyed.MAX_BROADCAST_BYTES", -1)
