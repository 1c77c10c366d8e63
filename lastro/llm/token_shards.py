"""Grammar-compressed shards of tokenised documents, with random access by token position.

A store is a directory with two Parquet tables. Each row of `shards` holds consecutive documents:
their ids and token counts, and the Re-Pair grammar of their tokens with bit-packed symbols. `parts`
has one row per shard file, with the position of its first token, and is written last.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.llm.batches import counts_to_offsets, iter_chunks
from lastro.llm.encoding import create_encoder
from lastro.llm.frames import AliasedFrame
from lastro.llm.grammar import Grammar, re_pair
from lastro.sources.filesystem import escape_glob

_SHARD_SCHEMA = """start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    n_terminals long, length long, rules binary, rule_lengths binary, sequence binary"""
_GRAMMAR_COLUMNS = ("n_terminals", "length", "rules", "rule_lengths", "sequence")

# Each row is megabytes in size, so the writer must check its buffer sizes after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for a directory of token shards."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_bytes: int = 4 << 20,
    ) -> None:
        """Tokenise each `text` in full, append `end_id`, and write in ascending `doc_id` order.

        A shard holds up to about `shard_bytes` of text, or more to avoid splitting a long document.
        Null texts are treated as empty and produce only `end_id`. Null ids sort last, ties on id
        are broken by a hash of the text, and duplicate rows are kept. Other columns are ignored,
        and empty input creates an empty store. The directory must not already contain a store.
        `tokenizer_file` only needs to exist on the driver.
        """
        aliased = AliasedFrame(docs)
        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
        text = make_valid_utf8(aliased.text).alias("text")
        texts = aliased.rows.select(aliased.doc_id.alias("doc_id"), text)
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        compress = partial(
            _compress,
            tokenizer=self.spark.sparkContext.broadcast({"definition": definition}),
            end_id=end_id,
            shard_bytes=shard_bytes,
            schema=to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA)),
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = sorted_texts.mapInArrow(compress, _SHARD_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
        shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{self.path}/shards", compression="none"
        )

        # One row per file is small enough for a single-partition window and a broadcast join.
        part_sizes = self._shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_end = F.sum("size").over(Window.orderBy("part"))
        parts = part_sizes.withColumns(
            {"part_start": part_end - col("size"), "part_end": part_end}
        )
        parts.drop("size").write.parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Decode all documents to doc_id, start, n_tokens and `ids` (little-endian 32-bit ints)."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self.shards().mapInArrow(_decode_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return (position, token_id) for positions in [start, stop), decoding only that range."""
        overlapping_parts = self._parts().where(
            (col("part_start") < stop) & (col("part_end") > start)
        )
        part_filter = col("part").between(
            *overlapping_parts.agg(F.min("part"), F.max("part")).first()
        )
        shard_filter = (
            part_filter
            & (col("start") < stop)
            & (col("start") + col("n_tokens") > start)
        )
        decode = partial(_decode_range, start=start, stop=stop)
        return (
            self.shards()
            .where(shard_filter)
            .mapInArrow(decode, "position long, token_id long")
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, each with the global position of its first token as `start`."""
        joined = self._shards().join(broadcast(self._parts()), "part")
        return joined.withColumn("start", col("part_start") + col("start_in_part"))

    def _shards(self) -> DataFrame:
        return self._read("shards", f"{_SHARD_SCHEMA}, part int")

    def _parts(self) -> DataFrame:
        return self._read("parts", "part int, part_start long, part_end long")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{table}")
        )


def _compress(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task, so the tokenizer should not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers cache broadcast values across tasks, so this job's tasks reuse one encoder per worker.
    cache = tokenizer.value
    if "encoder" not in cache:
        cache["encoder"] = create_encoder(cache["definition"])
    n_terminals = max(cache["encoder"].n_ids, end_id + 1)

    start = 0
    for docs in (
        chunk for batch in batches for chunk in iter_chunks(batch, shard_bytes)
    ):
        ids, counts = cache["encoder"].encode(docs["text"])
        ids = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
        grammar = re_pair(ids, n_terminals).packed()
        row = (
            start,
            len(ids),
            docs["doc_id"].to_pylist(),
            counts + 1,
            n_terminals,
            *grammar,
        )
        yield pa.record_batch([[value] for value in row], schema=schema)
        start += len(ids)


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            (shard,) = batch.slice(i, 1).to_pylist()
            yield shard, Grammar.unpacked(*map(shard.get, _GRAMMAR_COLUMNS))


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        doc_offsets = counts_to_offsets(np.array(shard["doc_lengths"]))
        ids = grammar.expand(0, shard["n_tokens"])
        buffers = [
            None,
            pa.py_buffer((4 * doc_offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(doc_offsets) - 1, buffers
                ),
            }
        )


def _decode_range(
    batches: Iterable[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_grammars(batches):
        first_position = max(start, shard["start"])
        ids = grammar.expand(
            first_position - shard["start"], stop - shard["start"]
        ).astype(np.int64)
        yield pa.record_batch(
            {"position": first_position + np.arange(len(ids)), "token_id": ids}
        )
