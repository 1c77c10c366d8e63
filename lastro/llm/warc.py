"""Store web pages in deduplicated WARC archives, with a capture index sorted by URL and time.

A store has three subdirectories. `archives` contains the compressed WARC files. `index` has one
row per record, globally sorted by URL and time. `ranges` has one row per index file, with the
state needed to continue a URL's history across file boundaries, and is written last.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lag,
    length,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.llm import warc_records
from lastro.llm.frames import AliasedFrame, broadcast_if_small, join_wide_rows
from lastro.llm.run_merge import merge_runs
from lastro.operators.keyed import lookup
from lastro.session import intermediates, saved
from lastro.sources.filesystem import escape_glob

# Timestamp used for captures with no fetch time.
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1)

_CAPTURE_SCHEMA = """url_key string, captured_at timestamp_ntz, page_id long, url string, record_id string,
    record_type string, payload_digest string, payload_bytes long, response_id string,
    archive string, offset long, length long"""
_RANGE_POSITION_SCHEMA = (
    "key_range int, place long, first_place long, previous_digest string"
)
_RANGE_SCHEMA = "key_range int, base long, history_start long, digest_before string"

_PAYLOADS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcStore:
    """A directory of WARC archives and their capture index."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        archive_bytes: int = 32 << 20,
        captures_per_range: int = 200_000,
    ) -> None:
        """Write a record for each row of `page_id`, `url` and `html`, then index the archives.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets
        the response record and the others get revisit records. Null ids sort last, and ties are
        broken by row hash. Duplicate rows produce duplicate records. Null html is treated as empty,
        a null or empty URL becomes about:blank, and the optional `fetched_at` defaults to
        `DEFAULT_CAPTURE_TIME` when missing or null.

        Archives roll over after reaching `archive_bytes`, so a large page is never split. Other
        columns are ignored, and empty input creates an empty store. The directory must not already
        contain a store.
        """
        with intermediates(self.spark):
            captures = _with_original_captures(
                _pages_to_captures(pages), min_revisit_bytes
            )
            archives = captures.mapInArrow(
                partial(_build_archives, size=archive_bytes), "bytes binary"
            )
            # Spark's text writer preserves raw bytes and commits each task once on any file system.
            writer = archives.select(col("bytes").cast("string")).write
            writer.option("maxRecordsPerFile", 1).text(
                f"{self.path}/archives", "none", "\0"
            )

            runs = saved(
                self._scan(_build_sorted_runs, f"{_CAPTURE_SCHEMA}, sort_key binary")
            )
            merged = merge_runs(runs, "sort_key", captures_per_range).drop("sort_key")
            index = merged.mapInArrow(
                _add_capture_history, f"{_CAPTURE_SCHEMA}, {_RANGE_POSITION_SCHEMA}"
            )
            index.write.parquet(f"{self.path}/index", compression="zstd")
        _compute_range_start_state(self._index()).write.parquet(f"{self.path}/ranges")

    def captures(self) -> DataFrame:
        """Return all indexed captures, with `refers_to` set to the original page id for revisits.

        `position` is the 0-based rank by URL key, time and page id. `capture_no` is the 1-based
        capture number within a URL key. `changed` flags a payload that differs from the previous
        capture's, and is null for the first. `archive`, `offset` and `length` locate the record.
        """
        index = self._index()
        is_revisit = col("record_type") == "revisit"
        responses = index.where(~is_revisit).selectExpr(
            "response_id", "page_id AS refers_to"
        )
        revisited_ids = index.where(is_revisit).select("response_id").distinct()
        originals = broadcast_if_small(
            join_wide_rows(responses, revisited_ids, "response_id")
        )
        resolved = lookup(self._histories(), originals, ["response_id"])
        return resolved.withColumn("refers_to", when(is_revisit, col("refers_to")))

    def history(self, url: str) -> DataFrame:
        """Return the captures of the canonicalized URL, oldest first, skipping other key ranges."""
        key = warc_records.to_surt_key(warc_records.escape_target_uri(url.encode()))
        return self._histories().where(col("url_key") == key).orderBy("position")

    def pages(self) -> DataFrame:
        """Return the page_id, url, captured_at and html of every record, including revisits."""
        payloads = self._scan(_extract_payloads, "response_id string, payload binary")
        with_payloads = lookup(
            self._index(), payloads.dropDuplicates(["response_id"]), ["response_id"]
        )
        return with_payloads.selectExpr(
            "page_id", "url", "captured_at", "string(payload) AS html"
        )

    def _histories(self) -> DataFrame:
        # Safe to broadcast: the ranges table has one small row per index file.
        joined = self._index().join(
            broadcast(self._table("ranges", _RANGE_SCHEMA)), "key_range"
        )
        base = col("base")
        local_pos = col("place")
        first_pos = col("first_place")
        history_start = coalesce(
            when(first_pos == 0, col("history_start")), base + first_pos
        )
        prev_digest = when(local_pos == 0, col("digest_before")).otherwise(
            col("previous_digest")
        )
        return joined.select(
            (base + local_pos).alias("position"),
            *StructType.fromDDL(_CAPTURE_SCHEMA).names,
            (base + local_pos - history_start + 1).alias("capture_no"),
            (col("payload_digest") != prev_digest).alias("changed"),
        )

    def _index(self) -> DataFrame:
        return self._table("index", f"{_CAPTURE_SCHEMA}, {_RANGE_POSITION_SCHEMA}")

    def _table(self, name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            escape_glob(f"{self.path}/{name}")
        )

    def _scan(self, read_fn: Callable, schema_ddl: str) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(
            escape_glob(f"{self.path}/archives")
        )
        archives = files.select(col("_metadata.file_name").alias("archive"), "content")
        schema = StructType.fromDDL(schema_ddl)
        return archives.mapInArrow(
            partial(read_fn, schema=to_arrow_schema(schema)), schema
        )


def _pages_to_captures(pages: DataFrame) -> DataFrame:
    source = AliasedFrame(pages)
    fetched_at = source["fetched_at"] if "fetched_at" in pages.columns else lit(None)
    if source.rows.select(fetched_at).dtypes[0][1] != "timestamp":
        fetched_at = fetched_at.cast("string").try_cast("timestamp_ntz")
    payload = coalesce(source["html"].cast("string"), lit("")).cast("binary")
    captures = source.rows.select(
        source["page_id"].cast("long").alias("page_id"),
        source["url"].cast("string").cast("binary").alias("url"),
        fetched_at.alias("fetched_at"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    def to_string_or_empty(name: str) -> Column:
        return coalesce(col(name).cast("string"), lit(""))

    composite_key = concat_ws(
        "|", *map(to_string_or_empty, ("page_id", "fetched_at", "digest", "url"))
    )
    return captures.withColumn("key", substring(sha2(composite_key, 256), 1, 32))


def _with_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Join each duplicated payload to its original capture. Only narrow rows are aggregated."""
    rank = struct(col("page_id").isNull(), "page_id", "key", "url", "fetched_at")
    by_digest = captures.where(length("payload") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(F.min(rank).alias("first"), count("*").alias("n")).where(
        "n > 1"
    )
    original_exprs = (
        f"first.{name} AS first_{name}" for name in ("key", "url", "fetched_at")
    )
    originals = saved(duplicates.selectExpr("digest", *original_exprs))
    return lookup(captures, broadcast_if_small(originals), ["digest"])


def _compute_range_start_state(index: DataFrame) -> DataFrame:
    """Compute each range's global offset and any URL history carried over from earlier ranges."""
    range_stats = index.groupBy("key_range").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        F.max("first_place").alias("last_start"),
        max_by("payload_digest", "place").alias("last_digest"),
    )
    range_window = Window.orderBy("key_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = range_stats.withColumns(
        {
            "base": coalesce(F.sum("size").over(preceding_window), lit(0)),
            "continues": col("first_key").eqNullSafe(
                lag("last_key").over(range_window)
            ),
        }
    )
    last_history_start = expr(
        "IF(last_start > 0 OR NOT continues, base + last_start, NULL)"
    )
    return with_offsets.select(
        "key_range",
        "base",
        when(col("continues"), F.max(last_history_start).over(preceding_window)).alias(
            "history_start"
        ),
        when(col("continues"), lag("last_digest").over(range_window)).alias(
            "digest_before"
        ),
    )


def _format_record_id(key: str) -> str:
    return f"<{uuid.UUID(key, version=4).urn}>"


def _format_warc_date(timestamp: datetime | None) -> str:
    if timestamp and timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return (timestamp or DEFAULT_CAPTURE_TIME).isoformat(timespec="microseconds") + "Z"


def _serialize_record(page: dict) -> bytes:
    is_revisit = page["first_key"] not in (None, page["key"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["key"]),
        "WARC-Date": _format_warc_date(page["fetched_at"]),
        "WARC-Target-URI": warc_records.escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": warc_records.HTTP_RESPONSE,
    }
    http_header = warc_records.build_http_header(len(page["payload"]))
    if not is_revisit:
        return warc_records.serialize_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_record_id(page["first_key"]),
        "WARC-Refers-To-Target-URI": warc_records.escape_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": _format_warc_date(page["first_fetched_at"]),
    }
    return warc_records.serialize_record(fields | revisit_fields, http_header)


def _build_archives(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for page in (page for batch in batches for page in batch.to_pylist()):
        records.append(_serialize_record(page))
        buffered_bytes += len(records[-1])
        if buffered_bytes >= size:
            yield _finalize_archive(records)
            records, buffered_bytes = [], 0
    if records:
        yield _finalize_archive(records)


def _finalize_archive(records: list[bytes]) -> pa.RecordBatch:
    """Build an archive with a record-count trailer so that truncation can be detected."""
    body = b"".join(records)
    fields = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "Content-Type": "application/warc-fields",
    }
    trailer = warc_records.serialize_record(fields, _encode_record_count(len(records)))
    # A small gzip member ends in a zero byte, which the writer restores as its line separator.
    return pa.record_batch({"bytes": [body + trailer.removesuffix(b"\0")]})


def _encode_record_count(n_records: int) -> bytes:
    return f"records: {n_records}\r\n".encode()


def _iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield one iterator per archive over its captures in write order."""
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            yield _read_archive(name, memoryview(content.as_buffer()))


def _read_archive(name: str, content: memoryview) -> Iterator[dict]:
    n_records, trailer = 0, None
    try:
        for record in warc_records.parse_records(content):
            if record.fields["WARC-Type"] == "metadata":
                trailer = record.block
            else:
                n_records += 1
                yield _parse_capture(record, name)
        if trailer != _encode_record_count(n_records):
            raise ValueError("Records are missing")
    except ValueError as error:
        raise ValueError(f"The archive {name} is unsound. {error}") from error


def _parse_capture(record: warc_records.WarcRecord, archive: str) -> dict:
    fields = record.fields
    payload_bytes, payload = warc_records.parse_http_block(record.block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response":
        if (len(payload), hashlib.sha256(payload).hexdigest()) != (
            payload_bytes,
            digest,
        ):
            raise ValueError(
                f"The payload at byte {record.offset} does not match its header"
            )
    return {
        "url_key": warc_records.to_surt_key(fields["WARC-Target-URI"]),
        "captured_at": datetime.fromisoformat(fields["WARC-Date"].removesuffix("Z")),
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "response_id": fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _sort_key(capture: dict) -> bytes:
    """Build a binary sort key of URL key, time and page id, made unique by the record location."""
    page_key = (
        "~" if capture["page_id"] is None else f"{capture['page_id'] + 2**63:016x}"
    )
    location = f"{capture['offset']:x} {capture['archive']}"
    return f"{capture['url_key']} {_format_warc_date(capture['captured_at'])} {page_key} {location}".encode()


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one sorted run of captures per archive."""
    for captures in _iter_archives(batches):
        run = (
            capture | {"payload": None, "sort_key": _sort_key(capture)}
            for capture in captures
        )
        yield pa.RecordBatch.from_pylist(
            sorted(run, key=itemgetter("sort_key")), schema
        )


def _extract_payloads(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for captures in _iter_archives(batches):
        responses = (
            capture for capture in captures if capture["record_type"] == "response"
        )
        for chunk in batched(responses, _PAYLOADS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _add_capture_history(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each capture's position and its URL's first position and previous digest.

    The input is the sorted captures of one range, and all three values are local to that range.
    """
    position = 0
    first_position = 0
    prev_key = None
    prev_digest = None
    for batch in batches:
        history_rows = []
        for key, digest in zip(
            batch["url_key"].to_pylist(), batch["payload_digest"].to_pylist()
        ):
            if key != prev_key:
                first_position, prev_digest = position, None
            history_rows.append((position, first_position, prev_digest))
            position = position + 1
            prev_key = key
            prev_digest = digest
        positions, first_positions, prev_digests = zip(*history_rows)
        batch = batch.append_column("place", pa.array(positions))
        batch = batch.append_column("first_place", pa.array(first_positions))
        yield batch.append_column(
            "previous_digest", pa.array(prev_digests, pa.string())
        )
