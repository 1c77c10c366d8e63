"""Queries that run each corpus operator with production settings on the tables in a directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
)

from lastro.llm.decontamination import flag_contamination
from lastro.llm.host_quality import filter_documents, compute_text_metrics
from lastro.llm.jaccard_join import cluster_near_duplicates
from lastro.llm.line_templates import drop_template_lines
from lastro.llm.main_text import extract_main_text
from lastro.llm.mixing import mix_sources, compute_temperature_weights
from lastro.llm.repeated_passages import remove_repeated_passages
from lastro.llm.sharding import assign_shards
from lastro.llm.token_shards import TokenStore
from lastro.llm.warc import WarcStore
from lastro.llm.whitening import fit_whitening, identity_error
from lastro.llm.words import WORD_PATTERN
from lastro.session import saved, new_work_path
from lastro.sources.filesystem import escape_glob

N_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
N_COMPONENTS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return filter_documents(compute_text_metrics(docs).drop("text")).drop("source")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token IDs, read them back and return their checksums."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    store = TokenStore(spark, new_work_path(spark, "tokens"))
    store.write(
        _read_texts(spark, data_dir),
        os.path.join(resolved_dir, TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a document manifest with shards balanced by bytes and identical texts co-located."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    assigned = assign_shards(
        _read_texts(spark, data_dir).withColumn("text_crc32", checksum), N_SHARDS
    )
    return assigned.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "CAST(NULL AS INT) AS grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and source share in a mix that downsamples large sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate earlier passages and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    remaining_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item with highest coverage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across the corpus."""
    return drop_template_lines(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each record with its index position."""
    store = WarcStore(spark, new_work_path(spark, "warc"))
    store.write(read_table(spark, data_dir, "pages"))
    return store.captures().select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_no", "changed"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the leading principal components, scaled to unit variance.

    `deviation` grows quadratically with the number of vectors and is null if it overflows a long.
    `exact_deviation` always holds the full value as a string.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, N_COMPONENTS)
    whitened = saved(model.apply(vectors).drop("embedding"))
    covariance_error = identity_error(whitened, len(model.explained))
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(covariance_error).alias("identity_error"),
        col("deviation").cast("string").alias("exact_deviation"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
