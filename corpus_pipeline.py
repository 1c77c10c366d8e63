"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its output is persisted to shared storage, so an executor failure recomputes at most one stage.
Intermediate tables are cleaned up after each stage; a completed run leaves only the final output.

All stages accept nulls in any column, empty and very long texts, duplicate rows and empty tables,
as documented by their operators. Columns outside the `documents` schema pass through regardless
of name, except that the last stage overwrites size, shard and slot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lastro.llm.decontamination import flag_contamination
from lastro.llm.frames import AliasedFrame
from lastro.llm.host_quality import filter_documents, compute_text_metrics
from lastro.llm.jaccard_join import drop_near_duplicates
from lastro.llm.mixing import mix_sources, compute_temperature_weights
from lastro.llm.queries import N_SHARDS, read_table
from lastro.llm.sharding import assign_shards
from lastro.session import intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and all documents from rejected hosts."""
    aliased = AliasedFrame(docs, keep=("text", "source"))
    return aliased.restore(
        filter_documents(compute_text_metrics(aliased.rows)).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    See `drop_near_duplicates` for the handling of null texts, empty texts and duplicate rows.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep null and empty texts."""
    aliased = AliasedFrame(docs, keep=("text",))
    flagged = flag_contamination(aliased.rows, read_table(spark, sf_dir, "benchmark"))
    return aliased.restore(flagged.filter("NOT contaminated"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling the large ones.

    A `temperature` of 1 keeps every row. Text is ignored, and null counts as a separate source.
    """
    aliased = AliasedFrame(docs, keep=("doc_id", "source"))
    mixed = mix_sources(aliased.rows, compute_temperature_weights(docs, temperature))
    return aliased.restore(mixed.filter("in_mix").orderBy("position"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards in stored order, so each shard preserves the source mix.

    Identical texts go to the same shard, and null text is treated as empty.
    """
    return assign_shards(docs, N_SHARDS, order=None)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, **options: Mapping[str, object]) -> DataFrame:
    """Return the documents in `sf_dir` that pass all stages, with their size, shard and slot.

    `options` maps stage names to keyword arguments, e.g. `source_mix={"temperature": 1}`.
    """
    if unknown := options.keys() - dict(STAGES).keys():
        raise ValueError(f"There is no stage {', '.join(sorted(unknown))}")
    docs = read_table(spark, sf_dir, "documents")
    with intermediates(spark) as persist_output:
        for name, stage in STAGES:
            with intermediates(spark) as persist_intermediate:
                persist = (
                    persist_output if name == STAGES[-1][0] else persist_intermediate
                )
                docs = persist(stage(spark, docs, sf_dir, **options.get(name, {})))
    return docs
