"""Interleave sources to match target weights using Pfair scheduling. Built-in functions only.

Each source's documents are split into blocks, and the mix is a sequence of slots holding one block
each. Block j (zero-based) of a source with share w is released at slot floor(j / w) and is due
before slot ceil((j + 1) / w). Each slot takes the released block with the earliest deadline. Every
block then meets its deadline, so after any t slots a source's block count differs from t * w by
less than one. Sorting by deadline is not enough: it would schedule a large source's blocks before
their release times.

With integer weights, the schedule repeats with a period equal to their sum. Spark computes one
period, however long, and rows are joined to it to get their slots.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from lastro.llm.deadlines import assign_slots_by_priority
from lastro.llm.frames import AliasedFrame, broadcast_if_small, with_prefix_sums
from lastro.operators.keyed import lookup
from lastro.session import intermediates, saved

# Generate a heavily weighted source's blocks in chunks of this size to spread them across tasks.
BLOCKS_PER_PIECE = 100_000

_INVALID_WEIGHTS_ERROR = "Weights must be whole numbers from 0, one for each source"

Weights = Mapping[str | None, int] | DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 8,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the target_share, block, release, deadline, slot, position and `in_mix` columns.

    `weights` maps each `source` to a non-negative integer, such as {"web": 7, "books": 3}, or is a
    (source, weight) DataFrame of any size. The null source's weight also covers all unlisted
    sources. A block is `block_size` rows, or that many units of the `size` column, such as tokens;
    a row belongs to the block in which it starts. Rows within a source are ordered randomly using
    `seed`. Sort by `position` to get the mixed stream.

    The mix ends at the first slot whose source is exhausted, since the weights cannot be met after
    that. Later rows keep their positions, with `in_mix` false. The weight of a source with no rows
    is ignored. Rows of a source with no weight get no position and are not in the mix.

    Deadline ties go to the source listed first or, for a DataFrame, are broken by descending weight
    and then by name. A size that is null or below 1 counts as 1, text of any length passes through
    unchanged, and duplicate rows each get a position. Other columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """
    if block_size < 1:
        raise ValueError("The block size must be at least 1")
    weights_df = _build_weight_table(docs.sparkSession, weights)
    aliased = AliasedFrame(docs)
    items = aliased.rows.select(
        aliased.row_key,
        aliased["source"].cast("string").alias("source"),
        xxhash64(lit(seed), aliased.doc_id).alias("draw"),
        _size(aliased, size).alias("size"),
        # Allows even duplicates of a single row to be spread across tasks.
        monotonically_increasing_id().alias("copy"),
    )
    source_to_stream = weights_df.selectExpr("stream AS source", "stream")
    items = saved(lookup(items, source_to_stream, ["source"]).drop("source"))

    streams = _rank_streams(items, weights_df)
    period = streams.agg(F.sum("share")).first()[0] or 0
    schedule = _build_period_schedule(streams, period)

    def with_slots(blocks: DataFrame) -> DataFrame:
        joined = lookup(
            blocks.withColumn("turn", expr("block % share")), schedule, ["rank", "turn"]
        )
        return joined.withColumn(
            "slot", expr(f"block DIV share * {period} + period_slot")
        )

    first_missing = streams.withColumn(
        "block", expr(f"(total - 1) DIV {block_size} + 1")
    )
    (end_slot,) = with_slots(first_missing).agg(F.min("slot")).first()

    ranked = lookup(
        items, streams.select("stream", "rank", "share", "start"), ["stream"]
    )
    effective_size = expr("if(rank IS NULL, 0, size)")
    ordered = with_prefix_sums(
        ranked, ["rank", "draw", "row_key", "copy"], offset=effective_size
    )
    with_offsets = ordered.withColumn("offset", col("offset") - col("start"))
    scheduled = with_slots(
        with_offsets.withColumn("block", expr(f"offset DIV {block_size}"))
    )
    return aliased.join_back(
        scheduled.selectExpr(
            "row_key",
            f"coalesce(try_divide(share, {period}), 0) AS target_share",
            "block",
            *_release_and_deadline_exprs(period),
            "slot",
            f"slot * {block_size} + offset % {block_size} AS position",
            f"coalesce(slot < {end_slot or 0}, false) AS in_mix",
        )
    )


def compute_temperature_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    block_size: int = 8,
    size: str | None = None,
) -> DataFrame:
    """Return (source, weight) rows that downsample large sources without oversampling any source.

    A source no larger than the mean is used in full. A source k times the mean size is scaled to
    k ** (1 / temperature) times the mean. The weight is the number of blocks needed for that size.
    Every source gets a weight, including the null source. Duplicate rows are all counted, and
    empty input returns no weights.
    """
    aliased = AliasedFrame(docs)
    source = aliased["source"].cast("string").alias("source")
    sizes = saved(
        aliased.rows.groupBy(source).agg(F.sum(_size(aliased, size)).alias("size"))
    )
    mean = lit(sizes.agg(avg("size")).first()[0]).cast("double")
    scaled_size = ceil(mean * F.pow(col("size") / mean, 1 / temperature))
    target_sizes = sizes.withColumn("wanted", least("size", scaled_size))
    return target_sizes.selectExpr(
        "source", f"(wanted - 1) DIV {block_size} + 1 AS weight"
    )


def _size(aliased: AliasedFrame, size: str | None) -> Column:
    return (greatest(aliased[size], lit(1)) if size else lit(1)).cast("long")


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate weights and return `stream` (source), `share` (weight) and `tier` (tie-breaker)."""
    if isinstance(weights, DataFrame):
        is_valid = expr(
            "count(*) = 1 AND every(coalesce(weight >= 0 AND weight % 1 = 0, false))"
        )
        if (
            not weights.groupBy("source")
            .agg(is_valid.alias("ok"))
            .filter("NOT ok")
            .isEmpty()
        ):
            raise ValueError(_INVALID_WEIGHTS_ERROR)
        weights_df = weights.selectExpr("source", "weight", "-weight AS tier")
    else:
        if any(weight < 0 or weight % 1 for weight in weights.values()):
            raise ValueError(_INVALID_WEIGHTS_ERROR)
        columns = {
            "source": pa.array(list(weights), pa.string()),
            "weight": pa.array(
                [int(weight) for weight in weights.values()], pa.int64()
            ),
            "tier": pa.array(range(len(weights)), pa.int64()),
        }
        weights_df = spark.createDataFrame(pa.table(columns))
    return weights_df.selectExpr(
        "string(source) AS stream", "bigint(weight) AS share", "tier"
    )


def _rank_streams(items: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return the `total` size, `rank` and `start` offset of each non-empty, weighted stream."""
    totals = items.groupBy("stream").agg(F.sum("size").alias("total"))
    active = lookup(totals, weights_df.filter("share > 0"), ["stream"], "inner")
    return saved(
        with_prefix_sums(active, ["tier", "stream"], rank=lit(1), start=col("total"))
    )


def _release_and_deadline_exprs(period: int) -> list[str]:
    # Use a decimal because the block index times the period can overflow 64 bits.
    decimal_period = f"CAST({period} AS DECIMAL(18))"
    return [
        f"block * {decimal_period} DIV share AS release",
        f"((block + 1) * {decimal_period} + share - 1) DIV share AS deadline",
    ]


def _build_period_schedule(streams: DataFrame, period: int) -> DataFrame:
    """Build one period of the schedule, mapping each source `rank` and `turn` to `period_slot`."""
    starts_expr = f"explode(sequence(0, share - 1, {BLOCKS_PER_PIECE})) AS first"
    blocks_expr = f"explode(sequence(first, least(first + {BLOCKS_PER_PIECE}, share) - 1)) AS block"
    n_partitions = streams.sparkSession.sparkContext.defaultParallelism
    chunks = streams.selectExpr("rank", "share", starts_expr).repartition(
        n_partitions, "rank", "first"
    )
    blocks = chunks.selectExpr("rank", "share", blocks_expr)
    with_deadlines = blocks.selectExpr(
        "rank", "block", *_release_and_deadline_exprs(period)
    )
    with intermediates(streams.sparkSession) as keep:
        ranked = saved(
            with_prefix_sums(with_deadlines, ["deadline", "rank"], urgency=lit(1))
        )
        assigned = ranked.join(assign_slots_by_priority(ranked, period), "urgency")
        schedule = keep(
            assigned.selectExpr("rank", "block AS turn", "slot AS period_slot")
        )
    return broadcast_if_small(schedule)
