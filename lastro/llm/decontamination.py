"""Benchmark decontamination by greedy string tiling, which tolerates reordering and insertions.

1. Every n-gram of `min_match` tokens is a seed. Document seeds are prefiltered with a size-bounded
   Bloom filter built from the benchmark, then joined with the item seeds.
2. Tiles consist of shared seeds, so an item's seed coverage is an upper bound on its tile coverage.
   Only document-item pairs whose bound reaches the threshold become candidates.
3. Candidates are tiled on their full texts, and item coverage is compared with the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from lastro.llm.batches import (
    counts_to_offsets,
    build_hash_list_array,
    map_texts,
    iter_chunks,
)
from lastro.llm.frames import (
    AliasedFrame,
    join_wide_rows,
    text_digest,
    with_prefix_sums,
)
from lastro.llm.tiling import greedy_string_tiling
from lastro.llm.words import RollingHash, TokenizedTexts
from lastro.operators.keyed import lookup
from lastro.session import saved

# The Bloom filter uses 64-bit cells and is capped at 32 MiB. Saturation only adds false positives.
_MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_SEED = 4
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)

_SEEDS_SCHEMA = "n_tokens long, seeds array<long>"
_TILES_TYPE = "array<struct<item_start:long,doc_start:long,length:long>>"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    common_seed_items: int = 64,
) -> DataFrame:
    """Flag documents whose `text` contains a benchmark item (item_id, text).

    Tokens are lowercase alphanumeric runs. A document is `contaminated` if tiles of at least
    `min_match` tokens cover at least `min_coverage` of an item's tokens. `n_items` counts such
    items. item_id, coverage and `tiles` (in token offsets) describe the highest-coverage match,
    with ties broken by lowest id, and are null for clean documents. A seed found in more than
    `common_seed_items` items, e.g. from a shared template, is joined at most once per template
    instead of once per item. This optimization does not affect results.

    Texts are not truncated. Null or empty documents are clean, and items with fewer than
    `min_match` tokens never match. Items are deduplicated by text, keeping the lowest id. Ids may
    be null. Every row of `docs` is returned, and duplicate texts are tiled once. Other columns
    pass through unless a result column has the same name. An empty benchmark flags nothing, and
    an empty `docs` yields no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be at least 1, and min_coverage lie in (0, 1]")
    doc_frame = AliasedFrame(docs)
    benchmark_frame = AliasedFrame(benchmark)
    items = benchmark_frame.rows.groupBy(
        text_digest(benchmark_frame.text).alias("item")
    ).agg(
        F.min(benchmark_frame["item_id"]).alias("item_id"),
        F.max(make_valid_utf8(benchmark_frame.text)).alias("item_text"),
    )
    items = saved(items)
    rows = doc_frame.rows.withColumn("digest", text_digest(doc_frame.text))
    texts = rows.select("digest", make_valid_utf8(doc_frame.text).alias("text"))

    candidates = _promising_pairs(
        texts, items, min_match, min_coverage, common_seed_items
    )
    text_pairs = join_wide_rows(texts, candidates, "digest").join(
        items.drop("item_id"), "item"
    )
    tiled = text_pairs.mapInArrow(
        partial(_tile_pairs, min_match=min_match),
        f"digest binary, item binary, n_items long, coverage double, tiles {_TILES_TYPE}",
    )
    matches = tiled.filter(col("coverage") >= min_coverage).join(
        items.drop("item_text"), "item"
    )
    sort_key = struct(-col("coverage"), isnull("item_id"), "item_id", "item")
    leaks = matches.groupBy("digest").agg(
        F.sum("n_items").alias("n_items"),
        min_by(struct("item_id", "coverage", "tiles"), sort_key).alias("best"),
    )

    results = {
        "contaminated": col("best").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        **{name: col("best")[name] for name in ("item_id", "coverage", "tiles")},
    }
    return doc_frame.restore(
        rows.join(saved(leaks), "digest", "left").withColumns(results), *results
    )


def _promising_pairs(
    texts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    common_seed_items: int,
) -> DataFrame:
    """Return candidate (digest, item) pairs by seed coverage, each representing `n_items` items."""

    def reaches_threshold(starts: Column) -> Column:
        covered = flatten(
            transform(starts, lambda pos: sequence(pos, pos + min_match - 1))
        )
        return size(array_distinct(covered)) / col("n_tokens") >= min_coverage

    item_texts = items.select("item", col("item_text").alias("text"))
    seeds = saved(
        map_texts(item_texts, partial(_extract_seeds, width=min_match), _SEEDS_SCHEMA)
        .select("item", "n_tokens", posexplode("seeds").alias("start", "seed"))
        .groupBy("item", "n_tokens", "seed")
        .agg(collect_list("start").alias("starts"))
    )

    # Assume an item's common seeds are present, and require a match on at least one rare seed.
    # If the common seeds alone reach the threshold, also join them as a template pseudo-item.
    seed_flags = seeds.groupBy("seed").agg(
        (count("*") > common_seed_items).alias("is_common")
    )
    flagged_seeds = lookup(seeds, seed_flags, ["seed"])
    common = flagged_seeds.filter("is_common")
    rare = flagged_seeds.filter("NOT is_common")
    signature = struct("n_tokens", sort_array(collect_list(struct("seed", "starts"))))
    assumed_hits = saved(
        common.groupBy("item", "n_tokens").agg(
            flatten(collect_list("starts")).alias("granted"),
            text_digest(to_json(signature)).alias("template"),
        )
    )
    templated = assumed_hits.filter(reaches_threshold(col("granted"))).select(
        "item", "template"
    )
    templates = common.join(templated, "item").withColumn("item", col("template"))
    seed_index = rare.select(seeds.columns).union(
        templates.select(seeds.columns).distinct()
    )

    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    doc_seeds = map_texts(
        texts,
        lambda batch: _extract_seeds(batch, min_match, bloom.value),
        _SEEDS_SCHEMA,
    )
    bloom_hits = doc_seeds.select("digest", explode("seeds").alias("seed")).distinct()
    overlaps = (
        bloom_hits.join(saved(seed_index), "seed")
        .groupBy("digest", "item", "n_tokens")
        .agg(flatten(collect_list("starts")).alias("starts"))
    )
    is_candidate = reaches_threshold(coalesce(concat("starts", "granted"), "starts"))
    candidates = lookup(
        overlaps, assumed_hits.select("item", "granted"), ["item"]
    ).filter(is_candidate)
    pairs = saved(candidates.selectExpr("digest", "item", "1L AS n_items"))
    if templated.isEmpty():
        return pairs
    return saved(
        _resolve_template_items(
            pairs, templated.join(items.select("item", "item_id"), "item")
        )
    )


def _resolve_template_items(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Replace each template in `pairs` with its first item not already paired with the document.

    Unpaired items share only the template with the document, so their tilings would be identical.
    """
    order_by = ["template", "has_no_id", "item_id", "item"]
    members = members.withColumn("has_no_id", isnull("item_id"))
    members = saved(with_prefix_sums(members, order_by, place=lit(1)))
    spans = members.groupBy("template").agg(
        F.min("place").alias("low"), count("*").alias("size")
    )
    paired = pairs.join(members, "item").groupBy("digest", "template")
    unpaired = (
        pairs.selectExpr("digest", "item AS template")
        .join(spans, "template")
        .join(
            paired.agg(collect_list("place").alias("taken")),
            ["digest", "template"],
            "left",
        )
        .withColumn("taken", coalesce("taken", array()))
        .selectExpr(
            "digest",
            "array_min(array_except(sequence(low, low + size(taken)), taken)) AS place",
            "size - size(taken) AS n_items",
        )
    )
    representatives = (
        unpaired.filter("n_items > 0").join(members, "place").select(pairs.columns)
    )
    return representatives.unionByName(
        pairs.join(spans, expr("item = template"), "left_anti")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the seeds.

    A seed's low bits select a cell, and four fields of its high bits select the bits to set.
    """
    n_cells = min(
        1 << (seeds.count() * _CELLS_PER_SEED).bit_length(), _MAX_FILTER_CELLS
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_OFFSETS
    )
    cell_index = col("seed").bitwiseAND(n_cells - 1).alias("cell")
    cell_masks = (
        seeds.groupBy(cell_index).agg(bit_or(expr(mask)).alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _extract_seeds(
    texts: pa.Array, width: int, bloom: np.ndarray | None = None
) -> tuple:
    """Return each text's token count and ordered seeds, filtered by `bloom` if provided."""
    words = TokenizedTexts.folded(texts)
    window_starts, counts = words.windows(width)
    seeds = RollingHash(words.hashes())(window_starts, width)
    offsets = counts_to_offsets(counts)
    if bloom is not None:
        cells = bloom[seeds.view(np.int64) & (len(bloom) - 1)]
        hits = np.flatnonzero(cells != 0)
        for shift in _BLOOM_BIT_OFFSETS:
            hits = hits[cells[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
        seeds = seeds[hits]
        offsets = np.searchsorted(hits, offsets)
    return words.counts, build_hash_list_array(offsets, seeds)


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    def hash_tokens(texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.folded(texts)
        return np.split(words.hashes(), words.bounds[1:-1])

    tile_type = pa.struct(
        [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
    )
    for pairs in (chunk for batch in batches for chunk in iter_chunks(batch)):
        item_tokens = hash_tokens(pairs["item_text"])
        tilings = [
            greedy_string_tiling(*pair, min_match)
            for pair in zip(item_tokens, hash_tokens(pairs["text"]))
        ]
        covered_counts = [sum(length for _, _, length in tiles) for tiles in tilings]
        yield pa.record_batch(
            {
                "digest": pairs["digest"],
                "item": pairs["item"],
                "n_items": pairs["n_items"],
                "coverage": np.divide(
                    covered_counts, [len(tokens) for tokens in item_tokens]
                ),
                "tiles": pa.array(tilings, pa.list_(tile_type)),
            }
        )
