"""Extract the main text of web pages by minimum-cut labelling of their blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from lastro.llm.batches import map_texts
from lastro.llm.block_classifier import (
    DEFAULT_WEIGHTS,
    label_blocks,
    fit_logistic_regression,
)
from lastro.llm.frames import AliasedFrame
from lastro.llm.min_cut import find_source_side
from lastro.llm.page_graph import PageGraph

SMOOTHNESS = 1.5
RIDGE = 1.0

# Scale factor for converting log-odds to integer capacities.
_RESOLUTION = 100


def extract_main_text(
    pages: DataFrame,
    smoothness: float = SMOOTHNESS,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Replace each page's `html` with its article `text`, n_chars, n_blocks and n_kept_blocks.

    Pages are parsed into blocks. A classifier with the given `weights` scores each block's log-odds
    of being content, which become the terminal capacities. Adjacent and sibling blocks are connected
    by edges of up to `smoothness` log-odds. A minimum cut then keeps an isolated link between
    paragraphs and drops an isolated phrase between links. The kept blocks are joined with single
    spaces. This runs in one pass without a shuffle, and each page is processed independently.

    Returns one row per input row, including duplicates. Null, empty or article-free HTML produces
    empty text, and malformed or very long HTML is parsed in full. A block is dropped if both labels
    have the same cost. Other columns pass through, including nulls, unless an output column has
    the same name. Empty input returns no rows.
    """
    source = AliasedFrame(pages)
    passthrough = source.without("html")

    def extract_batch(html_batch: pa.Array) -> list[tuple]:
        graphs = map(PageGraph, html_batch.to_pylist())
        cuts = (
            (graph.texts, classify_content_blocks(graph, smoothness, weights))
            for graph in graphs
        )
        return list(
            zip(*((" ".join(compress(*cut)), len(cut[1]), sum(cut[1])) for cut in cuts))
        )

    html = source.rows.select(
        *passthrough.rows.columns, _to_valid_utf8(source["html"]).alias("text")
    )
    extracted = map_texts(
        html, extract_batch, "article string, n_blocks int, n_kept_blocks int"
    )
    outputs = {"text": col("article"), "n_chars": length("article").cast("long")}
    return passthrough.restore(
        extracted.withColumns(outputs), *outputs, "n_blocks", "n_kept_blocks"
    )


def classify_content_blocks(
    graph: PageGraph, smoothness: float, weights: Mapping[str, float]
) -> list[bool]:
    """Return a boolean mask of the page's blocks on the content side of the minimum cut."""
    log_odds = (
        sum(weights.get(name, 0.0) for name in features)
        for features in graph.features()
    )
    edges = (
        (u, v, round(affinity * smoothness * _RESOLUTION))
        for u, v, affinity in graph.edges()
    )
    return find_source_side([round(score * _RESOLUTION) for score in log_odds], edges)


def fit_weights(
    pages: DataFrame, n_pages: int = 20_000, ridge: float = RIDGE
) -> dict[str, float]:
    """Train the classifier on pages with `html` and a ground-truth plain-text `article`.

    Larger inputs are sampled by hash to about `n_pages`. Pages are deduplicated, and nulls are
    treated as empty strings. Only the counts per distinct feature set are collected to the driver.
    """
    source = AliasedFrame(pages)
    labelled = source.rows.select(
        *(_to_valid_utf8(source[c]).alias(c) for c in ("html", "article"))
    )
    is_sampled = pmod(xxhash64("html", "article"), lit(max(pages.count(), 1))) < n_pages
    sample = labelled.filter(is_sampled).distinct()
    blocks = sample.mapInArrow(
        _build_training_examples, "features array<string>, is_content boolean"
    )
    examples = blocks.groupBy("features").agg(count("*"), count_if("is_content"))
    return fit_logistic_regression(sorted(examples.collect()), ridge)


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for page in batch.to_pylist():
            graph = PageGraph(page["html"])
            features += map(sorted, graph.features())
            labels += label_blocks(graph.texts, page["article"])
        columns = [
            pa.array(features, pa.list_(pa.string())),
            pa.array(labels, pa.bool_()),
        ]
        yield pa.record_batch(columns, ["features", "is_content"])
