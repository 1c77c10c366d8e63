"""Prefix filtering: exact candidate generation for texts with too much boilerplate for LSH banding.

Sort all n-grams by ascending document frequency (Chaudhuri et al., 2006). If two texts have Jaccard
similarity t, their shared n-grams make up at least a fraction t of each text, and 2t / (1 + t) of
the smaller one. The rarest shared n-gram therefore falls in the prefix of both. Only prefix n-grams
are used as buckets, so boilerplate, which sorts last, generates no candidates. There are no false
negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lastro.llm.batches import map_texts
from lastro.llm.frames import broadcast_if_small
from lastro.llm.minhash import ngram_sets
from lastro.operators.keyed import lookup
from lastro.session import saved

# Tolerance so that floating-point rounding does not drop a pair exactly at the threshold.
_EPSILON = 1e-9


def build_prefix_buckets(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return (node, bucket, hub) rows such that any two similar (node, text) rows share a bucket.

    Each bucket has at least two nodes, and its hub is the minimum node. N-grams that group the same
    nodes map to the same bucket, so the output may contain duplicates. `texts` may also contain
    duplicates: they inflate n-gram frequencies, but any ordering is correct as long as all texts
    use the same one.
    """
    prefix_ngrams = saved(
        _rank_ngrams(texts, n).filter(col("share_left") >= threshold - _EPSILON)
    )
    buckets = prefix_ngrams.groupBy("ngram").agg(
        bit_xor(xxhash64("node")).alias("bucket"),
        F.min("node").alias("hub"),
        count("*").alias("n_nodes"),
        F.max("share_left").alias("most_left"),
    )
    meets_smaller_text_bound = (
        col("most_left") >= 2 * threshold / (1 + threshold) - _EPSILON
    )
    candidates = buckets.filter("n_nodes > 1").filter(meets_smaller_text_bound)
    return lookup(prefix_ngrams, candidates, ["ngram"], "inner").select(
        "node", "bucket", "hub"
    )


def _rank_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """Rank each node's shared n-grams by document frequency.

    `share_left` is the fraction of the node's n-grams at or after this one in rarest-first order.
    """
    ngram_sets_df = map_texts(
        texts, lambda batch: ngram_sets(batch, n), "size long, ngrams array<long>"
    )
    node_ngrams = saved(ngram_sets_df).select(
        "node", "size", explode("ngrams").alias("ngram")
    )
    doc_freqs = saved(
        node_ngrams.groupBy("ngram")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    most_frequent_first = sort_array(collect_set(struct("holders", "ngram")), asc=False)
    return (
        node_ngrams.join(broadcast_if_small(doc_freqs), "ngram")
        .groupBy("node", "size")
        .agg(most_frequent_first.alias("shared"))
        .select("node", "size", posexplode("shared.ngram").alias("place", "ngram"))
        .selectExpr("node", "ngram", "(place + 1) / size AS share_left")
    )
