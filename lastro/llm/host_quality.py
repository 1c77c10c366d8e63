"""Document- and host-level quality filtering using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    trim,
    var_samp,
)

from lastro.llm.frames import AliasedFrame
from lastro.llm.words import WORD_PATTERN
from lastro.operators.keyed import lookup
from lastro.operators.validation import with_pushdown_barrier
from lastro.session import saved

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_HOST_IN_URL = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)

# Find repeated trigrams in `words`. Sorting integer keys (hash << 32 | position) is far cheaper
# than sorting strings, so only trigrams that share a hash are materialized and compared as text.
_REPETITION_EXPRS = {
    "hashed": """sort_array(transform(words, (word, i) ->
        shiftleft(bigint(hash(word, get(words, i + 1), get(words, i + 2))), 32) | bigint(i)))""",
    "suspects": """transform(
        filter(hashed, (key, i) -> shiftright(key ^ get(hashed, i + 1), 32) = 0
                                OR shiftright(key ^ get(hashed, i - 1), 32) = 0),
        key -> int(key & 2147483647))""",
    "spelled": """sort_array(transform(filter(suspects, i -> i + 3 <= size(words)), i ->
        struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS start)))""",
    "repeats": """filter(spelled, (one, i) ->
        one.phrase = get(spelled, i + 1).phrase OR one.phrase = get(spelled, i - 1).phrase)""",
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate per host.

    Length and repetition are the base rules: failing either rejects the document. The other rules
    give false positives on legitimate code and tables, so they only affect the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_lines: int = 10
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_strength: tuple[float, float] = (2.0, 1000.0)

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure predicate over the `QUALITY_METRICS` columns."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "duplicate_lines": col("n_dup_lines") > self.max_duplicate_lines,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns for each full `text`. All are 0 for null or empty text.

    `word_chars` counts the code points in words, `n_symbols` the characters #*$%&|<>, and
    `n_dup_lines` the lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words covered by a repeated trigram. Other columns pass through unless a metric
    has the same name.
    """
    frame = AliasedFrame(docs)
    text = coalesce(frame.text, lit(""))
    rows = frame.rows.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    for name, expression in _REPETITION_EXPRS.items():
        rows = rows.withColumn(name, expr(expression))
    covered = flatten(
        transform("repeats", lambda w: sequence(w["start"], w["start"] + 2))
    )
    metric_exprs = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count(text, lit(_SYMBOL)),
        size("lines") - size(array_distinct("lines")),
        size(array_distinct(covered)),
    )
    metric_cols = {
        name: value.cast("long") for name, value in zip(QUALITY_METRICS, metric_exprs)
    }
    return frame.restore(with_pushdown_barrier(rows, metric_cols), *QUALITY_METRICS)


def filter_documents(
    doc_metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
) -> DataFrame:
    """Mark documents as `kept` if they pass the base rules and their host is not rejected.

    `doc_metrics` is the output of `compute_text_metrics`. `host_col` holds URLs or hostnames, which
    are lowercased and stripped of any port or leading "www.". If it is null or empty, only the base
    rules apply. The rows are materialized once in the shared folder to avoid recomputing metrics,
    so drop `text` first if the result does not need it.

    Returns every row with base_failed, kept, domain and host_failure_rate, replacing any columns
    with those names. Duplicate rows each count toward their host. A value exactly at a threshold
    passes. An empty input yields no rows.
    """
    frame = AliasedFrame(doc_metrics)
    domain = nullif(
        trim(regexp_extract(lower(frame[host_col]), _HOST_IN_URL, 1)), lit("")
    )
    rows = saved(frame.rows.withColumn("domain", domain))
    rows = rows.withColumns({name: frame[name] for name in QUALITY_METRICS})

    # Materialize the host results so Spark has size statistics to decide on a broadcast join.
    hosts = saved(
        evaluate_hosts(rows, rules).select("domain", "host_failure_rate", "rejected")
    )
    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    is_kept = ~base_failed & ~coalesce("rejected", lit(False))
    flagged = lookup(rows, hosts, ["domain"]).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )
    return frame.restore(flagged, "base_failed", "kept", "domain", "host_failure_rate")


def evaluate_hosts(rows: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute rule failure counts, a smoothed failure rate and `rejected` per non-null `domain`.

    The rate is the posterior mean under a beta prior fitted to all hosts (empirical Bayes), so
    hosts with few documents are shrunk toward the overall mean.
    """
    failures = rules.failures()
    counts = (
        rows.filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(
            count("*").alias("n_docs"),
            count_if(reduce(or_, failures.values())).alias("n_failed"),
            *(
                count_if(failed).alias(f"failed_{rule}")
                for rule, failed in failures.items()
            ),
        )
    )
    alpha, beta = fit_beta_prior(counts, rules.prior_strength)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return counts.withColumns(
        {
            "host_failure_rate": rate,
            "rejected": F.round(rate, 9) > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    counts: DataFrame, strength_bounds: tuple[float, float]
) -> tuple[float, float]:
    """Estimate alpha and beta from per-host (n_docs, n_failed) by the method of moments.

    Hosts are weighted equally regardless of size, and the variance is corrected for sampling noise.
    If the variance is uninformative, e.g. with a single host, the weakest allowed prior is used.
    """
    rate = col("n_failed") / col("n_docs")
    moments = counts.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs")))
    mean, variance, sampling_noise = moments.first()
    min_strength, max_strength = strength_bounds
    if variance is None or sampling_noise == 1 or mean in (0, 1):
        mean, strength = mean or 0.0, min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength
