"""Remove boilerplate lines that differ only in their variable tokens, using a log-template tree.

The tree has a fixed depth, as in Drain (He et al., 2017): a line is routed to a leaf by its token
count and then its leading tokens, with addresses and tokens containing digits treated as wildcards.
Drain then merges a leaf's lines sequentially, which is order-dependent and needs the whole leaf in
one task. Here, each leaf instead counts the document frequency of each token at each position. A
line's template keeps the tokens that are about as frequent as its constant part and masks the rest
with wildcards. This uses only aggregations and joins, so a leaf of any size is distributed across
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from lastro.llm.frames import AliasedFrame, broadcast_if_small, text_digest
from lastro.operators.keyed import lookup
from lastro.session import saved

WILDCARD = "<*>"

# URLs, email addresses and tokens containing a digit are variables regardless of frequency.
_VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template mining.

    Lines share a leaf if they have the same token count and the same first `depth` tokens. A
    template must keep at least the fraction `similarity` of its line's tokens, excluding those
    already masked as variables. It is recurring if at least `min_docs` distinct texts contain it.
    """

    depth: int = 2
    similarity: float = 0.6
    min_docs: int = 10


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove from each `text` every line whose template recurs across documents.

    Lines are split on line feeds, and tokens on ASCII whitespace. Returns every row with the
    remaining lines as `text`, plus n_lines, n_dropped and `dropped`, which lists the zero-based
    line numbers and templates of the removed lines. The `min_docs` threshold is inclusive.

    Identical texts and duplicate rows count as one document, so neither duplicating a document nor
    repeating a line within it creates boilerplate. Blank lines and lines with only variable tokens
    are always kept. A null text stays null and has zero lines; an empty text has one. Long lines
    are never truncated. Other columns pass through, including nulls, unless an output column has
    the same name. Empty input returns no rows.
    """
    source = AliasedFrame(docs)
    rows = source.rows.withColumn("digest", text_digest(source.text))
    matches = find_recurring_lines(
        rows.select("digest", source.text.alias("text")), tree
    )
    dropped_per_text = matches.groupBy("digest").agg(
        sort_array(collect_list(struct("line", "template"))).alias("dropped")
    )

    empty_array = array().cast("array<struct<line:int,template:string>>")
    joined = lookup(rows, dropped_per_text, ["digest"]).withColumns(
        {"dropped": coalesce("dropped", empty_array), "lines": split(source.text, "\n")}
    )
    kept_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped.line"
    )
    output_columns = {
        "text": array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n"),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_dropped": size("dropped").cast("long"),
    }
    return source.restore(
        joined.withColumns(output_columns), *output_columns, "dropped"
    )


def find_recurring_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the digest, line number and template of each recurring line in (digest, text) rows."""
    if tree.min_docs < 2 or tree.depth < 0 or not 0 < tree.similarity <= 1:
        raise ValueError(
            "min_docs must be 2 or more, depth 0 or more, and similarity in (0, 1]"
        )
    routed = _route_lines_to_leaves(texts, tree.depth)
    leaf_sizes = routed.groupBy("leaf").count()
    frequent_leaves = saved(
        leaf_sizes.filter(col("count") >= tree.min_docs).select("leaf")
    )
    lines = saved(
        routed.join(broadcast_if_small(frequent_leaves), "leaf")
        .groupBy("digest", "leaf", "wording")
        .agg(collect_set("line").alias("lines"))
    )

    templates = saved(_extract_templates(lines, tree))
    matched = lines.join(templates, "wording").select("digest", "lines", "template")
    doc_counts = matched.groupBy("template").agg(
        count_distinct("digest").alias("n_docs")
    )
    recurring_templates = doc_counts.filter(col("n_docs") >= tree.min_docs)
    recurring_lines = lookup(matched, recurring_templates, ["template"], "inner")
    return recurring_lines.select("digest", explode("lines").alias("line"), "template")


def _route_lines_to_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return each line's `leaf` and `wording` (whitespace normalised, obvious variables masked)."""
    raw = col("raw")
    masked = regexp_replace(
        regexp_replace(raw, r"[\x20\x09-\x0D]+", " "), _VARIABLE_TOKEN, WILDCARD
    )
    # Most lines need neither replacement, and checking first is much cheaper than running them.
    needs_replacement = (
        raw.contains("  ") | raw.contains("://") | raw.rlike(r"[0-9@\t\x0B\f\r]")
    )
    normalised = trim(when(needs_replacement, masked).otherwise(raw))
    lines = texts.select("digest", posexplode(split("text", "\n")).alias("line", "raw"))
    # Exploding a one-element array stops Spark from re-evaluating the expression at each use.
    normalised_lines = lines.select(
        "digest", "line", explode(array(normalised)).alias("wording")
    )
    n_spaces = octet_length("wording") - octet_length(replace("wording", lit(" ")))
    leaf = xxhash64(n_spaces, substring_index("wording", " ", depth))
    return normalised_lines.filter("wording != ''").withColumn("leaf", leaf)


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return a template for each normalised line that has enough frequent tokens."""
    line_counts = lines.groupBy("leaf", "wording").agg(count("*").alias("n_docs"))
    tokens = line_counts.withColumn("key", text_digest(col("wording"))).select(
        "key",
        "leaf",
        "n_docs",
        posexplode(split("wording", " ")).alias("place", "token"),
    )
    token_keys = ["leaf", "place", "token"]
    support = tokens.groupBy(*token_keys).agg(F.sum("n_docs").alias("support"))
    with_support = lookup(
        tokens, support.filter(col("support") >= tree.min_docs), token_keys
    )
    token_struct = struct(
        "place", "token", coalesce("support", lit(0)).alias("support")
    )
    parsed = with_support.groupBy("key").agg(
        sort_array(collect_list(token_struct)).alias("tokens")
    )

    # The support of a line's constant part is that of the rarest token its template must keep.
    unmasked_tokens = F.filter("tokens", lambda entry: entry["token"] != WILDCARD)
    parsed = parsed.withColumn(
        "supports", sort_array(unmasked_tokens["support"], asc=False)
    )
    n_required = ceil(F.round(size("supports") * tree.similarity, 9)).cast("int")
    constant_support = explode(array(get("supports", n_required - 1))).alias("backbone")

    def mask_rare_token(entry: Column) -> Column:
        return when(2 * entry["support"] > col("backbone"), entry["token"]).otherwise(
            WILDCARD
        )

    supported = parsed.select("tokens", constant_support).filter("backbone > 0")
    return supported.select(
        array_join("tokens.token", " ").alias("wording"),
        array_join(transform("tokens", mask_rare_token), " ").alias("template"),
    )
