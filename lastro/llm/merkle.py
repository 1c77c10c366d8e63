"""A Merkle manifest of a corpus, with one root digest and an inclusion proof for any document.

Digests are SHA-256 in lower-case hex, and a parent is the hash of its children's concatenated
digests. Each group of documents (by language, by default) has its own tree and subroot, so it can
be verified or shared independently. A manifest is a directory: `nodes` holds one table per level,
starting with the leaves, and the single-row `summary` is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from lastro.llm.frames import AliasedFrame, broadcast_if_small, with_prefix_sums
from lastro.llm.multiproof import TOP_TREE, Multiproof
from lastro.operators.keyed import lookup
from lastro.session import intermediates, saved
from lastro.sources.filesystem import escape_glob

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_KEY_COLUMNS = ["tree", "level", "place"]
_NODE_SCHEMA = "tree long, level long, place long, width long, digest string"
_LEAF_COLUMNS = ("tree", "place", "width", "leaf")
_PROOF_SCHEMA = (
    "subroot string, proof array<struct<place: int, siblings: array<string>>>"
)


def leaf_digest(fields: Iterable[Column]) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = (field.cast("string") for field in fields)
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in texts)
    return sha2(concat(*(coalesce(text, lit("-")) for text in length_prefixed)), 256)


def verify_proofs(proofs: DataFrame, leaf_column: str) -> DataFrame:
    """Add `folded_root`, the root recomputed from each claimed leaf and its proof, and `verified`."""

    def hash_parent(node: Column, step: Column) -> Column:
        children = array_insert(step["siblings"], step["place"] + 1, node)
        return sha2(concat_ws("", children), 256)

    recomputed = proofs.withColumn(
        "folded_root", aggregate("proof", leaf_column, hash_parent)
    )
    return recomputed.withColumn("verified", expr("(folded_root = root) IS TRUE"))


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in the directory at `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        group_by: str = "lang",
        arity: int = 8,
        note: str | None = None,
    ) -> None:
        """Write the manifest, hashing each row's full `fields` into a leaf of a tree with `arity`.

        Groups are sorted bytewise and leaves by `doc_id`, both with nulls first. Rows with the same
        id are sorted by digest, and each duplicate row gets its own leaf. Null and empty text hash
        differently. Other columns are ignored, except that the column named by `note` is stored
        with each leaf without being hashed. Empty input has no root. The directory must not
        already contain a manifest.
        """
        if arity < 2:
            raise ValueError("A node needs room for two children or more")
        source = AliasedFrame(docs)
        hashed = source.rows.select(
            source[group_by].cast("string").alias("group"),
            source.doc_id.alias("doc_id"),
            leaf_digest(source[name] for name in fields).alias("digest"),
            (source[note] if note else lit(None)).cast("string").alias("note"),
        )
        with intermediates(self.spark):
            leaves, n_trees, max_width = _assign_leaf_positions(hashed)
            self._write_levels("groups", leaves, max_width, arity)
        subroots = self._nodes("groups_*").filter("width = 1")
        top_leaves = subroots.selectExpr(
            f"{TOP_TREE}L tree", "tree place", f"{n_trees}L width", "digest"
        )
        root_level = self._write_levels("top", top_leaves, n_trees, arity)
        settings = {"n_trees": n_trees, "arity": arity, "fields": list(fields)}
        setting_columns = (lit(value).alias(name) for name, value in settings.items())
        root_level.agg(F.max("digest").alias("root"), *setting_columns).write.parquet(
            f"{self.path}/summary"
        )

    @property
    def root(self) -> str | None:
        return self._summary.root

    def leaves(self) -> DataFrame:
        """Return each document's doc_id, group, note, `leaf` digest and position in the tree."""
        stored = self.spark.read.parquet(escape_glob(f"{self.path}/nodes/groups_0"))
        return stored.withColumnRenamed("digest", "leaf").select(
            "doc_id", "group", "note", *_LEAF_COLUMNS
        )

    def prove(self, leaves: DataFrame, leaves_per_batch: int = 2048) -> DataFrame:
        """Add `subroot`, `proof` and `root` to any rows of `leaves()`. Other columns pass through.

        Rows are split into batches of neighbouring leaves. Each batch requests only the nodes it
        cannot derive, a single join fetches them for all batches, and each batch then builds its
        own proofs. The large proofs are never shuffled, and a large group spans many batches.
        """
        n_trees = self._summary.n_trees
        arity = self._summary.arity
        source = AliasedFrame(leaves, keep=_LEAF_COLUMNS)
        sort_keys = [col("tree"), col("place"), source.row_key]
        sorted_leaves = source.rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys[:2]
        )
        batch_id = expr(f"monotonically_increasing_id() DIV {leaves_per_batch}")
        batches = saved(sorted_leaves.withColumn("part", batch_id))

        grouped_positions = batches.select("part", "tree", "place", "width").groupBy(
            "part"
        )
        missing = grouped_positions.applyInArrow(
            lambda rows: _find_missing_nodes(rows, n_trees, arity),
            "part long, tree long, level long, place long",
        )
        fetched = missing.join(self._nodes("*").drop("width"), _NODE_KEY_COLUMNS)
        proofs = (
            batches.groupBy("part")
            .cogroup(fetched.groupBy("part"))
            .applyInArrow(
                lambda rows, nodes: _with_proofs(rows, nodes, n_trees, arity),
                StructType(
                    batches.schema.fields + StructType.fromDDL(_PROOF_SCHEMA).fields
                ),
            )
        )
        with_root = proofs.withColumn("root", lit(self.root).cast("string"))
        return source.restore(with_root, "subroot", "proof", "root")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the corpus, reporting doc_id, `copies` and `verified`.

        Duplicate rows produce one result. Each row is verified against the leaf with its id; if
        several leaves share that id, one with matching content is preferred. Rows with an unknown
        id have a null `leaf`.
        """
        source = AliasedFrame(docs)
        digest = leaf_digest(source[name] for name in self._summary.fields)
        grouped = source.rows.groupBy(
            source.doc_id.alias("doc_id"), digest.alias("found_leaf")
        )
        actual = grouped.agg(count("*").alias("copies"))
        expected = self.leaves().select(
            "doc_id", col("leaf").alias("found_leaf"), *_LEAF_COLUMNS
        )
        for name, join_keys in {
            "same": ["doc_id", "found_leaf"],
            "named": ["doc_id"],
        }.items():
            first_leaf = expected.groupBy(join_keys).agg(
                F.min(struct(*_LEAF_COLUMNS)).alias(name)
            )
            actual = lookup(actual, first_leaf, join_keys)
        with_leaf = actual.withColumn("at", coalesce("same", "named"))
        joined = saved(with_leaf.select("doc_id", "found_leaf", "copies", "at.*"))
        checked = verify_proofs(self.prove(joined.dropna(subset="leaf")), "found_leaf")
        unmatched = joined.filter("leaf IS NULL").withColumn("verified", lit(False))
        return checked.unionByName(unmatched, allowMissingColumns=True).select(
            "doc_id", "copies", "found_leaf", "leaf", "folded_root", "verified"
        )

    @cached_property
    def _summary(self) -> Row:
        return self.spark.read.parquet(escape_glob(f"{self.path}/summary")).first()

    def _nodes(self, level_glob: str) -> DataFrame:
        return self.spark.read.schema(_NODE_SCHEMA).parquet(
            f"{escape_glob(self.path)}/nodes/{level_glob}"
        )

    def _write_levels(
        self, tier: str, nodes: DataFrame, max_width: int, arity: int
    ) -> DataFrame:
        """Write `nodes` and their parent levels up to each tree's root; return the last level."""
        level = 0
        while True:
            level_nodes = nodes.withColumn("level", lit(level).cast("long"))
            level_nodes.write.parquet(
                f"{self.path}/nodes/{tier}_{level}", compression="zstd"
            )
            written = self._nodes(f"{tier}_{level}")
            if max_width <= arity**level:
                return written
            nodes = _compute_parent_nodes(written, arity)
            level = level + 1


def _assign_leaf_positions(hashed: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves with `tree`, `place` and `width`, the tree count and the maximum width."""
    # Duplicate rows are interchangeable. A unique id lets them spread across range partitions.
    rows = saved(hashed.withColumn("copy", monotonically_increasing_id()))
    group_sizes = rows.groupBy("group").agg(count("*").alias("width"))
    trees = saved(
        with_prefix_sums(group_sizes, ["group"], tree=lit(1), start=col("width"))
    )
    n_trees, max_width = trees.agg(count("*"), F.max("width")).first()
    ranked = with_prefix_sums(rows, ["group", "doc_id", "digest", "copy"], rank=lit(1))
    leaves = lookup(ranked, broadcast_if_small(trees), ["group"])
    indexed_leaves = leaves.selectExpr(
        *hashed.columns, "tree", "rank - start AS place", "width"
    )
    return indexed_leaves, n_trees, max_width or 0


def _compute_parent_nodes(nodes: DataFrame, arity: int) -> DataFrame:
    children = nodes.filter("width > 1").selectExpr(
        "tree",
        f"place DIV {arity} AS place",
        f"(width + {arity - 1}) DIV {arity} AS width",
        "struct(place, digest) AS child",
    )
    child_digests = concat_ws("", sort_array(collect_list("child"))["digest"])
    return children.groupBy("tree", "place", "width").agg(
        sha2(child_digests, 256).alias("digest")
    )


def _iter_tuples(table: pa.Table, *columns: str) -> Iterable[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _find_missing_nodes(leaves: pa.Table, n_trees: int, arity: int) -> pa.Table:
    missing = Multiproof(
        _iter_tuples(leaves, "tree", "place", "width"), n_trees, arity
    ).missing()
    columns = ["part", *_NODE_KEY_COLUMNS]
    batch_id = leaves["part"][0].as_py()
    rows = [dict(zip(columns, (batch_id, *node))) for node in missing]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in columns])
    )


def _with_proofs(
    leaves: pa.Table, nodes: pa.Table, n_trees: int, arity: int
) -> pa.Table:
    proof = Multiproof(_iter_tuples(leaves, "tree", "place", "width"), n_trees, arity)
    fetched = dict(
        zip(_iter_tuples(nodes, *_NODE_KEY_COLUMNS), nodes["digest"].to_pylist())
    )
    digests = proof.derive(leaves["leaf"].to_pylist(), fetched)
    subroots = pa.array(
        [digests[TOP_TREE, 0, tree] for tree in leaves["tree"].to_pylist()]
    )
    return leaves.append_column("subroot", subroots).append_column(
        "proof", proof.expand(digests)
    )
