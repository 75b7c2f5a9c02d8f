"""Build a Merkle manifest of a corpus, with an inclusion proof per document, using only built-in Spark functions.

Each source has a tree over its documents, and a top-level tree combines those subroots into the root. A
leaf's rank, written in base ``fan_out``, encodes its path through the tree. Grouping by all but the lowest
digit produces the next level, with the children nested in each node's struct. A fixed number of levels forms
a block of bounded size, and the same rollup is applied recursively to the ranked block digests.

On the top-down pass, each block receives its own proof in that aggregation and is unnested with ``transform``
and ``inline``, adding one level of siblings per step. Document proofs, which are larger than most
texts, therefore exist only in the final stage and are never joined or shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from feltmill.functions.sql import PRECEDING_ROWS_FRAME, add_columns, named, over
from feltmill.operators.joins import lookup_join
from feltmill.sources.scratch import materialize, materialize_with_metrics

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level from leaf to root, holding the concatenated digests of the node's left and right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    doc_id: str = "doc_id",
    source: str = "source",
    fan_out: int = 16,
    block_levels: int = 3,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``source``, the ``carried`` columns, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

    Each source's leaves are sorted by id. Consecutive groups of ``fan_out`` nodes are hashed with SHA-256,
    including a trailing group of one, until one node remains; a single leaf is its own subroot. The subroots,
    sorted bytewise by source, are combined into the root the same way. ``block_levels`` bounds memory use
    and does not affect the result.

    Null is treated as a separate source, and null sources and ids sort first. Rows with the same id are
    ordered by leaf digest, and each duplicate row gets its own leaf. Texts of any length, including empty
    or null ones, are hashed before any shuffle. Empty input gives an empty manifest. Other columns are ignored.
    """
    rollup = _Rollup(fan_out, block_levels)
    leaves = docs.select(
        struct(col(source).alias("source")).alias("tree"),
        col(doc_id).alias("key"),
        leaf_digest(*fields).alias("digest"),
        struct(
            col(doc_id).alias("doc_id"), col(source).alias("source"), *carried
        ).alias("item"),
    )

    def build_root_paths(roots: DataFrame) -> DataFrame:
        path = f"struct(digest AS subroot, digest AS root, CAST(array() AS {PROOF_TYPE}) AS proof)"
        return roots.selectExpr("tree", f"{path} AS path")

    def build_subroot_paths(subroots: DataFrame) -> DataFrame:
        return rollup.paths(*_rank_subroots(subroots), build_root_paths).selectExpr(
            "item AS tree", "struct(digest AS subroot, path.root, path.proof) AS path"
        )

    return rollup.paths(*_rank_leaves(leaves), build_subroot_paths).selectExpr(
        "item.*", "digest AS leaf", "path.*"
    )


def compute_merkle_root(
    manifest: DataFrame, fan_out: int = 16, block_levels: int = 3
) -> str | None:
    """Recompute a stored manifest's root from only its ``source``, ``doc_id`` and ``leaf`` columns.

    A proof shows that its row belongs to a corpus, not that the manifest is complete. If the result matches
    the published root, no row was dropped, added or duplicated. Returns None for an empty manifest.
    """
    rollup = _Rollup(fan_out, block_levels)
    leaves = manifest.selectExpr(
        "struct(source) AS tree", "doc_id AS key", "leaf AS digest", "0 AS item"
    )
    subroots = rollup.tops(*_rank_leaves(leaves))
    root_row = rollup.tops(*_rank_subroots(subroots)).first()
    return root_row and root_row.digest


def leaf_digest(*fields: str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def root_from_proof(leaf: str = "leaf", proof: str = "proof") -> Column:
    """Compute the root from a leaf digest and the sibling digests in its proof."""
    return aggregate(
        proof,
        col(leaf),
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


def verify_revisions(docs: DataFrame, revised: Mapping[str, str]) -> DataFrame:
    """Build the manifest and verify a revised version of each row against it, in a single scan of the documents.

    ``revised`` maps fields to the columns that hold their revised values. Returns ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (over all siblings, bottom-up and left to right), ``folded_root``
    (the root computed from the revised leaf) and ``verified`` (whether the two roots match). Nulls and
    duplicates are handled as in :func:`build_manifest`.
    """
    revised_leaf = leaf_digest(
        *(revised.get(name, name) for name in LEAF_FIELDS)
    ).alias("revised_leaf")
    siblings = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    recomputed = build_manifest(docs, carried=[revised_leaf]).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(expr(siblings), 256).alias("proof_sha256"),
        root_from_proof("revised_leaf").alias("folded_root"),
    )
    return add_columns(recomputed, verified="folded_root = root")


def verify_delivery(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = LEAF_FIELDS,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Verify delivered documents against a stored manifest, trusting only the published ``root``.

    Returns one row per ``doc_id`` on either side, including null, with a ``status``: ``intact``, ``missing``,
    ``unlisted`` if no proof for the id matches the root, or otherwise ``altered``, which also covers a row
    whose delivered count differs from its listed count. Only ids and leaf digests are shuffled.
    A document also removed from the manifest is not reported; use :func:`compute_merkle_root` to detect that.
    """
    verified = manifest.filter(root_from_proof() == root).selectExpr(
        "doc_id", "leaf", "1 AS listed", "0 AS delivered"
    )
    delivered = docs.select(doc_id, leaf_digest(*fields), lit(0), lit(1))
    versions = verified.union(delivered).groupBy("doc_id", "leaf")
    version_counts = versions.agg(
        *named(listed="sum(listed)", delivered="sum(delivered)")
    )
    status = """CASE
        WHEN every(listed = delivered) THEN 'intact'
        WHEN sum(delivered) = 0 THEN 'missing'
        WHEN sum(listed) = 0 THEN 'unlisted'
        ELSE 'altered'
    END"""
    return version_counts.groupBy("doc_id").agg(*named(status=status))


def _rank_leaves(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Rank leaves, breaking ties on a materialized serial number so identical rows do not skew the sort."""
    return _rank_within_trees(
        materialize(add_columns(leaves, serial="monotonically_increasing_id()")),
        "serial",
    )


def _rank_subroots(subroots: DataFrame) -> tuple[DataFrame, int]:
    return _rank_within_trees(
        subroots.selectExpr("0 AS tree", "tree AS key", "digest", "tree AS item")
    )


def _rank_within_trees(items: DataFrame, *tie_breakers: str) -> tuple[DataFrame, int]:
    """Return the materialized items with their zero-based ``rank`` and tree ``size``, and the maximum tree size.

    Range partitioning spreads a large tree over many tasks. Only the counts per tree and partition are combined.
    """
    ordered = items.orderBy("tree", "key", "digest", *tie_breakers)
    indexed = materialize(
        ordered.selectExpr(
            "tree", "digest", "item", "monotonically_increasing_id() AS place"
        )
    )
    indexed = add_columns(indexed, part=f"shiftright(place, {_ROW_BITS})")
    offsets = (
        indexed.groupBy("tree", "part")
        .agg(*named(count="count(*)", first="min(place)"))
        .selectExpr(
            "tree",
            "part",
            f"coalesce(sum(count) {over(['tree'], ['part'], PRECEDING_ROWS_FRAME)}, 0) - first AS offset",
            f"sum(count) {over(['tree'])} AS size",
        )
    )
    ranked = lookup_join(indexed, offsets, ["tree", "part"], "inner").selectExpr(
        "tree", "size", "place + offset AS rank", "digest", "item"
    )
    ranked, metrics = materialize_with_metrics(ranked, largest="coalesce(max(size), 0)")
    return ranked, metrics["largest"]


@dataclass(frozen=True)
class _Rollup:
    fan_out: int
    levels: int

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.levels < 1:
            raise ValueError(
                "a node needs room for two children, and a block needs a level"
            )

    @property
    def block_items(self) -> int:
        return self.fan_out**self.levels

    def tops(self, items: DataFrame, max_size: int) -> DataFrame:
        """Return the root node of each tree of ranked items."""
        blocks = self._blocks(items)
        return (
            self.tops(blocks, -(-max_size // self.block_items))
            if max_size > self.block_items
            else blocks
        )

    def paths(
        self,
        items: DataFrame,
        max_size: int,
        get_root_paths: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add each ranked item's ``path`` to the overall root. ``get_root_paths`` supplies it for each tree's root."""
        blocks = self._blocks(items)
        if max_size > self.block_items:
            block_paths = self.paths(
                blocks, -(-max_size // self.block_items), get_root_paths
            )
        else:
            block_paths = add_columns(get_root_paths(blocks), rank="0L")
        # Give each block's path the rank of its first item, so the aggregation carries it up to the block's root.
        path_rows = materialize(
            block_paths.selectExpr("tree", f"rank * {self.block_items} AS rank", "path")
        )
        nodes = items.selectExpr(
            "tree", "size", "rank", "struct(digest, rank, item) AS node"
        )
        return self._unfolded(
            self._nested(nodes.unionByName(path_rows, allowMissingColumns=True))
        )

    def _blocks(self, items: DataFrame) -> DataFrame:
        """Materialize the block digests as ranked items for the next rollup."""
        blocks = self._nested(
            items.selectExpr(
                "tree", "size", "rank", "struct(digest) AS node", "0 AS path"
            )
        )
        size = f"(size - 1) DIV {self.block_items} + 1"
        return materialize(
            blocks.selectExpr(
                "tree", f"{size} AS size", "block AS rank", "node.digest", "0 AS item"
            )
        )

    def _nested(self, nodes: DataFrame) -> DataFrame:
        """Aggregate to one row per block, with its subtree nested in ``node``. All levels share one shuffle."""
        digits = {
            f"digit{n}": f"int(rank DIV {self.fan_out**n} % {self.fan_out})"
            for n in range(self.levels)
        }
        nodes = add_columns(
            nodes, block=f"rank DIV {self.block_items}", **digits
        ).repartition("tree", "block")
        for level, digit in enumerate(digits):
            keys = ["tree", "block", *list(digits)[level + 1 :]]
            children = (
                f"collect_list(if(node IS NULL, NULL, struct({digit} AS digit, node)))"
            )
            parents = nodes.groupBy(*keys).agg(
                *named(
                    children=f"array_sort({children}, (a, b) -> a.digit - b.digit).node",
                    size="max(size)",
                    path="any_value(path, true)",
                )
            )
            digest = f"if({self._goes_on(level)}, sha2(array_join(children.digest, ''), 256), children[0].digest)"
            nodes = parents.selectExpr(
                *keys, "size", "path", f"struct({digest} AS digest, children) AS node"
            )
        return nodes

    def _unfolded(self, nodes: DataFrame) -> DataFrame:
        """Unnest blocks into items, prepending each item's siblings within the block to the block's proof."""
        nodes = nodes.select("tree", "size", "node", "path.*")
        for level in reversed(range(self.levels)):
            step = f"""struct(
                array_join(slice(digests, 1, place), '') AS before,
                array_join(slice(digests, place + 2, {self.fan_out}), '') AS after)"""
            children = f"transform(node.children, (child, place) -> struct(child, {step} AS step))"
            nodes = (
                add_columns(nodes, digests="node.children.digest")
                .selectExpr(
                    "tree", "size", "subroot", "root", "proof", f"inline({children})"
                )
                .selectExpr(
                    *("tree", "size", "child AS node", "subroot", "root"),
                    f"if({self._goes_on(level)}, array_prepend(proof, step), proof) AS proof",
                )
            )
        return nodes.selectExpr(
            "tree", "node.*", "struct(subroot, root, proof) AS path"
        )

    def _goes_on(self, level: int) -> str:
        """Return a SQL predicate that is true if the tree has more than one node at this block level."""
        return f"size > {self.fan_out**level}"
