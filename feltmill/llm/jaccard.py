"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A @ A.T holds all pairwise intersection sizes. A link
(a pair with similarity of at least t) requires an overlap of at least t times the size of either set.
That bound prunes nearly all of the product before it is computed:

1. Deduplicate identical sets into one row with a copy count.
2. Drop rows with too many shingles that occur in no other row, and drop those shingles' columns.
3. Group the remaining rows into families of likely neighbours, and split those into bounded-size blocks.
4. Apply prefix and length filtering. Linked rows must share a shingle from their prefixes (the rarest
   few shingles of each), so a tile (a pair of blocks) is multiplied only if it has such a shingle and
   compatible set sizes. Across two families, only the rows containing such a shingle are included.

Pruning never loses a link, and pairs are never emitted from their tile. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline

from feltmill.functions.sql import add_columns, named
from feltmill.llm.identity import deduplicate_by_id
from feltmill.llm.overlaps import TILE_LINKS_SCHEMA, tile_links
from feltmill.llm.shingles import shingle_summary, shingles
from feltmill.operators.graphs import connected_components
from feltmill.operators.joins import HotKeys, lookup_join, semi_join_ids, anti_join_ids
from feltmill.sources.scratch import materialize, materialize_with_count

# Approximate upper limits on the number of rows and shingles per block.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 400_000

# Target number of families per shard when salting the self-join on a hot prefix shingle.
SHARD_FAMILIES = 256

# Prefix shingles shared by two families are stored as hash buckets to bound the size of the set.
_SHINGLE_BUCKET = "smallint(pmod(shingle, 4096))"


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other documents it is linked to). Counting links
    requires multiplying every pair of blocks in a near-duplicate group. With ``count_links=False``, that
    column is omitted, the components are unchanged, and the cost is linear in the size of the group.

    Texts that are null or have no words are never linked. Rows with a null id are dropped, duplicate ids
    keep the minimum text, and other columns are ignored. Texts are never truncated, the threshold is
    inclusive, and empty input produces no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_id(
        docs.select(
            col(doc_id).cast("bigint").alias("doc_id"),
            col(text).cast("string").alias("text"),
        ),
        "doc_id",
    )
    members = _group_identical_sets(texts, words)
    candidates, num_candidates = materialize_with_count(
        _filter_candidates(texts, members, words, bound)
    )
    rows = _build_matrix_rows(
        semi_join_ids(texts, candidates, "doc_id", num_candidates),
        candidates,
        words,
        bound,
    )
    if count_links:
        links = _multiply(rows, _candidate_tiles, bound)
    else:
        adjacent_links = _multiply(rows, _adjacent_tiles, bound)
        links = adjacent_links.union(
            _multiply(
                _regroup_large_components(rows, adjacent_links), _candidate_tiles, bound
            )
        )
    linked_docs = _components(links).join(
        links.groupBy("doc_id").agg(*named(links="sum(links)")), "doc_id"
    )
    result = lookup_join(
        members, linked_docs.withColumnRenamed("doc_id", "first_id"), ["first_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, first_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`similar_documents` component, preserving all columns."""
    docs = deduplicate_by_id(docs, doc_id)
    duplicates = similar_documents(
        docs, words, threshold, doc_id, text, count_links=False
    ).filter("doc_id <> component_id")
    return anti_join_ids(
        docs, duplicates.select(col("doc_id").alias(doc_id)), doc_id
    ).select(docs["*"])


def _min_overlap(bound: Fraction, size: str = "size") -> str:
    """Build SQL for ceil(size * bound), the minimum overlap a set of this size needs to be linked."""
    return f"(({size} * {bound.numerator} + {bound.denominator - 1}) DIV {bound.denominator})"


def _group_identical_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return each document's set ``size``, with the count (``copies``) and minimum id (``first_id``) of identical sets."""
    summaries = materialize(
        texts.select("doc_id", inline(array(shingle_summary("text", words))))
    )
    groups = (
        summaries.filter("size > 0")
        .groupBy("fingerprint")
        .agg(*named(first_id="min(doc_id)", copies="count(*)"))
    )
    return materialize(
        lookup_join(summaries, groups.filter("copies > 1"), ["fingerprint"]).selectExpr(
            "doc_id",
            "size",
            "coalesce(first_id, doc_id) AS first_id",
            "coalesce(copies, 1) AS copies",
        )
    )


def _filter_candidates(
    texts: DataFrame, members: DataFrame, words: int, bound: Fraction
) -> DataFrame:
    """Return (doc_id, size, copies) for each set's representative, unless it has too many unshared shingles to link.

    Most texts far exceed the limit, so it is enough to count unshared shingles in a sample of the hash space
    twice as large as the allowed fraction. Texts that the sample cannot rule out remain candidates.
    """
    representatives = anti_join_ids(
        texts, members.filter("doc_id <> first_id"), "doc_id"
    )
    sampled_shingles = shingles("text", words, share=2 * float(1 - bound))
    unshared_counts = (
        representatives.select("doc_id", explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(*named(doc_id="max(doc_id)", holders="count(*)"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(*named(own="count(*)"))
    )
    with_counts = members.filter("doc_id = first_id AND size > 0").join(
        unshared_counts, "doc_id", "left"
    )
    return with_counts.filter(
        f"size - coalesce(own, 0) >= {_min_overlap(bound)}"
    ).select("doc_id", "size", "copies")


def _build_matrix_rows(
    texts: DataFrame, candidates: DataFrame, words: int, bound: Fraction
) -> DataFrame:
    """Build matrix rows for documents that can still be linked, with shared ``shingles`` sorted rarest first.

    Every link must include a shingle from the row's prefix, its first ``probes`` shingles. The row's
    ``family`` is the minimum hash among its shingles with a frequency close to that of the last prefix
    shingle. Near-duplicates usually get the same family, while much more frequent passages do not cause
    unrelated rows to be grouped together.
    """
    shingle_sets = materialize(
        texts.select("doc_id", shingles("text", words).alias("shingles"))
    )
    entries = shingle_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    shared_counts = materialize(entries.groupBy("shingle").count().filter("count > 1"))
    rows = (
        HotKeys(entries, ["shingle"], counts=shared_counts)
        .join(entries, shared_counts)
        .groupBy("doc_id")
        .agg(*named(ranked="sort_array(collect_list(struct(count, shingle)))"))
        .join(candidates, "doc_id")
    )
    rows = add_columns(
        rows, probes=f"CAST(size(ranked) - {_min_overlap(bound)} + 1 AS int)"
    ).filter("probes > 0")
    frequency_band = (
        "filter(ranked, entry -> entry.count BETWEEN frequency / 2 AND frequency * 2)"
    )
    return materialize(
        add_columns(rows, frequency="get(ranked, probes - 1).count").selectExpr(
            *("doc_id", "size", "copies", "probes", "ranked.shingle AS shingles"),
            f"{_min_overlap(bound)} AS needed",
            f"struct(false AS is_connected, array_min({frequency_band}.shingle) AS id) AS family",
        )
    )


def _multiply(
    rows: DataFrame,
    tiles_of: Callable[[DataFrame, DataFrame], DataFrame],
    bound: Fraction,
) -> DataFrame:
    """Split families into blocks and find the links in each tile (block ``i`` of ``a`` with block ``j`` of ``b``)."""
    num_blocks_expr = f"least(count(*), ceil(greatest(count(*) / {BLOCK_ROWS}, sum(size) / {BLOCK_SHINGLES})))"
    families, num_families = materialize_with_count(
        rows.groupBy("family").agg(*named(blocks=num_blocks_expr))
    )
    rows = lookup_join(rows, families, ["family"], "inner", num_families)
    tile_sides = (
        tiles_of(rows, families)
        .selectExpr(
            "struct(a.family, i AS block) AS a",
            "struct(b.family, j AS block) AS b",
            "marks",
        )
        .selectExpr(
            "struct(a, b) AS tile",
            "marks",
            "posexplode(array_distinct(array(a, b))) AS (side, own)",
        )
        .selectExpr("tile", "tile.a = tile.b AS diagonal", "marks", "side", "own.*")
    )
    prefix_buckets = (
        f"transform(slice(shingles, 1, probes), shingle -> {_SHINGLE_BUCKET})"
    )
    tile_rows = (
        add_columns(
            rows, block="pmod(xxhash64(doc_id), blocks)", own_marks=prefix_buckets
        )
        .join(tile_sides, ["family", "block"])
        .filter("marks IS NULL OR arrays_overlap(marks, own_marks)")
    )
    tiles = tile_rows.select(
        "tile", "diagonal", "side", "doc_id", "size", "copies", "shingles"
    ).groupBy("tile")
    return materialize(
        tiles.applyInArrow(lambda tile: tile_links(tile, bound), TILE_LINKS_SCHEMA)
    )


def _candidate_tiles(rows: DataFrame, families: DataFrame) -> DataFrame:
    """Return all tiles that may contain a link, except those within a family already known to be connected."""
    prefix_index = materialize(
        rows.selectExpr(
            "struct(family, blocks) AS own",
            "*",
            "explode(slice(shingles, 1, probes)) AS shingle",
        )
        .groupBy("shingle", "own")
        .agg(*named(least="min(needed)", most="max(size)"))
    )
    family_pairs = (
        _pair_groups_by_shingle(prefix_index)
        .filter(
            "a.own.family < b.own.family AND a.least <= b.most AND b.least <= a.most"
        )
        .groupBy(*named(a="a.own", b="b.own"))
        .agg(*named(marks=f"collect_set({_SHINGLE_BUCKET})"))
    )
    return (
        family_pairs.union(_self_pairs(families.filter("NOT family.is_connected")))
        .selectExpr("*", "explode(sequence(0L, a.blocks - 1)) AS i")
        .repartition("a", "i")
        .selectExpr("*", "explode(sequence(if(a = b, i, 0L), b.blocks - 1)) AS j")
    )


def _pair_groups_by_shingle(prefix_index: DataFrame) -> DataFrame:
    """Self-join families on prefix shingle. For hot shingles, salt side ``a`` and replicate side ``b``."""
    hot_shingles = (
        prefix_index.groupBy("shingle")
        .agg(*named(shards=f"ceil(count(*) / {SHARD_FAMILIES})"))
        .filter("shards > 1")
    )
    prefix_index = lookup_join(prefix_index, hot_shingles, ["shingle"]).fillna(
        1, ["shards"]
    )
    # The join outputs more rows than it reads, so fix the partition count to stop AQE coalescing small partitions.
    num_partitions = int(
        prefix_index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    a, b = (
        add_columns(prefix_index, shard=shard_expr)
        .repartition(num_partitions, "shingle", "shard")
        .alias(side)
        for side, shard_expr in (
            ("a", "pmod(xxhash64(own), shards)"),
            ("b", "explode(sequence(0L, shards - 1))"),
        )
    )
    return a.join(b.hint("merge"), ["shingle", "shard"])


def _self_pairs(families: DataFrame) -> DataFrame:
    return families.selectExpr(
        "struct(*) AS a", "struct(*) AS b", "CAST(NULL AS array<smallint>) AS marks"
    )


def _adjacent_tiles(rows: DataFrame, families: DataFrame) -> DataFrame:
    """Pair each block with the next in its family, which is enough to connect most of a near-duplicate group."""
    multi_block_pairs = _self_pairs(families.filter("blocks > 1"))
    return add_columns(
        add_columns(multi_block_pairs, j="explode(sequence(1L, a.blocks - 1))"),
        i="j - 1",
    )


def _regroup_large_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign the rows of each large connected component found so far to a dedicated family."""
    if links.isEmpty():
        return rows
    components = materialize(_components(links))
    large_components = (
        components.groupBy("component").count().filter(f"count >= {BLOCK_ROWS // 8}")
    )
    return lookup_join(
        rows,
        lookup_join(components, large_components, ["component"], "inner"),
        ["doc_id"],
    ).selectExpr(
        *rows.drop("family").columns,
        "if(component IS NULL, family, struct(true AS is_connected, component AS id)) AS family",
    )


def _components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("doc_id AS source", "root AS target")
    return connected_components(edges).withColumnRenamed("node", "doc_id")
