"""Mix sources to target weights using pivotal rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected number of copies. The integer part is
always taken. The fractional parts are rounded pairwise: probability moves at random between two documents
until one reaches 0 or 1, preserving each document's expected word count and the pair's total. Each group
leaves at most one document unrounded, which is paired with those of other groups at the next tree level.
A source of any size therefore misses its target by at most half a document.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, struct, when

from feltmill.functions.sql import PRECEDING_ROWS_FRAME, add_columns, named
from feltmill.llm.identity import deduplicate_by_id
from feltmill.operators.joins import lookup_join, lookup_join_by_id
from feltmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of documents per node of the rounding tree.
FAN_IN = 4096

_WORD_COUNT_EXPR = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"
_ROUNDING_SCHEMA = (
    "doc_id bigint, source_id bigint, node bigint, size bigint, chance double"
)

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: dict[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is cycled over
    the sources in code point order, null last. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed to the other sources by weight.

    Returns one row per document with ``doc_id``, ``size`` (word count), its source's ``source_size`` and
    ``target``, ``taken`` (words across all copies), ``copies`` and ``source``. Null is a separate source.
    A text that is null or has no words has size 0 and is never sampled. Rows with a null id are dropped, ids
    are deduplicated, and other columns are ignored. Sampling is deterministic given the ids and seed.
    Texts are never split, regardless of length. Empty input gives an empty plan.
    """
    columns = (
        col(doc_id).cast("bigint"),
        col(text).cast("string"),
        col(source).cast("string"),
    )
    unique_docs = deduplicate_by_id(
        docs.select(*columns).toDF("doc_id", "text", "source"), "doc_id"
    )
    # Wrap the source in a struct to make the join key null-safe.
    key = "struct(source IS NULL AS last, source) AS key"
    sizes = materialize(
        unique_docs.selectExpr(
            "doc_id", key, f"bigint(coalesce({_WORD_COUNT_EXPR}, 0)) AS size"
        )
    )
    totals = sizes.groupBy("key").agg(
        *named(source_size="sum(size)", leaves=f"ceil(count(*) / {FAN_IN})")
    )
    sources = _with_weights(_with_source_ids(totals), weights)
    sources, metrics = materialize_with_metrics(
        _with_targets(sources, share, max_copies),
        size="count(*)",
        leaves="coalesce(max(leaves), 1)",
    )

    rate = f"if(size = 0, 0, least(target / source_size, {max_copies}))"
    rates = materialize(
        add_columns(
            lookup_join(sizes, sources, ["key"], "inner", metrics["size"]), rate=rate
        )
    )
    fractions = rates.filter("rate > floor(rate)").selectExpr(
        "doc_id",
        "source_id",
        "pmod(xxhash64(doc_id), leaves) AS node",
        "size",
        "rate - floor(rate) AS chance",
    )
    sampled = add_columns(
        _round_hierarchically(fractions, metrics["leaves"], seed), extra="1"
    )
    return add_columns(
        rates.join(sampled, "doc_id", "left"),
        copies="int(floor(rate)) + coalesce(extra, 0)",
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "key.source",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Replicate each document the plan was built from, with all its columns, by its planned copy count.

    Most documents use the most common copy count in their source. Only the ids of the exceptions are
    joined to the texts, and they are broadcast if there are few enough.
    """
    plan = materialize(plan.selectExpr("doc_id", "struct(source) AS key", "copies"))
    counts = plan.groupBy("key", "copies").count()
    modes, num_sources = materialize_with_count(
        counts.groupBy("key").agg(*named(usual="max(struct(count, copies)).copies"))
    )
    overrides = (
        lookup_join(plan, modes, ["key"], "inner", num_sources)
        .filter("copies <> usual")
        .select("doc_id", "copies")
    )

    key = struct(col(source).cast("string").alias("source")).alias("key")
    unique_docs = deduplicate_by_id(docs, doc_id).select(
        col(doc_id).alias("doc_id"), key, struct("*").alias("row")
    )
    joined = lookup_join_by_id(
        lookup_join(unique_docs, modes, ["key"], "inner", num_sources),
        overrides,
        "doc_id",
    )
    return joined.selectExpr(
        "row", "explode(array_repeat(0, coalesce(copies, usual)))"
    ).select("row.*")


def _with_source_ids(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``source_id`` in key order. Only the per-partition counts go through a single task."""
    ordered = materialize(
        sources.orderBy("key").selectExpr("*", "monotonically_increasing_id() AS place")
    )
    indexed = add_columns(ordered, part=f"shiftright(place, {_ROW_BITS})")
    counts = indexed.groupBy("part").count()
    offsets = counts.selectExpr(
        "part", f"sum(count) OVER (ORDER BY part {PRECEDING_ROWS_FRAME}) AS before"
    )
    return indexed.join(offsets, "part").selectExpr(
        *sources.columns,
        f"coalesce(before, 0) + place - shiftleft(part, {_ROW_BITS}) AS source_id",
    )


def _with_weights(
    sources: DataFrame, weights: dict[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, dict) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, dict):
        named_weights = (
            when(col("key.source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        weight = coalesce(*named_weights, lit(0.0))
    else:
        weight = get(lit(values), (col("source_id") % len(values)).cast("int"))
    return materialize(sources.withColumn("weight", weight))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap, level = f"source_size * {max_copies}", 0.0
    while True:
        capped = f"weight * {level!r}D > {cap}"
        next_level = sources.selectExpr(
            f"try_divide(sum(source_size) * {share!r}D - sum(if({capped}, {cap}, 0)), sum(if({capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return add_columns(sources, target=f"least(weight * {level!r}D, {cap})")
        level = next_level


def _round_hierarchically(fractions: DataFrame, num_nodes: int, seed: int) -> DataFrame:
    """Return the ids that get an extra copy. Each source's last fraction is rounded to the nearest integer."""
    sampled = []
    for level in itertools.count():
        draws = add_columns(
            fractions,
            draw=f"shiftrightunsigned(xxhash64({seed}, {level}, doc_id), 11) / {2**53}D",
        )
        rounded = materialize(
            draws.groupBy("source_id", "node").applyInArrow(
                round_node, _ROUNDING_SCHEMA
            )
        )
        sampled.append(
            rounded.filter("chance = 1" if num_nodes > 1 else "chance >= 0.5").select(
                "doc_id"
            )
        )
        if num_nodes == 1:
            return reduce(DataFrame.union, sampled)
        num_nodes = -(-num_nodes // FAN_IN)
        fractions = rounded.filter("chance > 0 AND chance < 1").withColumn(
            "node", expr(f"node DIV {FAN_IN}")
        )


def round_node(docs: pa.Table) -> pa.Table:
    """Round all but one ``chance`` to 0 or 1, preserving each expected value and the sum of ``chance * size``.

    The largest documents are paired first, so the one left unrounded tends to be small.
    """
    docs = docs.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes = docs["size"].to_pylist()
    draws = docs["draw"].to_pylist()
    masses = [
        probability * size
        for probability, size in zip(docs["chance"].to_pylist(), sizes, strict=True)
    ]
    pivot = 0
    for i in range(1, len(docs)):
        total = masses[pivot] + masses[i]
        upper = min(total, sizes[pivot])
        lower = max(total - sizes[i], 0)
        receiver, donor = (
            (pivot, i)
            if draws[i] * (upper - lower) < masses[pivot] - lower
            else (i, pivot)
        )
        masses[receiver] = min(total, sizes[receiver])
        masses[donor] = min(total - masses[receiver], sizes[donor])
        pivot = donor if total >= sizes[receiver] else receiver
    probabilities = pa.array(
        [mass / size for mass, size in zip(masses, sizes, strict=True)], pa.float64()
    )
    return docs.drop_columns(["chance", "draw"]).append_column("chance", probabilities)
