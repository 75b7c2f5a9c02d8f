"""Connected components and PageRank over a table of edges."""

import itertools

from pyspark.sql import DataFrame

from feltmill.functions.sql import named
from feltmill.operators.fixed_point import solve_fixed_point
from feltmill.operators.joins import lookup_join, repeated_lookup
from feltmill.sources.scratch import materialize, materialize_with_count

# Number of PageRank propagation steps between materialized iterations.
_HOPS_PER_ITERATION = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected (source, target) edges with the smallest node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash. Each pass shrinks the graph by a constant fraction, so even a long chain takes a
    logarithmic number of passes. Isolated nodes must be supplied as self-loops.
    """
    edges = materialize(edges.select("source", "target").distinct())
    contractions = []
    for seed in itertools.count():
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node",
            f"""least(
                struct(xxhash64({seed}, source) AS hash, source AS node),
                struct(xxhash64({seed}, target) AS hash, target AS node)) AS lowest""",
        )
        contraction = materialize_with_count(
            endpoints.groupBy("node").agg(*named(root="min(lowest).node"))
        )
        contractions.append(contraction)
        edges, edge_count = materialize_with_count(
            _relabel(_relabel(edges, "source", *contraction), "target", *contraction)
            .filter("source <> target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        if not edge_count:
            break

    roots, node_count = contractions.pop()
    for previous_roots, _ in reversed(contractions):
        roots, node_count = materialize_with_count(
            _relabel(previous_roots, "root", roots, node_count)
        )
    components = roots.groupBy("root").agg(*named(component="min(node)"))
    return lookup_join(roots, components, ["root"], size=node_count).select(
        "node", "component"
    )


def _relabel(
    rows: DataFrame, column: str, roots: DataFrame, node_count: int
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS _merged")
    return lookup_join(rows, root_lookup, [column], size=node_count).selectExpr(
        *(
            f"coalesce(_merged, {name}) AS {name}" if name == column else name
            for name in rows.columns
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from (source, target, weight) edges.

    Dangling nodes distribute their score uniformly, as teleportation does. Both only scale the
    solution, so the iteration omits the dangling contribution and the result is normalised once.
    """
    nodes, node_count = materialize_with_count(nodes.select("node"))
    out_weights = edges.groupBy("source").agg(*named(outflow="sum(weight)"))
    transitions = lookup_join(
        edges, out_weights, ["source"], size=node_count
    ).selectExpr("source AS node", "target", "weight / outflow AS share")
    # Zero-weight self-loops keep nodes with no incoming edges in the iteration.
    self_loops = nodes.selectExpr("node", "node AS target", "0D AS share")

    with repeated_lookup(
        materialize(transitions.union(self_loops)), ["node"], node_count
    ) as join_edges:

        def propagate_scores(scores: DataFrame) -> DataFrame:
            for _ in range(_HOPS_PER_ITERATION):
                contributions = join_edges(scores).selectExpr(
                    "target AS node", "value * share AS part"
                )
                scores = contributions.groupBy("node").agg(
                    *named(value=f"{1 - damping}D + {damping}D * sum(part)")
                )
            return scores

        scores = solve_fixed_point(
            nodes.selectExpr("node", "1D AS value"), propagate_scores, tolerance
        )
    total_score = scores.agg({"value": "sum"}).first()[0] or 1.0
    return scores.selectExpr("node", f"value / {total_score:.17e}D AS score")
