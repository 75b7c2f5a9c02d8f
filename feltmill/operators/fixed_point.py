"""Fixed-point solver for ``value = step(value)``, with one value per node.

Each iteration is a Spark job, so the iteration count dominates the cost. Anderson acceleration
(Walker and Ni, 2011) starts each iteration from the combination of recent results that minimises the
combined residual. Per-node histories stay distributed; only the residuals' inner products are
collected to the driver to compute the mixing weights.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from feltmill.sources.scratch import materialize_with_metrics

HISTORY_SIZE = 10
MAX_ITERATIONS = 1000

# An accelerated step is rejected if the residual norm is NaN or grows by more than this factor.
_MAX_RESIDUAL_GROWTH = 2.0


def solve_fixed_point(
    initial_values: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate ``step`` over (node, value) rows until no value changes by more than ``tolerance``.

    The tolerance is relative for values with magnitude above 1. ``step`` must return every node
    and must converge under repeated application.
    """
    history = initial_values.selectExpr(
        "node", "array(value) AS results", "CAST(array() AS array<double>) AS changes"
    )
    gram_matrix = np.zeros((0, 0))
    weights = np.ones(1)
    for _ in range(MAX_ITERATIONS):
        updated_history, max_residual, inner_products = _iterate(
            history, weights, len(gram_matrix), step
        )
        if max_residual <= tolerance:
            return updated_history.selectExpr("node", "results[0] AS value")
        if (
            len(weights) > 1
            and not inner_products[0] <= _MAX_RESIDUAL_GROWTH**2 * gram_matrix[0, 0]
        ):
            # Restart from the last accepted result, so the next step is unaccelerated.
            gram_matrix = gram_matrix[:1, :1]
        else:
            previous_gram = gram_matrix[
                : len(inner_products) - 1, : len(inner_products) - 1
            ]
            gram_matrix = np.block(
                [[inner_products[None, :]], [inner_products[1:, None], previous_gram]]
            )
            history = updated_history
        weights = _solve_mixing_weights(gram_matrix)
    raise RuntimeError(
        f"no fixed point within {tolerance} after {MAX_ITERATIONS} iterations"
    )


def _iterate(
    history: DataFrame,
    weights: np.ndarray,
    history_length: int,
    step: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, float, np.ndarray]:
    """Apply ``step`` to the weighted sum of past results. Return the updated history, the maximum
    residual, and the inner products of the latest residual with all retained ones, newest first.
    """
    weight_literals = ", ".join(f"{weight:.17e}D" for weight in weights)
    trial = history.selectExpr(
        "*",
        f"""aggregate(
            transform(array({weight_literals}), (weight, i) -> weight * results[i]),
            0D, (total, term) -> total + term) AS trial""",
    )
    new_length = min(history_length + 1, HISTORY_SIZE)
    next_values = step(trial.selectExpr("node", "trial AS value"))
    updated_history = next_values.join(trial, "node").selectExpr(
        "node",
        f"slice(array_prepend(results, value), 1, {new_length}) AS results",
        f"slice(array_prepend(changes, coalesce(value - trial, double('NaN'))), 1, {new_length}) AS changes",
    )
    updated_history, metrics = materialize_with_metrics(
        updated_history,
        largest="coalesce(max(abs(changes[0]) / greatest(abs(results[0]), 1D)), 0D)",
        **{
            f"product_{i}": f"sum(changes[0] * get(changes, {i}))"
            for i in range(HISTORY_SIZE)
        },
    )
    inner_products = np.array(
        [metrics[f"product_{i}"] for i in range(new_length)], dtype=float
    )
    return updated_history, metrics["largest"], inner_products


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(gram_matrix))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
