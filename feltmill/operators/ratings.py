"""Bradley-Terry strength estimation from finishing orders, scalable to any field size.

Each pair of entrants in a field with different places is one contest, but the pairs are never
materialized. The fit only needs each entrant's expected wins, the sum of ``s / (s + t)`` over the
field's strengths ``t``. For strengths close to a centre ``c``, this expands to a geometric series:

    s / (s + t) = (1 - q) * sum((q * (1 - t / c)) ** k for k = 0, 1, ...),    q = c / (s + c)

A field can therefore be summarised by a few power sums of ``1 - t / c`` per strength band, computed
with ordinary aggregations. Each entrant is then joined to the field's bands instead of its members.
"""

from functools import reduce

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, struct
from feltmill.operators.fixed_point import solve_fixed_point
from feltmill.operators.joins import HotKeys, lookup_join, repeated_lookup
from feltmill.operators.running import with_running_aggregates
from feltmill.sources.scratch import materialize, materialize_with_count

# This band width (in log-strength) and number of terms keep the truncation error below 1e-11 per contest.
_BAND_WIDTH = 0.25
_SERIES_TERMS = 11

# Soft limit on the Newton step size, which damps updates far from the solution.
_MAX_STEP_SIZE = 3


def fit_bradley_terry(
    results: DataFrame, prior_games: int, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``contests``, ``wins`` and ``strength`` per ``node`` from (field, node, place) results.

    As a prior, each entrant gets ``prior_games`` wins and as many losses against an opponent of
    strength 1. This fixes the scale and keeps the strength of an unbeaten entrant finite.
    """
    entries = materialize(_with_contest_counts(materialize(results)))
    node_stats, node_count = materialize_with_count(
        entries.groupBy("node").agg(
            *named(
                contests="sum(contests)", wins="sum(wins)", untied="count_if(tied = 1)"
            )
        )
    )
    # An entrant's opponents are the whole field (tie 0) minus those with the same place. Without a tie,
    # only the self-comparison is subtracted, which is exactly half an expected win.
    groups_expr = (
        f"array({struct(tie='0L', sign='1D')}, {struct(tie='place', sign='-1D')})"
    )
    memberships = entries.selectExpr(
        "node", "field", f"inline(slice({groups_expr}, 1, if(tied = 1, 1, 2)))"
    )
    memberships = materialize(
        lookup_join(memberships, node_stats, ["node"], size=node_count)
    )
    hot_fields = HotKeys(memberships, ["field", "tie"])

    with repeated_lookup(memberships, ["node"], node_count) as join_memberships:

        def update_strengths(log_strengths: DataFrame) -> DataFrame:
            members = join_memberships(log_strengths)
            return _newton_step(
                hot_fields.join(members, _aggregate_bands(members)), prior_games
            )

        fitted = solve_fixed_point(
            node_stats.selectExpr("node", "0D AS value"), update_strengths, tolerance
        )
    return node_stats.join(fitted, "node").selectExpr(
        "node", "contests", "wins", "exp(value) AS strength"
    )


def _with_contest_counts(results: DataFrame) -> DataFrame:
    """Add pairwise ``contests`` and ``wins`` counts, dropping results with no contests."""
    place_counts = results.groupBy("field", "place").agg(*named(tied="count(*)"))
    place_counts = with_running_aggregates(
        place_counts, ["field"], ["place"], sums={"not_beaten": "tied"}
    )
    field_sizes = results.groupBy("field").agg(*named(entrants="count(*)"))
    with_counts = lookup_join(
        lookup_join(results, place_counts, ["field", "place"]), field_sizes, ["field"]
    )
    return add_columns(
        with_counts, contests="entrants - tied", wins="entrants - not_beaten"
    ).filter("contests > 0")


def _aggregate_bands(members: DataFrame) -> DataFrame:
    """Compute the centre and power sums of each non-empty strength band, per field and tie group."""
    banded = add_columns(
        members, centre=f"rint(value / {_BAND_WIDTH}D) * {_BAND_WIDTH}D"
    )
    power_sums = {
        f"sum_{k}": f"sum(pow(-expm1(value - centre), {k}))"
        for k in range(_SERIES_TERMS)
    }
    return banded.groupBy("field", "tie", "centre").agg(*named(**power_sums))


def _newton_step(member_bands: DataFrame, prior_games: int) -> DataFrame:
    """Apply a damped Newton update to each log-strength to match expected and observed win log-odds."""
    series = reduce(
        lambda acc, k: f"sum_{k} + q * ({acc})", reversed(range(_SERIES_TERMS)), "0D"
    )
    prior_win_prob = "(1 / (1 + exp(-value)))"
    prior_wins = f"{2 * prior_games} * {prior_win_prob}"
    # The slope only affects the step size, so it can approximate each band's members by the band centre.
    totals = (
        add_columns(member_bands, q="1 / (1 + exp(value - centre))")
        .groupBy("node", "value", "contests", "wins", "untied")
        .agg(
            *named(
                expected=f"sum(sign * (1 - q) * ({series})) - untied / 2 + {prior_wins}",
                slope=f"sum(sign * (1 - q) * q * sum_0) + {prior_wins} * (1 - {prior_win_prob})",
            )
        )
    )
    games = f"(contests + {2 * prior_games})"
    observed_wins = f"(wins + {prior_games})"
    residual = f"ln({observed_wins} / ({games} - {observed_wins})) - ln(try_divide(expected, {games} - expected))"
    step = (
        f"({residual}) * try_divide(expected * ({games} - expected), {games} * slope)"
    )
    return totals.selectExpr(
        "node", f"value + {_MAX_STEP_SIZE} * tanh({step} / {_MAX_STEP_SIZE}) AS value"
    )
