"""Betting statistics across all players, computed from the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feltmill.functions.play import AGGRESSIVE, DECISIONS, is_one_of, reached_showdown
from feltmill.functions.sql import add_columns, named, over
from feltmill.model.hands import HAND
from feltmill.operators.firsts import top_n_per_key
from feltmill.operators.joins import lookup_join
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    STAR_KEYS,
    STREETS,
)
from feltmill.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def bet_size_quantiles(fact: DataFrame, dim_hand: DataFrame) -> DataFrame:
    """Compute approximate quantiles of bet and raise sizes relative to the pot, by table size and street."""
    bets = fact.filter(
        f"{is_one_of('verb', AGGRESSIVE)} AND total_pot - added_value > 0"
    ).selectExpr(
        *OWNER_HAND_KEY,
        "street",
        "verb",
        "added_value / (total_pot - added_value) AS size",
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(size, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        bets.join(dim_hand, list(OWNER_HAND_KEY))
        .groupBy("table_size", "street", "verb")
        .agg(
            *named(actions="count(*)", min_size="min(size)", max_size="max(size)"),
            *named(
                **{
                    name: f"{quantiles_expr}[{index}]"
                    for index, name in enumerate(QUANTILES)
                }
            ),
        )
    )


def frequent_lines(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most common betting lines on each street and how often they end in a showdown."""
    events = add_columns(fact, showdown=f"max({reached_showdown()}) {over(HAND)}")
    lines = (
        events.filter(is_one_of("verb", DECISIONS))
        .groupBy(*HAND, "street", "showdown")
        .agg(*named(verbs="sort_array(collect_list(struct(action_order, verb))).verb"))
    )
    line_counts = materialize(
        add_columns(lines, betting_line="array_join(verbs, ' ')")
        .groupBy("street", "betting_line")
        .agg(*named(hands="count(*)", showdown_hands="count_if(showdown)"))
    )
    street_totals = line_counts.groupBy("street").agg(*named(street_hands="sum(hands)"))
    top_lines = top_n_per_key(
        line_counts, ["street"], ["hands DESC", "betting_line"], top_n, "line_rank"
    )
    return lookup_join(
        top_lines, street_totals, ["street"], size=len(STREETS)
    ).selectExpr(
        "street",
        "line_rank",
        "betting_line",
        "hands",
        "hands / street_hands AS street_share",
        "showdown_hands",
    )


def action_distribution(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute action frequencies for tournament winners and other players, by buy-in, table size and street.

    Events are pre-aggregated to each dimension's join key, so a large tournament or a very active
    player contributes only a few rows and does not skew the join.
    """

    def sum_measures(df: DataFrame, *keys: str) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in ("actions", "priced", "added_bb")}
        return df.groupBy(*keys, "table_size", "street", "verb").agg(
            *named(**sum_exprs)
        )

    def join_dimension(df: DataFrame, dimension: str) -> DataFrame:
        return df.join(star_tables[dimension], list(STAR_KEYS[dimension]))

    events = add_columns(
        join_dimension(
            star_tables[FACT].filter(is_one_of("verb", DECISIONS)), DIM_HAND
        ),
        actions="1L",
        priced="if(big_blind > 0 AND added_value IS NOT NULL, 1L, 0L)",
        added_bb="if(big_blind > 0, added_value / big_blind, NULL)",
    )
    player_totals = add_columns(
        join_dimension(
            sum_measures(events, *STAR_KEYS[DIM_FINAL_RANK]), DIM_FINAL_RANK
        ),
        finish="CASE WHEN final_rank = 1 THEN 'winner' WHEN final_rank < 0 THEN 'unknown' ELSE 'out' END",
    )
    tournament_totals = join_dimension(
        sum_measures(player_totals, *OWNER_TOURNAMENT_KEY, "finish"), DIM_TOURNAMENT
    )
    partition_cols = ["buy_in", "table_size", "finish", "street"]
    return sum_measures(tournament_totals, "buy_in", "finish").selectExpr(
        *partition_cols,
        "verb",
        "actions",
        f"actions / sum(actions) {over(partition_cols)} AS verb_share",
        "try_divide(added_bb, priced) AS mean_added_bb",
    )
