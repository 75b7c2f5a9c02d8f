"""Graph analytics across all players: player pools, chip flows and skill ratings."""

from pyspark.sql import DataFrame

from feltmill.analytics.opponents import player_pairs_per_hand
from feltmill.functions.sql import named
from feltmill.model.hands import HAND
from feltmill.model.net import compute_player_results
from feltmill.model.rows import usable_rows
from feltmill.operators.graphs import connected_components, page_rank
from feltmill.operators.joins import lookup_join
from feltmill.operators.ratings import fit_bradley_terry
from feltmill.sources.scratch import materialize

# Prior: every rated player gets this many wins and this many losses against an average opponent.
PRIOR_GAMES = 5


def player_pools(rows: DataFrame) -> DataFrame:
    """Assign each player to a pool: their connected component in the graph of shared hands.

    Linking each hand's players to its first nickname in sort order gives the same components as linking
    all pairs. The self-loop on that nickname counts the hand exactly once.
    """
    hand_players = (
        usable_rows(rows).groupBy(*HAND).agg(*named(players="collect_set(player)"))
    )
    edges = materialize(
        hand_players.selectExpr(
            "array_min(players) AS source", "explode(players) AS target"
        )
        .groupBy("source", "target")
        .agg(*named(hands="count(*)"))
    )
    hand_counts = edges.filter("source = target").selectExpr("source AS node", "hands")
    components = materialize(
        connected_components(edges).join(hand_counts, "node", "left")
    )
    pools = components.groupBy("component").agg(
        *named(pool_players="count(*)", pool_hands="sum(hands)")
    )
    return lookup_join(components, pools, ["component"]).selectExpr(
        "node AS player", "component AS pool", "pool_players", "pool_hands"
    )


def chip_flow_rank(rows: DataFrame) -> DataFrame:
    """Compute each player's PageRank in the chip flow graph, with their total big blinds won and lost."""
    transfers = player_pairs_per_hand(
        compute_player_results(rows).filter("net_bb <> 0")
    ).selectExpr(
        """stack(2, player_b, player_a, a_won_bb, player_a, player_b, b_won_bb)
            AS (source, target, paid)"""
    )
    edges = materialize(
        transfers.filter("paid > 0")
        .groupBy("source", "target")
        .agg(*named(weight="sum(paid)"))
    )
    all_players = usable_rows(rows).selectExpr(
        "player AS node", "0D AS won", "0D AS lost"
    )
    player_totals = materialize(
        all_players.union(
            edges.selectExpr("stack(2, target, weight, 0D, source, 0D, weight)")
        )
        .groupBy("node")
        .agg(*named(won_bb="sum(won)", lost_bb="sum(lost)"))
    )
    return player_totals.join(
        page_rank(player_totals, edges), "node"
    ).withColumnRenamed("node", "player")


def skill_ratings(rows: DataFrame) -> DataFrame:
    """Estimate each player's Bradley-Terry strength from tournament finishing order."""
    standings = (
        usable_rows(rows.filter("final_rank >= 1"))
        .selectExpr("tourn_id AS field", "player AS node", "final_rank")
        .groupBy("field", "node")
        .agg(*named(place="max(final_rank)"))
    )
    return fit_bradley_terry(standings, PRIOR_GAMES).withColumnRenamed("node", "player")
