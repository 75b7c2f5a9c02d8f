"""Re-identification risk metrics for hands and players in plaintext or pseudonymized fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.fact import BOARD_CARDS
from feltmill.model.hands import HAND
from feltmill.privacy.pseudonyms import Pseudonymizer
from feltmill.sources.scratch import materialize

# k-anonymity threshold: a hand is easy to link if fewer than k hands, including itself, have its fingerprint.
MIN_ANONYMITY_SET_SIZE = 5


def compute_fingerprint_risk(fact_df: DataFrame) -> DataFrame:
    """Count the hands identifiable by board and bet sequence alone, grouped by last street."""
    anonymity_sets_df = (
        _compute_fingerprints(fact_df)
        .groupBy("last_street", "fingerprint")
        .agg(*named(crowd="count(*)"))
    )
    street_stats_df = anonymity_sets_df.groupBy("last_street").agg(
        *named(
            hands="sum(crowd)",
            fingerprints="count(*)",
            unique_hands="count_if(crowd = 1)",
            rare_hands=f"sum(if(crowd < {MIN_ANONYMITY_SET_SIZE}, crowd, 0))",
            largest_crowd="max(crowd)",
        )
    )
    return add_columns(street_stats_df, unique_share="unique_hands / hands")


def compute_volume_profiles(fact_df: DataFrame) -> DataFrame:
    """Count players per play volume profile. A player with a unique profile can be singled out."""
    player_stats_df = (
        fact_df.groupBy(*HAND, "player")
        .agg(*named(events="count(*)"))
        .groupBy("player")
        .agg(
            *named(
                tournaments="count(DISTINCT tourn_id)",
                hands="count(*)",
                events="sum(events)",
            )
        )
    )
    owners_df = fact_df.selectExpr(
        "owner_name AS player", "true AS is_owner"
    ).distinct()
    return (
        player_stats_df.join(owners_df, "player", "left")
        .fillna(False, ["is_owner"])
        .groupBy("is_owner", "tournaments", "hands")
        .agg(*named(players="count(*)", events="sum(events)"))
    )


def audit_linkage(
    fact_df: DataFrame, attacker_fact_df: DataFrame, pseudonym: Pseudonymizer
) -> DataFrame:
    """Simulate a linkage attack on the export of a plaintext fact table and return the re-identifiable pseudonyms.

    Two hands match if they have a board and share a fingerprint that is unique in both tables. The events
    of matched hands link pseudonyms to nicknames. Each pseudonym is assigned the ``nickname`` supported by
    the most hands, and all of its hands count as exposed, matched or not. Only the few players in the
    result are hashed.
    """
    fingerprints_df = materialize(_compute_fingerprints(fact_df))
    attacker_fingerprints_df = _filter_unique_fingerprints(
        _compute_fingerprints(attacker_fact_df), "nicknames"
    )
    matches_df = _filter_unique_fingerprints(fingerprints_df, "players").join(
        attacker_fingerprints_df, "fingerprint"
    )
    top_nickname_expr = "min(struct(-hands, nickname)).nickname"
    links_df = (
        matches_df.selectExpr(
            "inline(array_distinct(arrays_zip(players, nicknames))) AS (player, nickname)"
        )
        .groupBy("player", "nickname")
        .agg(*named(hands="count(*)"))
        .groupBy("player")
        .agg(
            *named(
                nickname=top_nickname_expr,
                linked_hands="max(hands)",
                candidates="count(*)",
            )
        )
    )
    exposure_df = (
        fingerprints_df.selectExpr(
            "tourn_id", "explode(array_distinct(players)) AS player"
        )
        .groupBy("player")
        .agg(
            *named(
                exposed_hands="count(*)", exposed_tournaments="count(DISTINCT tourn_id)"
            )
        )
    )
    return links_df.join(exposure_df, "player").select(
        pseudonym("player").alias("pseudonym"),
        *(
            "nickname",
            "linked_hands",
            "candidates",
            "exposed_hands",
            "exposed_tournaments",
        ),
        expr("player = nickname AS is_correct"),
    )


def _compute_fingerprints(fact_df: DataFrame) -> DataFrame:
    """Return one row per hand with the SHA-256 digest of its board and bets, and the player of each event."""
    event_expr = struct(
        seen=struct("action_order", "street", "verb", "added_value", *BOARD_CARDS),
        player="player",
    )
    hands_df = fact_df.groupBy(*HAND).agg(
        *named(events=f"sort_array(collect_list({event_expr}))")
    )
    board_fields = ", ".join(f"e.{card}" for card in BOARD_CARDS)
    return hands_df.selectExpr(
        "tourn_id",
        "element_at(events, -1).seen.street AS last_street",
        "unhex(sha2(to_json(events.seen), 256)) AS fingerprint",
        f"exists(events.seen, e -> coalesce({board_fields}) IS NOT NULL) AS has_board",
        "events.player AS players",
    )


def _filter_unique_fingerprints(df: DataFrame, players_alias: str) -> DataFrame:
    counts_df = (
        df.filter("has_board")
        .groupBy("fingerprint")
        .agg(*named(crowd="count(*)", **{players_alias: "min(players)"}))
    )
    return counts_df.filter("crowd = 1").drop("crowd")
