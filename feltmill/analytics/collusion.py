"""Statistical screening for collusion. Flagged pairs are candidates for review, not proven cases.

Each pair of players who shared a hand is tested for two signals, using their play elsewhere as the baseline:

* Soft play: they bet and raise far less after the flop when the other is in the pot.
* Chip dumping: within one tournament, one repeatedly builds a pot and then folds to the other.

A stack dumped in a single hand is indistinguishable from an ordinary lost all-in and is not detected.
"""

from pyspark.sql import DataFrame

from feltmill.analytics.opponents import PAIR_KEY, player_pairs_per_hand
from feltmill.functions.play import AGGRESSIVE, POSTFLOP_ACTIONS, count_verbs
from feltmill.functions.sql import aliased, add_columns, named, struct
from feltmill.model.hands import HAND
from feltmill.model.net import compute_player_results
from feltmill.operators.firsts import in_sized_tasks
from feltmill.operators.graphs import connected_components
from feltmill.operators.joins import lookup_join
from feltmill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Family-wise error rate: the probability of flagging any honest pair, regardless of the number of pairs.
FALSE_POSITIVE_RATE = 0.05

# Honest players also adapt to opponents, so only rates beyond these multiples of the baseline count.
BASELINE_SOFT_PLAY = 0.75
BASELINE_SURRENDERS = 3

# A fold counts toward ``surrenders`` if the player has put in at least this many big blinds.
SURRENDER_BB = 5

# Pseudo-count of aggressive actions or surrenders that shrinks a player's baseline toward the global rate.
PRIOR_EVENTS = 3

_COUNTS = {
    "attacks": count_verbs(POSTFLOP_ACTIONS, AGGRESSIVE),
    "options": count_verbs(POSTFLOP_ACTIONS, ["checks", "calls", *AGGRESSIVE]),
    "surrenders": f"if(hand_result = 'folded' AND net_bb <= -{SURRENDER_BB}, 1, 0)",
    "hands": "1",
}


def screen_pairs(rows: DataFrame) -> DataFrame:
    """Return both collusion z-scores and a ``suspicious`` flag for each pair of players who shared a hand.

    ``chip_dumping`` is the pair's highest z-score across tournaments and directions, identified by
    ``dump_tourn_id`` and ``beneficiary``. ``p_value`` is corrected for all tests on the pair, and
    ``adjusted_p`` also for the number of pairs (Bonferroni). Each connected component of suspicious pairs
    forms a ``ring``, identified by its first nickname in sort order, with ``ring_players`` members.
    """
    signals, pair_count = materialize_with_count(_compute_pair_signals(rows))
    pairs = add_columns(
        add_columns(signals, adjusted_p=f"least(p_value * {pair_count}, 1)"),
        suspicious=f"adjusted_p <= {FALSE_POSITIVE_RATE}",
    )
    edges = pairs.filter("suspicious").selectExpr(
        "player_a AS source", "player_b AS target"
    )
    components = materialize(connected_components(edges))
    component_sizes = components.groupBy("component").agg(
        *named(ring_players="count(*)")
    )
    rings = lookup_join(components, component_sizes, ["component"]).selectExpr(
        "node AS player_a", "true AS suspicious", "component AS ring", "ring_players"
    )
    return lookup_join(pairs, rings, ["player_a", "suspicious"]).select(
        *pairs.columns, "ring", "ring_players"
    )


def _compute_pair_signals(rows: DataFrame) -> DataFrame:
    results, row_count = materialize_with_count(
        compute_player_results(rows).selectExpr(
            *HAND, "player", "net_bb", "seated", *aliased(**_COUNTS)
        )
    )
    player_totals, metrics = materialize_with_metrics(
        results.groupBy("player").agg(
            *named(**{name: f"sum({name})" for name in _COUNTS})
        ),
        size="count(*)",
        options_per_attack="coalesce((sum(options) + 1) / (sum(attacks) + 1), 1D)",
        hands_per_surrender="coalesce((sum(hands) + 1) / (sum(surrenders) + 1), 1D)",
    )
    # Without repartitioning, Spark would sort each entire split of the results to collect a hand's seats.
    pair_tournaments = materialize(
        _aggregate_pair_tournaments(in_sized_tasks(results, HAND, row_count))
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in pair_tournaments.drop(*PAIR_KEY, "tourn_id").columns
    }
    pairs = materialize(
        pair_tournaments.groupBy(*PAIR_KEY).agg(
            *named(tournaments="count(*)", total=struct(**sum_exprs))
        )
    )
    for side in "ab":
        side_totals = player_totals.selectExpr(
            f"player AS player_{side}", f"struct(*) AS {side}"
        )
        pairs = lookup_join(
            pairs, side_totals, [f"player_{side}"], size=metrics["size"]
        )

    def z_score_vs_baseline(
        side: str,
        prefix: str,
        events: str,
        trials: str,
        trials_per_event: float,
        multiplier: float,
    ) -> str:
        return _rate_difference_z_score(
            (f"{prefix}{side}_{events}", f"{multiplier} * {prefix}{side}_{trials}"),
            (
                f"{side}.{events} - total.{side}_{events} + {PRIOR_EVENTS}",
                f"{side}.{trials} - total.{side}_{trials} + {PRIOR_EVENTS * trials_per_event!r}D",
            ),
        )

    aggression_scores = (
        z_score_vs_baseline(
            side,
            "total.",
            "attacks",
            "options",
            metrics["options_per_attack"],
            BASELINE_SOFT_PLAY,
        )
        for side in "ab"
    )
    dump_scores = (
        struct(
            z=z_score_vs_baseline(
                side,
                "",
                "surrenders",
                "hands",
                metrics["hands_per_surrender"],
                BASELINE_SURRENDERS,
            ),
            tourn_id="tourn_id",
            beneficiary=f"player_{other}",
        )
        for side, other in ("ab", "ba")
    )
    signals = (
        pair_tournaments.join(
            add_columns(
                pairs, soft_play=f"-({' + '.join(aggression_scores)}) / sqrt(2)"
            ),
            list(PAIR_KEY),
        )
        .groupBy(*PAIR_KEY, "tournaments", "soft_play")
        .agg(
            *named(hands="sum(hands)", dump=f"max(greatest({', '.join(dump_scores)}))")
        )
    )
    return signals.selectExpr(
        *PAIR_KEY,
        *("tournaments", "hands", "soft_play"),
        "dump.z AS chip_dumping",
        "if(dump.z > 0, dump.tourn_id, NULL) AS dump_tourn_id",
        "if(dump.z > 0, dump.beneficiary, NULL) AS beneficiary",
        f"least(2 * {_normal_tail_bound('soft_play')}, 4 * tournaments * {_normal_tail_bound('dump.z')}, 1) AS p_value",
    )


def _aggregate_pair_tournaments(results: DataFrame) -> DataFrame:
    """Sum each side's counts against the other per pair and tournament, weighting hands by 1 / opponents."""
    agg_exprs = {}
    for side, other in ("ab", "ba"):
        agg_exprs |= {
            f"{side}_attacks": f"sum(if({other}.options > 0, {side}.attacks, 0))",
            f"{side}_options": f"sum(if({other}.options > 0, {side}.options, 0))",
            f"{side}_surrenders": f"sum(if({other}.gain > 0, {side}.surrenders, 0))",
            f"{side}_hands": f"sum(1 / ({side}.seated - 1))",
        }
    fields = {name: name for name in ("seated", *_COUNTS)}
    return (
        player_pairs_per_hand(results, **fields)
        .groupBy(*PAIR_KEY, "tourn_id")
        .agg(*named(hands="count(*)", **agg_exprs))
    )


def _rate_difference_z_score(
    observed: tuple[str, str], baseline: tuple[str, str]
) -> str:
    """Return SQL for the z-score of an observed rate against a baseline, each given as (events, trials).

    Uses the signed root of the likelihood ratio statistic, which unlike a plain z-score holds for rare events.
    """
    pooled_rate = f"({observed[0]} + {baseline[0]}) / ({observed[1]} + {baseline[1]})"
    terms = (
        f"if({k} > 0, ({k}) * ln(({k}) / ({pooled_rate} * ({n}))), 0)"
        for k, n in (observed, baseline)
    )
    return f"sign({observed[0]} - {pooled_rate} * ({observed[1]})) * sqrt(2 * greatest({' + '.join(terms)}, 0))"


def _normal_tail_bound(z: str) -> str:
    """Return SQL for a tight upper bound on the normal tail P(Z > z) (Abramowitz and Stegun, 7.1.13)."""
    return f"if({z} > 0, sqrt(2 / pi()) * exp(-{z} * {z} / 2) / ({z} + sqrt({z} * {z} + 8 / pi())), 1)"
