"""Three probabilities learnt from the archive, each judged on tournaments it has not seen.

An ``*_examples`` function gives one row per example: its key, its label, and ``features``, made only
of what was known at the table at that moment. :func:`train` fits and saves a model; :func:`score`
applies a saved one to examples of new hands.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from feltmill.analytics.situations import with_players_left
from feltmill.functions.cards import (
    max_suit_count,
    rank_value,
    disjoint_union,
    with_scores,
)
from feltmill.functions.play import (
    AGGRESSIVE,
    RESPONSES,
    SAW_FLOP,
    count_verbs,
    has_verb,
    is_one_of,
    reached_showdown,
    won,
)
from feltmill.functions.sql import PRECEDING_ROWS_FRAME, add_columns, named, over
from feltmill.model.events import PRECEDING_EVENTS_WINDOW
from feltmill.model.fact import build_events_with_cards, with_card_masks
from feltmill.model.hands import HAND, partition_by_hand
from feltmill.model.replay import replay_events
from feltmill.operators.joins import lookup_join
from feltmill.schema import HAND_KEY, PLAYER_HAND_KEY, STREETS
from feltmill.sources.scratch import materialize, materialize_with_metrics
from feltmill.sources.sinks import write_table

# Whole tournaments are held out, since hands of one tournament share players and stacks.
SPLITS = 5
IS_HELD_OUT = f"tourn_id % {SPLITS} = 0"

# A player's own fold rate counts as much as an even chance after this many decisions.
_PRIOR_DECISION_COUNT = 10


def train(examples: DataFrame, label: str, folder: str) -> DataFrame:
    """Fit a logistic regression and return the held-out examples with their ``probability``.

    Writes ``<folder>/model``, and in ``<folder>/errors`` the mean squared error on the held-out
    examples of the model and of always predicting the training share.
    """
    examples, training = materialize_with_metrics(
        examples,
        share=f"avg(if({IS_HELD_OUT}, NULL, CAST({label} AS double)))",
        width="coalesce(max(size(features)), 1)",
    )
    # Two nearly weightless examples, one of each label, keep the fit defined on any archive.
    anchors = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {training['width']})", "CAST(id AS double)", "1e-3D"
    )
    known = examples.filter(f"NOT ({IS_HELD_OUT})").selectExpr(
        "features", f"CAST({label} AS double) AS label", "1D AS weight"
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.005, tol=1e-4, maxIter=100
    ).fit(known.union(anchors).withColumn("features", array_to_vector("features")))
    model.save(f"{folder}/model")

    held_out = _with_probability(model, examples.filter(IS_HELD_OUT))
    baseline = 0.5 if training["share"] is None else training["share"]
    errors = held_out.agg(
        *named(
            test_examples="count(*)",
            model_error=f"avg(pow(probability - CAST({label} AS double), 2))",
            baseline_error=f"avg(pow({baseline}D - CAST({label} AS double), 2))",
        )
    )
    write_table(errors, f"{folder}/errors")
    return held_out


def score(examples: DataFrame, folder: str) -> DataFrame:
    """The examples with the ``probability`` that the model saved by :func:`train` gives them."""
    return _with_probability(LogisticRegressionModel.load(f"{folder}/model"), examples)


def flop_win_examples(rows: DataFrame) -> DataFrame:
    """Each finished hand in which an owner saw the flop, and whether they ``won``."""
    raises = count_verbs("preflop_actions", ["raises"])
    stayed = f"NOT {has_verb('preflop_actions', ['folds'])}"
    seats = add_columns(
        partition_by_hand(rows),
        own_raises=raises,
        all_raises=f"sum({raises}) {over(HAND)}",
        contenders=f"count_if({stayed}) {over(HAND)}",
        any_all_in=f"max(preflop_all_in OR ante_all_in) {over(HAND)}",
    ).filter(f"player = owner_name AND {SAW_FLOP} AND total_pot_log IS NOT NULL")

    hole = ", ".join(rank_value(f"get(owner_cards, {place})") for place in range(2))
    flop = ", ".join(rank_value(f"get(board_flop, {place})") for place in range(3))
    rated = add_columns(
        with_scores(
            with_card_masks(seats),
            score=disjoint_union("owner_mask", "flop_mask"),
            flop_score="flop_mask",
        ),
        high=f"greatest({hole})",
        low=f"least({hole})",
        flop_high=f"greatest({flop})",
        won=won(),
    )
    features = [
        "ln(greatest(contenders - 1, 1))",
        "score > flop_score",
        "score > flop_score AND score >= 3",
        "score > flop_score AND score >= 4",
        "score > flop_score AND (flop_high IN (high, low) OR low > flop_high)",
        "flop_score > 1",
        f"{max_suit_count('(owner_mask | flop_mask)')} = 4",
        "high",
        "low",
        "high = low",
        "high > flop_high",
        "own_raises > 0",
        "all_raises > own_raises",
        "any_all_in",
        "seat_position = 'button'",
        "ln(try_divide(start_stack, big_blind))",
    ]
    return _build_examples(rated, [*PLAYER_HAND_KEY, "won"], features)


def fold_to_bet_examples(rows: DataFrame) -> DataFrame:
    """Each answer to a bet after the flop, and whether it was ``folded``."""
    on_street = over([*HAND, "street_no"], ["action_order"], PRECEDING_ROWS_FRAME)
    own = over(
        [*HAND, "player_no"], ["street_no", "action_order"], PRECEDING_ROWS_FRAME
    )
    own_on_street = over(
        [*HAND, "player_no", "street_no"], ["action_order"], PRECEDING_ROWS_FRAME
    )
    events = add_columns(
        replay_events(rows),
        behind=f"start_stack - coalesce(sum(added_value) {own}, 0)",
        held=f"coalesce(sum(added_value) {own_on_street}, 0)",
        own_attacks=f"count_if(street_no > 0 AND {is_one_of('verb', AGGRESSIVE)}) {own}",
        own_calls=f"count_if(street_no > 0 AND verb = 'calls') {own}",
        own_checks=f"count_if(street_no > 0 AND verb = 'checks') {own}",
        own_opens=f"count_if(street_no = 0 AND verb = 'raises') {own}",
        bets=f"count_if(verb = 'bets') {on_street}",
        raises=f"count_if(verb = 'raises') {on_street}",
        level=f"max(total_value) {on_street}",
        pot=f"sum(added_value) {PRECEDING_EVENTS_WINDOW}",
    )
    answers = with_players_left(events).filter(
        f"street_no > 0 AND bets > 0 AND {is_one_of('verb', RESPONSES)}"
    )
    price = "greatest(least(level - held, behind), 0)"
    features = [
        f"least(try_divide({price}, pot), 2)",
        f"least(try_divide({price}, behind), 1)",
        "ln(try_divide(pot, big_blind))",
        "street = 'turn'",
        "street = 'river'",
        "raises > 0",
        "held > 0",
        "action_index > 1",
        "players_left > 2",
        "own_attacks > 0",
        "own_calls > 0",
        "own_checks",
        "own_opens > 0",
    ]
    labelled = add_columns(
        answers, folded="verb = 'folds'", split=f"tourn_id % {SPLITS}"
    )
    columns = [*HAND_KEY, "action_order", "player", "folded"]
    examples = materialize(_build_examples(labelled, [*columns, "split"], features))
    return lookup_join(
        examples, _encode_fold_log_odds(examples), ["player", "split"]
    ).selectExpr(
        *columns, "array_append(features, coalesce(fold_odds, 0D)) AS features"
    )


def _encode_fold_log_odds(examples: DataFrame) -> DataFrame:
    """For each player and split, their log-odds of folding in the other training splits."""
    by_split = (
        examples.filter(f"NOT ({IS_HELD_OUT})")
        .groupBy("player", "split")
        .agg(*named(folds="count_if(folded)", stays="count_if(NOT folded)"))
    )
    others = f"explode(array_remove(sequence(0L, {SPLITS - 1}L), split)) AS split"
    prior = _PRIOR_DECISION_COUNT / 2
    return (
        by_split.selectExpr("player", "folds", "stays", others)
        .groupBy("player", "split")
        .agg(*named(fold_odds=f"ln((sum(folds) + {prior}D) / (sum(stays) + {prior}D))"))
    )


def revealed_strength_examples(rows: DataFrame) -> DataFrame:
    """Each opponent's holding seen at a showdown, and whether it ``improved`` on the board."""
    plays = {"attacked": AGGRESSIVE, "called": ["calls"], "checked": ["checks"]}
    betting = {
        f"{play}_{street}": f"max(street = '{street}' AND {is_one_of('verb', verbs)})"
        for street in STREETS
        for play, verbs in plays.items()
    }
    betting["attacked_late"] = f"max(street_no > 0 AND {is_one_of('verb', AGGRESSIVE)})"
    betting["paid_late"] = "max(street_no > 0 AND added_value > 0)"
    betting["largest_share"] = (
        "max(if(street_no > 0, try_divide(added_value, total_pot), 0))"
    )
    shown = (
        build_events_with_cards(rows)
        .filter(
            f"player <> owner_name AND {reached_showdown()} AND size(board_river) > 0"
        )
        .filter("(revealed_mask & river_mask) = 0")
        .groupBy(*PLAYER_HAND_KEY, "revealed_mask", "river_mask")
        .agg(*named(**betting))
    )
    rated = add_columns(
        with_scores(
            shown, score="revealed_mask | river_mask", board_score="river_mask"
        ),
        improved="score > board_score",
    )
    board = [
        *(f"board_score >= {score}" for score in range(2, 6)),
        f"{max_suit_count('river_mask')} >= 4",
    ]
    return _build_examples(rated, [*PLAYER_HAND_KEY, "improved"], [*betting, *board])


def _build_examples(
    rows: DataFrame, columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """A feature that malformed cards or lost amounts leave unknown counts as 0."""
    values = ", ".join(
        f"coalesce(CAST({feature} AS double), 0D)" for feature in features
    )
    return rows.selectExpr(*columns, f"array({values}) AS features")


def _with_probability(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """The model as a plain expression, so that scoring stays in generated code."""
    terms = (
        f"{weight:.17e}D * features[{n}]" for n, weight in enumerate(model.coefficients)
    )
    log_odds = " + ".join([f"{model.intercept:.17e}D", *terms])
    return add_columns(examples, probability=f"1 / (1 + exp(-({log_odds})))").drop(
        "features"
    )
