"""Query plan tests for the per-player and per-event cost of building the fact table from logs."""

from feltmill.model.fact import fact_player_action
from feltmill.parsing import grammar
from feltmill.parsing.convert import convert_logs
from feltmill.sources.tables import hand_logs, player_hands
from tests.support.work import plan_text


def test_action_regex_is_evaluated_once_per_street(spark, data_dir):
    assert (
        plan_text(convert_logs(hand_logs(spark, data_dir)), "formatted").count(
            grammar.ACTION
        )
        == 4
    )


def test_replay_windows_have_narrow_input_schemas(spark, data_dir):
    plan_nodes = plan_text(
        fact_player_action(player_hands(spark, data_dir)), "formatted"
    ).split("\n\n")
    window_inputs = [
        node.strip().splitlines()[1]
        for node in plan_nodes
        if ") Window\n" in node and "street_no" in node
    ]
    assert len(window_inputs) == 3 and all(
        columns.count("#") <= 16 for columns in window_inputs
    )
