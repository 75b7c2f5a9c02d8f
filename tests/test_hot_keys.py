"""Tests for queries on an archive with hot keys, with thresholds lowered to exercise every large-data code path."""

from functools import partial

import pytest

from feltmill.catalogue import all_queries
from feltmill.operators import joins, running
from feltmill.privacy.anonymize import SALT_VARIABLE, Sharing, build_shared_star
from feltmill.schema import FACT
from feltmill.sources.tables import player_hands
from tests.support.archive import read_fixture_table, write_rows
from tests.support.compare import assert_same_rows, collect_concurrently, select_columns
from tests.support.logs import KNOCKOUT_LOG, SATELLITE_LOG, delivery
from tests.support.plain_sql import SALT, run_reference_query, shared, read_table_rows

REFERENCE_QUERIES = [
    "fatigue_by_local_hour",
    "multi_tabling_results",
    "stack_continuity",
    "play_sessions",
    "bankroll_curve",
    "owner_clock_history",
    "opponent_stats_before_hand",
    "archive_copy_conflicts",
]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed data: one owner has most hands, one opponent is in all, one hand and one log have many duplicates."""
    rows = []
    for row in read_fixture_table("sf0.001", "player_hands").to_pylist():
        owner = "busy" if row["owner_name"] < "t" else row["owner_name"]
        player = (
            owner
            if row["player"] == row["owner_name"]
            else "regular" if row["seat"] == 1 else row["player"]
        )
        rows.append({**row, "owner_name": owner, "player": player})
    hot_hand_rows = [row for row in rows if row["hand_id"] == rows[0]["hand_id"]]
    rows += [
        {**row, "source_file": f"{n}/{row['source_file']}"}
        for n in range(200)
        for row in hot_hand_rows
    ]

    folder = tmp_path_factory.mktemp("hot")
    write_rows(rows, "player_hands", folder / "player_hands.parquet")
    logs = [
        delivery(1, KNOCKOUT_LOG),
        *(delivery(file_id, SATELLITE_LOG) for file_id in range(100, 200)),
    ]
    write_rows(logs, "hand_logs", folder / "hand_logs.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, hot_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SALT_VARIABLE, SALT)
        patch.setattr(running, "MIN_BLOCK_ROWS", 3)
        for limit, value in [
            ("MAX_BROADCAST_ROWS", 0),
            ("MAX_BROADCAST_IDS", 0),
            ("MIN_SHARD_ROWS", 5),
        ]:
            patch.setattr(joins, limit, value)
        names = ["gdpr_export_keep_owner", "convert_hand_histories", *REFERENCE_QUERIES]
        return collect_concurrently(
            {name: partial(all_queries()[name], session, hot_dir) for name in names}
        )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_on_skewed_data(name, results, hot_dir):
    assert_same_rows(results[name].result(), run_reference_query(name, hot_dir))


def test_keep_owner_export_preserves_owner_names_without_broadcast(results, hot_dir):
    owners = frozenset(
        row["owner_name"] for row in read_table_rows(hot_dir, "player_hands")
    )
    columns = ["owner_name", "hand_id", "action_order", "player"]
    expected = shared(
        select_columns(run_reference_query("fact_player_action", hot_dir), columns),
        SALT,
        owners,
    )
    assert_same_rows(
        select_columns(results["gdpr_export_keep_owner"].result(), columns), expected
    )


def test_keep_owner_export_does_not_shuffle_events(spark, hot_dir, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    build_shared_star(player_hands(session, hot_dir), Sharing.of("keep-owner"))[
        FACT
    ].explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and plan.index("Generate") < plan.index("Exchange")


def test_conversion_deduplicates_logs(results):
    assert sorted(
        row["file_id"] for row in results["convert_hand_histories"].result()
    ) == [1, 1, 1, 1, 100, 100]
