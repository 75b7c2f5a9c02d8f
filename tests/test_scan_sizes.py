"""Input split size tests. Map tasks in a large shuffle buffer all their input, so larger tables need more tasks."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feltmill.analytics import queries as analytics
from feltmill.model.queries import replay_bet_amounts
from feltmill.operators import firsts
from feltmill.schema import ARCHIVE_SCHEMA
from feltmill.sources import tables
from feltmill.sources.converted import ROWS_TABLE, read_converted
from feltmill.sources.sinks import Session
from tests.support.archive import hand, seat
from tests.support.logs import KNOCKOUT_LOG, create_logs_df, delivery
from tests.support.work import plan_text

ROW_GROUP_SIZE = 20


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(firsts, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(firsts, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(tables, "SPLIT_BYTES", 4000)


@pytest.fixture
def buffered(monkeypatch) -> list[int]:
    """Record the number of rows each task writes to the shuffle on the hand key."""
    row_counts = []
    in_sized_tasks = firsts.in_sized_tasks

    def spy_in_sized_tasks(df, *args):
        row_counts.extend(rows_per_task(df))
        return in_sized_tasks(df, *args)

    monkeypatch.setattr(firsts, "in_sized_tasks", spy_in_sized_tasks)
    return row_counts


def rows_per_task(df) -> list[int]:
    return [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def write_heads_up_hands(directory, num_hands: int = 80) -> str:
    """Write hands where the owner calls a raise and folds to a flop bet, and return the data directory."""
    seats = (
        seat("owner", 2, "big blind", "calls 20 / checks, folds", posted_blind=20.0),
        seat(
            "shark",
            1,
            "button",
            "raises 20 / bets 50",
            posted_blind=10.0,
            balance=80.0,
            uncalled_returned=50.0,
        ),
    )
    rows = [
        row
        for hand_id in range(num_hands)
        for row in hand(*seats, hand_id=hand_id, total_pot_log=80.0)
    ]
    table = pa.Table.from_pylist(rows, tables.arrow_schema(ARCHIVE_SCHEMA))
    pq.write_table(
        table, directory / "player_hands.parquet", row_group_size=ROW_GROUP_SIZE
    )
    return str(directory)


@pytest.mark.parametrize("hands", [80, 320])
def test_split_count_scales_with_archive_size_without_affecting_other_scans(
    spark, tmp_path, hands
):
    archive_df = tables.player_hands(spark, write_heads_up_hands(tmp_path, hands))
    assert (
        sum(row_counts := rows_per_task(archive_df)) == 2 * hands
        and max(row_counts) <= 2 * ROW_GROUP_SIZE
    )
    assert archive_df.sparkSession is spark
    assert rows_per_task(spark.read.parquet(str(tmp_path))) == [2 * hands]


def test_owner_leak_finder_uses_small_splits_and_avoids_sort_merge_join(
    spark, tmp_path, buffered
):
    session = tables.with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    leaks_df = analytics.owner_leak_finder(session, write_heads_up_hands(tmp_path))
    assert "SortMergeJoin" not in plan_text(leaks_df)
    assert sum(buffered) == 160 and max(buffered) <= 2 * ROW_GROUP_SIZE


def test_continuation_bet_stats_uses_small_splits(spark, tmp_path, buffered):
    stats_df = analytics.continuation_bet_stats(
        spark, write_heads_up_hands(tmp_path)
    ).select("player", "cbets", "folded")
    assert sorted(map(tuple, stats_df.collect())) == [
        ("owner", 0, 80),
        ("shark", 80, 0),
    ]
    assert sum(buffered) == 160 and max(buffered) <= 2 * ROW_GROUP_SIZE


def test_replay_bet_amounts_uses_small_splits(spark, tmp_path, buffered):
    pots_df = (
        replay_bet_amounts(spark, write_heads_up_hands(tmp_path))
        .groupBy("action_order", "total_pot")
        .count()
    )
    expected = [
        (order, pot, 80) for order, pot in enumerate([10, 30, 60, 80, 80, 130, 130], 1)
    ]
    assert sorted(map(tuple, pots_df.collect())) == expected
    assert sum(buffered) == 160 and max(buffered) <= 2 * ROW_GROUP_SIZE


def test_read_converted_uses_small_splits_for_sessions_and_tables(spark, tmp_path):
    with Session.new(spark, str(tmp_path), "first").writing() as staging_dir:
        (table_dir := Path(staging_dir, ROWS_TABLE)).mkdir(parents=True)
        write_heads_up_hands(table_dir)
    for source in (tmp_path, tmp_path / "first" / ROWS_TABLE / "player_hands.parquet"):
        assert (
            sum(row_counts := rows_per_task(read_converted(spark, str(source)))) == 160
            and max(row_counts) <= 2 * ROW_GROUP_SIZE
        )


def test_player_preflop_stats_uses_small_splits(spark, tmp_path, buffered):
    stats_df = analytics.player_preflop_stats(
        spark, write_heads_up_hands(tmp_path)
    ).select("player", "vpip_hands", "pfr_hands")
    assert sorted(map(tuple, stats_df.collect())) == [
        ("owner", 80, 0),
        ("shark", 80, 80),
    ]
    assert sum(buffered) == 160 and max(buffered) <= 2 * ROW_GROUP_SIZE


@pytest.mark.parametrize("count", [40, 160])
def test_split_count_scales_with_log_count_before_repartitioning(
    spark, tmp_path, count
):
    logs_df = create_logs_df(
        spark, *(delivery(n, KNOCKOUT_LOG, f"HH{n}.txt") for n in range(count))
    )
    pq.write_table(logs_df.toArrow(), tmp_path / "hand_logs.parquet", row_group_size=2)
    assert (
        sum(row_counts := rows_per_task(tables.hand_logs(spark, str(tmp_path))))
        == count
        and max(row_counts) <= 10
    )
