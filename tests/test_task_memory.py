"""Test the shuffles and sorts that drive per-task memory use when grouping rows by hand and counting actions."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feltmill.analytics import queries as analytics
from feltmill.operators import firsts
from feltmill.schema import ARCHIVE_SCHEMA
from feltmill.sources import tables
from tests.support.archive import hand, seat
from tests.support.work import plan_text

NUM_HANDS = 120


@pytest.fixture
def many_tasks(monkeypatch):
    """Lower the thresholds so hands are grouped in 16 tasks, above the partition limit for an unbuffered shuffle."""
    monkeypatch.setattr(firsts, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(firsts, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(firsts, "UNBUFFERED_PARTITIONS", 4)
    monkeypatch.setattr(firsts, "MAX_BUFFERED_ROWS", 100)
    monkeypatch.setattr(tables, "SPLIT_BYTES", 4000)


def write_three_bet_hands(
    data_dir, row_group_size: int | None = None, num_duplicates: int = 0
) -> str:
    """Write hands in which the owner calls a three-bet and folds to a flop bet, and return the data directory."""
    seats = (
        seat("owner", 1, "button", "raises 20, calls 60 / folds", posted_blind=10.0),
        seat("shark", 2, "big blind", "raises 60 / bets 50", posted_blind=20.0),
    )
    rows = [
        row
        for hand_id in [*range(NUM_HANDS), *[7] * num_duplicates]
        for row in hand(*seats, hand_id=hand_id)
    ]
    table = pa.Table.from_pylist(rows, tables.arrow_schema(ARCHIVE_SCHEMA))
    pq.write_table(
        table, data_dir / "player_hands.parquet", row_group_size=row_group_size
    )
    return str(data_dir)


def get_hand_shuffle_partitions(df) -> list[int]:
    """Return the partition count of each repartition or rebalance on the hand key, in execution order."""
    shuffle_pattern = (
        r"hashpartitioning\(hand_id#\w+, tourn_id#\w+, (\d+)\), RE(?:BALANCE|PARTITION)"
    )
    return [
        int(num_partitions)
        for num_partitions in reversed(re.findall(shuffle_pattern, plan_text(df)))
    ]


@pytest.mark.parametrize(
    ("row_group", "copies", "shuffles"),
    [(None, 0, [4, 16]), (None, 30, [4, 16]), (20, 0, [16])],
)
def test_only_small_row_groups_skip_repartition_before_buffered_shuffle(
    spark, tmp_path, many_tasks, row_group, copies, shuffles
):
    stats_df = analytics.continuation_bet_stats(
        spark, write_three_bet_hands(tmp_path, row_group, copies)
    )
    assert get_hand_shuffle_partitions(stats_df) == shuffles
    expected = [
        ("owner", 0, 0, NUM_HANDS, NUM_HANDS, None, 1.0),
        ("shark", NUM_HANDS, NUM_HANDS, 0, 0, 1.0, None),
    ]
    assert sorted(map(tuple, stats_df.collect())) == expected


def test_preflop_stats_sort_rows_and_events_once_each(spark, tmp_path, many_tasks):
    stats_df = analytics.player_preflop_stats(spark, write_three_bet_hands(tmp_path))
    assert plan_text(stats_df).count("- Sort [") == 2 and get_hand_shuffle_partitions(
        stats_df
    ) == [4, 16]
    expected = [
        ("owner", NUM_HANDS, NUM_HANDS, NUM_HANDS, 0, 0, 1.0, 1.0, None),
        ("shark", *[NUM_HANDS] * 5, 1.0, 1.0, 1.0),
    ]
    assert sorted(map(tuple, stats_df.collect())) == expected
