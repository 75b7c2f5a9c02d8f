"""Tests for large-batch code paths, with thresholds lowered so that a few hands trigger them."""

import pytest

from feltmill.operators import firsts
from feltmill.schema import FACT
from feltmill.streaming.conversion import DeduplicatedHands
from feltmill.streaming.star import LiveStar
from tests.support.work import plan_text
from tests.test_tables import make_hand_batch


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(firsts, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(firsts, "ROWS_PER_TASK", 10)


def test_large_batch_deduplication_keeps_earliest_copy_without_sorting_input_partitions(
    spark, tmp_path, monkeypatch
):
    deduplicated = DeduplicatedHands(spark, str(tmp_path))
    plans = []
    original_replace = deduplicated.table.replace
    monkeypatch.setattr(
        deduplicated.table,
        "replace",
        lambda *args: (plans.append(plan_text(args[1])), original_replace(*args)),
    )
    deduplicated.apply(make_hand_batch(spark, 5, range(12)), 0)
    deduplicated.apply(
        make_hand_batch(spark, 1, range(6)).union(
            make_hand_batch(spark, 9, range(6, 18))
        ),
        1,
    )
    assert len(plans) == 2 and not any(", Partial" in plan for plan in plans)
    actual = sorted(
        map(
            tuple,
            deduplicated.read()
            .filter("player = 'a'")
            .select("hand_id", "file_id", "copies")
            .collect(),
        )
    )
    assert actual == [(n, (1, 5, 9)[n // 6], 1 + (n < 12)) for n in range(18)]


def test_streaming_star_deduplicates_large_batch_without_sorting_input_partitions(
    spark, tmp_path, monkeypatch
):
    star, plans = LiveStar(spark, str(tmp_path)), []
    fact = star.tables[FACT]
    original_replace = star.tables[FACT].replace
    monkeypatch.setattr(
        fact,
        "replace",
        lambda *args: (plans.append(plan_text(args[1])), original_replace(*args)),
    )
    star.apply(
        make_hand_batch(spark, 1, [*range(12), 3]).selectExpr(
            "*", "output_name AS source_file"
        ),
        0,
    )
    assert ", Partial" not in plans[0]
    assert sorted(
        row["hand_id"] for row in fact.read().select("hand_id").collect()
    ) == sorted([*range(12)] * 2)
