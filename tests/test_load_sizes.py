"""Tests that the data volume per task stays bounded as table loads grow."""

from feltmill.operators import joins
from feltmill.parsing.convert import convert_logs
from feltmill.plans import archive as archive_jobs
from feltmill.plans.convert import write_conversion
from feltmill.privacy.queries import gdpr_append_session
from feltmill.schema import PATH_KEY
from feltmill.sources import partitioned, tables
from feltmill.sources.partitioned import ParquetTable, Partitioning, by_hash
from feltmill.streaming.sync import SyncedStarSchema
from tests.support.archive import archive, hand, seat
from tests.support.logs import KNOCKOUT_LOG, create_logs_df, delivery
from tests.support.plain_sql import SALT
from tests.support.work import plan_text, rows_per_file


def test_wide_rows_are_sorted_in_smaller_chunks_than_narrow_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_SORT_BYTES", 100_000)
    narrow_df = spark.range(1000)
    wide_df = narrow_df.selectExpr(
        "id", *(f"string(id) AS text_{n}" for n in range(40))
    )
    for name, df in {"narrow": narrow_df, "wide": wide_df}.items():
        table = ParquetTable(
            spark, str(tmp_path / name), Partitioning(["id"], "id DIV 1000")
        )
        table.append(df)
        table.compact()
        assert table.loads == 1
    assert rows_per_file(tmp_path / "narrow") == [1000]
    assert (
        sum(row_counts := rows_per_file(tmp_path / "wide")) == 1000
        and max(row_counts) <= 150
    )


def test_deliveries_in_one_row_group_are_converted_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LOG_BYTES_PER_TASK", 500)
    logs_df = create_logs_df(
        spark, *(delivery(n, KNOCKOUT_LOG, f"HH{n}.txt") for n in range(20))
    )
    logs_df.coalesce(1).write.parquet(str(tmp_path / "logs"))
    table = ParquetTable(spark, str(tmp_path / "rows"), by_hash("folder"), PATH_KEY)
    captured_dfs = []
    monkeypatch.setattr(table, "replace", lambda _, df: captured_dfs.append(df))
    archive_jobs.upsert_deliveries(spark.read.parquet(str(tmp_path / "logs")), table)
    partition_sizes = captured_dfs[0].select("file_id").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 80 and max(partition_sizes) <= 20


def test_counting_hands_per_player_shuffles_shared_events_once(spark, tmp_path):
    for name, hand_ids in {"player_hands": [1, 2], "new_player_hands": [2, 3]}.items():
        hands = (hand(seat("a", 1, play="bets 5"), hand_id=n) for n in hand_ids)
        archive(spark, *hands).write.parquet(tables.table_path(str(tmp_path), name))
    session = tables.with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    players_df = gdpr_append_session(session, str(tmp_path), salt=SALT)
    hand_id_exchanges = [
        line
        for line in plan_text(players_df).splitlines()
        if "Exchange hashpartitioning(hand_id" in line
    ]
    assert not any("player" in line for line in hand_id_exchanges[:2])
    assert [tuple(row)[1:] for row in players_df.collect()] == [(2, 1, 3)]


def test_synced_star_does_not_cache_stored_converted_rows(spark, tmp_path, monkeypatch):
    converted_df = convert_logs(create_logs_df(spark, delivery(1, KNOCKOUT_LOG)))
    cached_columns = set()
    original_persist = type(converted_df).persist
    monkeypatch.setattr(
        type(converted_df),
        "persist",
        lambda df: cached_columns.update(df.columns) or original_persist(df),
    )
    SyncedStarSchema(spark, str(tmp_path)).apply(converted_df, 0)
    assert cached_columns and "preflop_actions" not in cached_columns
    assert rows_per_file(tmp_path / "_state/current_rows") == [4]


def test_conversion_limits_rows_sorted_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LOG_BYTES_PER_TASK", 500)
    logs_df = create_logs_df(spark, *(delivery(n, KNOCKOUT_LOG) for n in range(20)))
    logs_df.withColumn("folder", logs_df.file_id.cast("string")).coalesce(
        1
    ).write.parquet(str(tmp_path / "logs"))
    write_conversion(
        spark.read.parquet(str(tmp_path / "logs")), str(tmp_path / "session"), "session"
    )
    assert (
        sum(row_counts := rows_per_file(tmp_path / "session/player_hands")) == 80
        and max(row_counts) <= 20
    )


def test_append_new_uses_broadcast_anti_join_when_few_rows_are_stored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    session = tables.with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plans = []
    table = ParquetTable(session, str(tmp_path / "numbers"), by_hash("id"))
    table.append(session.range(5))
    original_load = table._load
    monkeypatch.setattr(
        table,
        "_load",
        lambda df, *args: (plans.append(plan_text(df)), original_load(df, *args)),
    )
    table.append_new(session.range(100), ["id"])
    (anti_join_line,) = (line for line in plans[0].splitlines() if "LeftAnti" in line)
    assert "BroadcastHashJoin" in anti_join_line
    assert sorted(row["id"] for row in table.read().collect()) == list(range(100))
