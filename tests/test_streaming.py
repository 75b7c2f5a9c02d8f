"""Test that every streaming job matches its batch equivalent despite out-of-order data and restarts.

The input is shuffled into three files that arrive one by one, so hands and their duplicates are split
across micro-batches. In the second micro-batch, a failure is injected right after each table write.
"""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feltmill.parsing.convert import convert_logs
from feltmill.privacy.anonymize import SALT_VARIABLE, SHARED_TABLES
from feltmill.schema import FACT, STAR_KEYS
from feltmill.sources.partitioned import PARTITION_COLUMN, ParquetTable
from feltmill.streaming import queries
from feltmill.streaming.feeds import run_log_stream, read_log_stream
from feltmill.streaming.star import StreamingSharedStarSchema, LiveStar
from tests.support.archive import read_fixture_table, make_dirty_rows, write_rows
from tests.support.compare import assert_same_rows, collect_concurrently, select_columns
from tests.support.logs import (
    KNOCKOUT_LOG,
    SATELLITE_LOG,
    delivery,
    make_corrupted_deliveries,
)
from tests.support.plain_reader import validate_files
from tests.support.plain_sql import SALT, run_reference_query_on_rows, shared

SOURCES = {
    "sync_logs_to_star": "hand_logs",
    "stream_gdpr_append": "hand_logs",
    "stream_star_refresh": "player_hands",
    "stream_play_sessions": "hand_logs",
    "stream_dedup_hands": "hand_logs",
    "stream_convert_logs": "hand_logs",
    "stream_player_stats": "player_hands",
    "stream_hourly_activity": "player_hands",
    "stream_tournament_standings": "new_player_hands",
}


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


def group_by_key(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


@pytest.fixture(scope="module")
def archived():
    base_rows = read_fixture_table("sf0.001", "player_hands").to_pylist()
    return base_rows + make_dirty_rows(base_rows, seed=2)


@pytest.fixture(scope="module")
def log_parts():
    """Return three batches of log files.

    The last batch has a hand that bridges the session gap between the first two, and an outdated file version.
    """
    batches = split_into_three_batches(
        read_fixture_table("sf0.001", "hand_logs").to_pylist()
        + make_corrupted_deliveries()
    )
    for index, time in enumerate(["9:00:00", "10:00:00", "9:30:00"]):
        text = SATELLITE_LOG.replace("#601", f"#70{index}").replace("7:05:09", time)
        batches[index].append(delivery(200 + index, text))
    for batch, file_id in zip(batches, [300, 302, 301], strict=True):
        batch.append(
            delivery(
                file_id, KNOCKOUT_LOG.replace("#77", f"#{file_id}"), "HH replaced.txt"
            )
        )
    return batches


@pytest.fixture(scope="module")
def converted(log_parts):
    files = sorted(
        validate_files(sum(log_parts, [])),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    )
    return [
        {**row, "arrived_at": file["arrived_at"], "source_file": f"{index:05d}"}
        for index, file in enumerate(files)
        for row in file["rows"]
    ]


@pytest.fixture(scope="module")
def identified(converted):
    valid_rows = [
        row for row in converted if "Unknown" not in (row["tourn_id"], row["hand_id"])
    ]
    return [
        {**row, "tourn_id": int(row["tourn_id"]), "hand_id": int(row["hand_id"])}
        for row in valid_rows
    ]


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, archived, log_parts, output):
    original_load = ParquetTable._load

    def load_then_fail(table, rows, replaced, batch_id):
        original_load(table, rows, replaced, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    def run_with_restarts(name: str):
        try:
            return getattr(queries, name)(
                spark, str(output / f"{name}-input"), str(output / name)
            )
        except StreamingQueryException as error:
            if "stopped on purpose" not in str(error):
                raise
        return run_with_restarts(name)

    def run_batches(name: str, source: str):
        for index, batch in enumerate(
            log_parts if source == "hand_logs" else split_into_three_batches(archived)
        ):
            write_rows(
                batch, source, output / f"{name}-input/{source}.parquet/{index}.parquet"
            )
            result = run_with_restarts(name)
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "_load", load_then_fail)
        patch.setenv(SALT_VARIABLE, SALT)
        return collect_concurrently(
            {
                name: partial(run_batches, name, source)
                for name, source in SOURCES.items()
            }
        )


def test_converts_each_valid_file_exactly_once(
    spark, results, converted, log_parts, output
):
    actual = results["stream_convert_logs"].result()
    assert_same_rows(actual, select_columns(converted, actual[0]))
    failed = [
        file
        for file in validate_files(sum(log_parts, []))
        if not file["rows"] and file["status"] != "ignored"
    ]
    failed_files_df = spark.read.parquet(
        str(output / "stream_convert_logs/failed_files")
    )
    assert_same_rows(
        failed_files_df.select("file_id", "status"),
        select_columns(failed, ["file_id", "status"]),
    )


def test_deduplication_keeps_earliest_arrival(results, identified):
    groups = group_by_key(identified, "tourn_id", "hand_id", "player").values()
    actual = results["stream_dedup_hands"].result()
    assert_same_rows(
        actual,
        select_columns(
            [{**rows[0], "copies": len(rows)} for rows in groups], actual[0]
        ),
    )


def test_streaming_star_schema_matches_batch_model(spark, results, archived, output):
    summary = results["stream_star_refresh"].result()
    star = LiveStar(spark, str(output / "stream_star_refresh"))
    expected = {name: run_reference_query_on_rows(name, archived) for name in STAR_KEYS}
    for name, table in star.tables.items():
        assert_same_rows(table.read(), expected[name])
    assert star.quarantine.read().count() == len(archived) - len(
        run_reference_query_on_rows("usable_rows", archived)
    )

    dimensions = {
        STAR_KEYS[name]: group_by_key(expected[name], *STAR_KEYS[name])
        for name in STAR_KEYS
    }
    expected_summary = []
    for events in group_by_key(expected[FACT], "tourn_id", "hand_id").values():
        last = dict(max(events, key=lambda event: event["action_order"]))
        for join_key, rows_by_key in dimensions.items():
            last |= rows_by_key[tuple(last[column] for column in join_key)][0]
        last.update(
            events=len(events),
            players=len(group_by_key(events, "player")),
            final_pot=last["total_pot"],
        )
        last.update(
            last_street=last["street"],
            last_player=last["player"],
            last_player_rank=last["final_rank"],
        )
        expected_summary.append(last)
    assert_same_rows(summary, select_columns(expected_summary, summary[0]))


def test_synced_star_schema_matches_latest_valid_version_of_each_file(
    spark, results, log_parts, output
):
    files = sorted(
        validate_files(sum(log_parts, [])),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    )
    latest = {
        (file["folder"], file["file_name"]): file["rows"]
        for file in files
        if file["rows"]
    }
    rows = [
        {**row, "source_file": f"{n:05d}"}
        for n, path in enumerate(sorted(latest))
        for row in latest[path]
    ]
    actual, events = results["sync_logs_to_star"].result(), run_reference_query_on_rows(
        FACT, rows
    )
    for name, join_key in STAR_KEYS.items():
        expected = run_reference_query_on_rows(name, rows)
        assert_same_rows(
            spark.read.parquet(str(output / "sync_logs_to_star" / name)).drop(
                PARTITION_COLUMN
            ),
            expected,
        )
        rows_by_key = group_by_key(expected, *join_key)
        events = [
            event | rows_by_key[tuple(event[column] for column in join_key)][0]
            for event in events
        ]
    assert_same_rows(actual, select_columns(events, actual[0]))


def test_shared_star_schema_matches_full_export(spark, results, converted, output):
    events = results["stream_gdpr_append"].result()
    shared_dir = output / "stream_gdpr_append/shared"
    assert {path.name for path in shared_dir.glob("[!.]*")} == {
        *SHARED_TABLES,
        "anonymization.txt",
    }
    expected = {
        name: shared(run_reference_query_on_rows(name, converted), SALT)
        for name in SHARED_TABLES
    }
    for name, rows in expected.items():
        assert_same_rows(
            spark.read.parquet(str(shared_dir / name)).drop(PARTITION_COLUMN), rows
        )
    stored_row_count = sum(
        pq.read_metadata(path).num_rows for path in shared_dir.rglob("*.parquet")
    )
    assert stored_row_count == sum(map(len, expected.values()))
    assert_same_rows(events, select_columns(expected[FACT], events[0]))


def test_shared_star_schema_requires_stable_salt_and_private_state_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    shared_dir = str(tmp_path / "shared")
    state_dir = str(tmp_path / "private")
    with pytest.raises(ValueError, match="needs the salt"):
        StreamingSharedStarSchema(spark, shared_dir, state_dir)
    with pytest.raises(ValueError, match="outside the shared folder"):
        StreamingSharedStarSchema(spark, f"{shared_dir}/", f"{shared_dir}/state", SALT)
    for _ in range(2):
        StreamingSharedStarSchema(spark, shared_dir, state_dir, SALT)
    with pytest.raises(ValueError, match="another salt"):
        StreamingSharedStarSchema(spark, shared_dir, state_dir, SALT.upper())


def test_player_stats_use_first_copy_of_duplicate_hands(results, archived):
    expected = []
    for (player,), rows in group_by_key(
        run_reference_query_on_rows("kept_rows", archived), "player"
    ).items():
        vpip_hands = sum(
            bool({"calls", "bets", "raises"} & {*row["preflop_verbs"]}) for row in rows
        )
        expected.append(
            {
                "player": player,
                "hands": len(rows),
                "vpip_hands": vpip_hands,
                "pfr_hands": sum("raises" in row["preflop_verbs"] for row in rows),
                "showdowns": sum(
                    row["hand_result"].endswith("at showdown") for row in rows
                ),
                "pots_won": sum(row["hand_result"].startswith("won") for row in rows),
                "vpip_rate": vpip_hands / len(rows),
                "last_seen_at": max(row["hand_time_cet"] for row in rows),
            }
        )
    assert_same_rows(results["stream_player_stats"].result(), expected)


def test_hourly_activity_uses_distinct_counts(results, archived):
    rows = [
        {
            **row,
            "hour": row["hand_time_cet"].replace(minute=0, second=0, microsecond=0),
            "late": row["converted_at"] + timedelta(hours=1) - row["hand_time_cet"]
            > timedelta(days=14),
        }
        for row in run_reference_query_on_rows("usable_rows", archived)
    ]
    expected = [
        {
            "hour_start": hour,
            "hands": len(group_by_key(group, "tourn_id", "hand_id")),
            "tournaments": len(group_by_key(group, "tourn_id")),
            "owners": len(group_by_key(group, "owner_name")),
            "players": len(group_by_key(group, "player")),
            "late_hands": sum(
                all(r["late"] for r in hand)
                for hand in group_by_key(group, "tourn_id", "hand_id").values()
            ),
        }
        for (hour,), group in group_by_key(rows, "hour").items()
    ]
    assert_same_rows(results["stream_hourly_activity"].result(), expected)


def test_late_file_merges_two_sessions(results, identified):
    sessions = []
    for owner, time, tournament, _ in sorted(
        group_by_key(identified, "owner_name", "hand_time_cet", "tourn_id", "hand_id")
    ):
        if (
            not sessions
            or sessions[-1][-1][0] != owner
            or time - sessions[-1][-1][1] > timedelta(minutes=30)
        ):
            sessions.append([])
        sessions[-1].append((owner, time, tournament))
    expected = [
        {
            "owner_name": hands[0][0],
            "session_start": hands[0][1],
            "session_end": hands[-1][1],
            "hands": len(hands),
            "tournaments": len({hand[2] for hand in hands}),
        }
        for hands in sessions
    ]
    assert any(
        row["session_end"] - row["session_start"] == timedelta(hours=1)
        for row in expected
    )
    assert_same_rows(results["stream_play_sessions"].result(), expected)


def test_standings_show_the_latest_hand(results, archived):
    expected = []
    for rows in group_by_key(
        run_reference_query_on_rows("usable_rows", archived), "tourn_id", "player"
    ).values():
        row = min(
            rows,
            key=lambda row: (-row["hand_id"], row["source_file"], row["source_row"]),
        )
        status = {1: "winner", -1: "playing"}.get(row["final_rank"], "out")
        expected.append({**row, "last_hand_id": row["hand_id"], "status": status})
    actual = results["stream_tournament_standings"].result()
    assert_same_rows(actual, select_columns(expected, actual[0]))


def test_convert_logs_streams_backlog_in_micro_batches(spark, tmp_path):
    for file_id in range(2):
        write_rows(
            [delivery(file_id, SATELLITE_LOG)],
            "hand_logs",
            tmp_path / f"logs.parquet/{file_id}.parquet",
        )
    stream_df = convert_logs(
        read_log_stream(spark, str(tmp_path / "logs.parquet"), batch_bytes=1)
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.start(str(tmp_path / "rows"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 4


def test_running_stream_reprocesses_file_after_append(spark, tmp_path):
    log_path, seen = tmp_path / "HH1.txt", []
    log_path.write_text("one")

    def append_then_stop(logs_df, _):
        seen.extend(bytes(row.raw_bytes) for row in logs_df.collect())
        if len(seen) > 1:
            raise RuntimeError("stopped on purpose")
        with log_path.open("a") as file:
            file.write(", two")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_log_stream(
            spark,
            [str(tmp_path)],
            append_then_stop,
            str(tmp_path / "state"),
            every="1 second",
        )
    assert seen == [b"one", b"one, two"]
