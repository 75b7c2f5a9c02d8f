"""End-to-end CLI tests on directories of text logs."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feltmill.catalogue import all_queries
from feltmill.cli import main
from feltmill.model.fact import fact_player_action
from feltmill.privacy.anonymize import SALT_SETTING
from feltmill.schema import FACT, STAR_KEYS
from feltmill.sources.converted import read_converted
from feltmill.streaming.star import LiveStar
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.logs import KNOCKOUT_LOG, SATELLITE_LOG, write_unreadable
from tests.support.plain_sql import SALT, run_reference_query, shared


def test_build_creates_star_schema_from_log_directory(spark, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "HH1 $1 + $0.10.txt").write_text(KNOCKOUT_LOG)
    build_args = [
        "build",
        str(tmp_path / "logs"),
        str(tmp_path / "out"),
        "--session-id",
        "first",
    ]
    main(build_args)
    main(build_args)
    converted = tmp_path / "out/converted/first"
    modeled = tmp_path / "out/modeled/first"
    assert capsys.readouterr().out.split() == [str(modeled)] * 2
    assert {path.name for path in converted.glob("[!.]*")} == {
        "player_hands",
        "file_status",
        "success.txt",
        "FINISHED",
    }
    assert (converted / "player_hands/first_hand_month=2024-07").is_dir()
    assert {path.name for path in modeled.glob("[!.]*")} == {
        *STAR_KEYS,
        "rejected_rows",
        "FINISHED",
    }

    events = collect_rows(spark.read.parquet(str(modeled / FACT)))
    assert [event["action_order"] for event in events] == list(range(1, 16))
    assert events[-1]["total_pot"] == 1120
    assert_same_rows(events, fact_player_action(read_converted(spark, str(converted))))

    with pytest.raises(SystemExit):
        main(
            [
                "convert",
                str(tmp_path / "logs"),
                str(converted.parent),
                "--session-id",
                "first",
            ]
        )
    assert "never overwritten" in capsys.readouterr().err


def test_streaming_and_batch_results_match_across_sessions(spark, tmp_path):
    logs, sessions, stream, star, export = (
        tmp_path / name for name in ("[ace]king", "s{1,2}", "live*", "star", "out")
    )
    logs.mkdir()
    for name, text in [("HH1.txt", KNOCKOUT_LOG), ("HH2.txt", SATELLITE_LOG)]:
        (logs / name).write_text(text)
        main(["follow", str(logs), str(stream)])
        main(["convert", str(logs), str(sessions)])
        main(["refresh", str(sessions), str(star)])
    (logs / "HH1.txt").write_text(KNOCKOUT_LOG + KNOCKOUT_LOG.replace("#501", "#502"))
    main(["follow", str(logs), str(stream)])
    streamed_df = read_converted(spark, str(stream / "converted_rows"))
    assert dict(streamed_df.groupBy("hand_id").count().collect()) == {
        "501": 8,
        "502": 4,
        "601": 2,
    }

    spark.conf.set(SALT_SETTING, SALT)
    try:
        main(
            [
                "model",
                str(sessions),
                str(export),
                "--gdpr",
                "full",
                "--session-id",
                "all",
            ]
        )
    finally:
        spark.conf.unset(SALT_SETTING)
    events = collect_rows(LiveStar(spark, str(star)).tables[FACT].read())
    assert len(events) == 18
    assert_same_rows(fact_player_action(streamed_df.filter("hand_id <> '502'")), events)
    assert_same_rows(
        spark.read.parquet(str(export / "all" / FACT)), shared(events, SALT)
    )


def test_sync_handles_appended_corrupted_and_replaced_files(spark, tmp_path):
    first_dir = tmp_path / "[a]"
    second_dir = tmp_path / "b"
    star_dir = tmp_path / "star"
    first_dir.mkdir()
    second_dir.mkdir()

    def sync_and_count_events() -> dict[int, int]:
        main(["sync", str(first_dir), str(second_dir), str(star_dir)])
        return Counter(pq.read_table(star_dir / FACT)["hand_id"].to_pylist())

    assert sync_and_count_events() == {}
    (first_dir / "HH1.txt").write_text(KNOCKOUT_LOG[: KNOCKOUT_LOG.index("*** FLOP")])
    (second_dir / "HH1.txt").write_text(SATELLITE_LOG)
    assert sync_and_count_events() == {501: 11, 601: 3}

    (first_dir / "HH1.txt").write_text(KNOCKOUT_LOG)
    (second_dir / "HH1.txt").write_text(
        SATELLITE_LOG.replace("#601", "#602").replace("#88", "#99")
    )
    write_unreadable(second_dir / "HH2.txt")
    assert sync_and_count_events() == {501: 15, 602: 3}
    assert all(
        set(pq.read_table(star_dir / name)["tourn_id"].to_pylist()) == {77, 99}
        for name in STAR_KEYS
    )

    (first_dir / "HH1.txt").write_text("")
    assert sync_and_count_events() == sync_and_count_events() == {501: 15, 602: 3}
    assert sorted(pq.read_table(star_dir / "failed_files")["status"].to_pylist()) == [
        "empty",
        "unreadable",
    ]
    assert len(pq.read_table(star_dir / "deliveries")) == 6


def test_query_command_writes_parquet(spark, data_dir, tmp_path):
    main(["query", "dim_final_rank", data_dir, str(tmp_path / "ranks")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ranks")),
        run_reference_query("dim_final_rank", data_dir),
    )


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    assert (
        set(re.findall(r"^- `(\w+)`", query_docs, re.MULTILINE)) == all_queries().keys()
    )
