"""Tests for erasing players from a stored star schema, compared with a rebuild from the remaining owners' rows."""

import contextlib
import itertools
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feltmill.cli import main
from feltmill.plans.erase import REPORTS_FOLDER, erase_players
from feltmill.plans.model import hand_summary, model_source
from feltmill.schema import DIM_FINAL_RANK, FACT, REJECTED_ROWS, STAR_KEYS
from feltmill.sources import files
from feltmill.sources.converted import read_converted
from feltmill.sources.sinks import Session
from feltmill.sources.tables import create_small_df, with_settings
from tests.support.archive import (
    archive,
    read_fixture_table,
    hand,
    make_dirty_rows,
    seat,
    write_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_sql import run_reference_query_on_rows
from tests.support.stored import list_data_files

TABLES = [*STAR_KEYS, REJECTED_ROWS]


def build_star_session(spark, rows: list[dict], folder: Path) -> Session:
    write_rows(rows, "player_hands", folder / "rows.parquet")
    return model_source(
        spark, str(folder / "rows.parquet"), str(folder / "modeled"), session_id="star"
    )


def erase(
    star: Session, folder: Path, *nicknames: str | None
) -> dict[str, tuple[int, int]]:
    nicknames_df = create_small_df(
        star.spark, [{"name": name} for name in nicknames], {"name": "string"}
    )
    source_df = read_converted(star.spark, str(folder / "rows.parquet"))
    return {
        name: tuple(counts)
        for name, *counts in erase_players(
            star, source_df, nicknames_df, str(folder / "out")
        ).collect()
    }


def stored(star: Session) -> dict[str, list[dict]]:
    return {name: pq.read_table(star.folder(name)).to_pylist() for name in TABLES}


def expected_after_erasure(
    rows: list[dict], nicknames: set[str]
) -> dict[str, list[dict]]:
    retained_rows = [row for row in rows if row["owner_name"] not in nicknames]
    tables = {
        name: run_reference_query_on_rows(name, retained_rows) for name in STAR_KEYS
    }
    valid_keys = {
        (row["source_file"], row["source_row"])
        for row in run_reference_query_on_rows("usable_rows", retained_rows)
    }
    tables[REJECTED_ROWS] = [
        row
        for row in retained_rows
        if (row["source_file"], row["source_row"]) not in valid_keys
    ]
    for name in (DIM_FINAL_RANK, REJECTED_ROWS):
        tables[name] = [row for row in tables[name] if row["player"] not in nicknames]
    return tables | {
        FACT: [
            row | {"player": None} if row["player"] in nicknames else row
            for row in tables[FACT]
        ]
    }


def test_erasure_matches_full_rebuild_after_repeated_interruptions(
    spark, tmp_path, monkeypatch
):
    fixture_rows = read_fixture_table("sf0.001", "player_hands").to_pylist()
    rows = fixture_rows + make_dirty_rows(fixture_rows, seed=3)
    (owner, _), (opponent, _), (regular, _) = Counter(
        row["player"] for row in rows
    ).most_common(3)
    nicknames = {owner, opponent, regular[:-1], regular.swapcase(), "nobody"}
    original_publish = files.publish
    interrupted_tables = set()

    with contextlib.suppress(KeyboardInterrupt), Session(
        spark, str(tmp_path / "modeled"), "star"
    ).writing() as folder:
        write_rows(
            fixture_rows, "player_hands", Path(folder, "left by a stopped run.parquet")
        )
        raise KeyboardInterrupt
    star = build_star_session(spark, rows, tmp_path)
    assert_same_rows(
        hand_summary(star), run_reference_query_on_rows("hand_summary", rows)
    )
    tables_before = stored(star)
    expected = expected_after_erasure(rows, nicknames)

    def interrupt_once_per_table(session, staged, final):
        original_publish(session, staged, final)
        table, is_superseded, _ = final.partition("/superseded/")
        if is_superseded and table not in interrupted_tables:
            interrupted_tables.add(table)
            raise KeyboardInterrupt

    monkeypatch.setattr(files, "publish", interrupt_once_per_table)
    for _ in itertools.count():
        with contextlib.suppress(KeyboardInterrupt):
            report = erase(star, tmp_path, *nicknames, owner, None)
            break
    assert len(interrupted_tables) == 5 and any(
        event["player"] is None for event in expected[FACT]
    )
    for name, table in stored(star).items():
        assert_same_rows(table, expected[name])
        assert report[name] == (len(tables_before[name]), len(table))
    remaining_files = list_data_files(tmp_path / "modeled")
    assert sum(pq.read_metadata(path).num_rows for path in remaining_files) == sum(
        map(len, expected.values())
    )

    assert all(
        before == after for before, after in erase(star, tmp_path, *nicknames).values()
    )
    assert list_data_files(tmp_path / "modeled") == remaining_files
    lines = Path(star.folder(REPORTS_FOLDER), "000001.json").read_text().splitlines()
    assert [tuple(json.loads(line).values()) for line in lines] == [
        (name, *counts) for name, counts in report.items()
    ]


def test_successive_erasures_are_cumulative_and_rewrite_only_affected_files(
    spark, tmp_path
):
    seats = [
        seat(name, number, play="bets 5") for number, name in enumerate("abc", start=1)
    ]
    rows = [
        row
        for owner in "abc"
        for row in hand(*seats, owner_name=owner, owner_cards=["Ah", owner])
    ]
    rows += [
        row
        for number in range(2, 30)
        for row in hand(seat("z", 1, play="bets 5"), hand_id=number)
    ]
    star = build_star_session(
        with_settings(spark, {"spark.sql.adaptive.enabled": "false"}), rows, tmp_path
    )
    files_before = list_data_files(Path(star.folder(FACT)))

    erase(star, tmp_path, "a")
    assert (
        len(files_before) > 4
        and len(files_before - list_data_files(Path(star.folder(FACT)))) == 1
    )
    erase(star, tmp_path, "b")
    assert_same_rows(stored(star)[FACT], expected_after_erasure(rows, {"a", "b"})[FACT])
    shared_events = collect_rows(
        star.table(FACT)
        .filter("hand_id = 1")
        .orderBy("action_order")
        .select("player", "owner_c2")
    )
    assert [tuple(event.values()) for event in shared_events] == [
        (None, "c"),
        (None, "c"),
        ("c", "c"),
    ]


def test_unsafe_erasures_are_rejected_and_emptied_tables_keep_columns(
    spark, tmp_path, capsys
):
    seats = seat("a", 1, play="bets 5"), seat("b é", 2, play="folds")
    star = build_star_session(
        spark,
        [*hand(*seats), *hand(*seats, owner_name="b é"), *hand(*seats, hand_id="?")],
        tmp_path,
    )
    files_before = list_data_files(Path(star.path))
    nicknames_df = spark.sql("VALUES ('a')")
    with pytest.raises(ValueError, match="outside the session's destination"):
        erase_players(
            star, archive(spark), nicknames_df, f"{star.destination}/withdrawn"
        )
    with pytest.raises(ValueError, match="lack hands"):
        erase_players(
            star, archive(spark, hand(*seats)), nicknames_df, str(tmp_path / "out")
        )
    assert list_data_files(Path(star.path)) == files_before

    columns = {name: pq.read_table(star.folder(name)).column_names for name in TABLES}
    (tmp_path / "people.txt").write_text("a\nb é\n", encoding="utf-8")
    options = [
        "--nicknames",
        str(tmp_path / "people.txt"),
        "--withdrawn",
        str(tmp_path / "out"),
    ]
    main(["erase", str(tmp_path / "rows.parquet"), star.path, *options])
    assert f"{FACT}: 2 rows before, 0 after" in capsys.readouterr().out
    assert stored(star) == dict.fromkeys(TABLES, [])
    assert {
        name: pq.read_table(star.folder(name)).column_names for name in TABLES
    } == columns
