"""Tests for the data that anonymized exports must remove or preserve. All salts are dummy test values."""

import re
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feltmill.model.fact import BOARD_CARDS, fact_player_action
from feltmill.plans import requests
from feltmill.plans.model import model_source
from feltmill.privacy import anonymize as anonymizer
from feltmill.privacy import queries
from feltmill.privacy.anonymize import SALT_VARIABLE, SHARED_TABLES, Sharing, anonymize
from feltmill.privacy.pseudonyms import make_pseudonymizer
from feltmill.privacy.report import build_column_manifest
from feltmill.privacy.risk import audit_linkage
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    EXPORT_REQUESTS_SCHEMA,
    FACT,
    STAR_KEYS,
)
from feltmill.sources.sinks import Session
from feltmill.sources.tables import create_small_df
from feltmill.streaming.queries import stream_gdpr_append
from tests.support.archive import archive, hand, seat
from tests.support.compare import assert_same_rows, collect_concurrently, select_columns
from tests.support.plain_sql import (
    SALT,
    run_reference_query,
    run_reference_query_on_rows,
    pseudonym,
    shared,
    read_table_rows,
)

SALTED_QUERIES = [
    "gdpr_append_session",
    "gdpr_export_full",
    "gdpr_export_keep_owner",
    "anonymization_report",
]


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("exports")


@pytest.fixture(scope="module")
def results(spark, data_dir, output):
    salted_jobs = {
        name: partial(getattr(queries, name), spark, data_dir, str(output / name), SALT)
        for name in SALTED_QUERIES
    }
    requests_job = partial(
        queries.run_export_requests,
        spark,
        data_dir,
        str(output / "run_export_requests"),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(requests, "PAGE_REQUESTS", 10)
        return collect_concurrently(
            {"run_export_requests": requests_job, **salted_jobs}
        )


@pytest.fixture(scope="module")
def plain(data_dir):
    return {name: run_reference_query(name, data_dir) for name in STAR_KEYS}


@pytest.fixture(scope="module")
def owners(data_dir):
    return frozenset(
        row["owner_name"] for row in read_table_rows(data_dir, "player_hands")
    )


def read_output_rows(directory: Path) -> list[dict]:
    return pq.read_table(directory).to_pylist()


def list_visible_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir() if path.name[0] not in "._"}


def test_pseudonymization_preserves_nulls_hashes_exact_names_and_hides_salt(
    spark, capsys
):
    names = ["Ann", "ann", "Ann ", "Зоя:1", "", None]
    players_df = create_small_df(
        spark, [{"player": name} for name in names], {"player": "string"}
    )
    anonymized_df = anonymize(players_df, make_pseudonymizer("grão"))
    assert [row.player for row in anonymized_df.collect()] == [
        pseudonym(name, "grão") for name in names[:-1]
    ] + [None]
    anonymized_df.explain(extended=True)
    assert "grão" not in capsys.readouterr().out + repr(Sharing.of("full", "grão"))


def test_mode_and_salt_are_validated_before_reading(spark):
    with pytest.raises(ValueError, match="full, keep-owner"):
        model_source(spark, "missing", "unused", mode="FULL")
    with pytest.raises(ValueError, match="needs a mode"):
        model_source(spark, "missing", "unused", salt="pepper")


@pytest.mark.parametrize("append", [queries.gdpr_append_session, stream_gdpr_append])
def test_append_rejects_missing_or_changed_salt_before_writing(
    spark, data_dir, tmp_path, monkeypatch, append
):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="needs the salt"):
        append(spark, data_dir, str(tmp_path))
    assert not list_visible_names(tmp_path)

    anonymizer.require_same_salt(spark, SALT, str(tmp_path / "private"))
    monkeypatch.setenv(SALT_VARIABLE, SALT.upper())
    with pytest.raises(ValueError, match="another salt"):
        append(spark, data_dir, str(tmp_path))
    assert list_visible_names(tmp_path) == {"private"}


def test_salt_defaults_to_random_value_per_run():
    first = Sharing.of("full")
    second = Sharing.of("full", "")
    assert re.fullmatch("[0-9a-f]{32}", first.salt)
    assert first.salt != second.salt and not second.salt_given
    assert Sharing.of("full", " ").salt_given


def test_full_export(results, plain, output):
    assert_same_rows(results["gdpr_export_full"].result(), shared(plain[FACT], SALT))
    (session_dir,) = (output / "gdpr_export_full").iterdir()
    assert list_visible_names(session_dir) == {
        *SHARED_TABLES,
        "anonymization.txt",
        "FINISHED",
    }
    for name in (DIM_HAND, DIM_TOURNAMENT):
        assert_same_rows(
            read_output_rows(session_dir / name), shared(plain[name], SALT)
        )
    assert "Mode: full\nSalt: given" in (session_dir / "anonymization.txt").read_text()
    assert not any(
        SALT.encode() in path.read_bytes()
        for path in output.rglob("*")
        if path.is_file()
    )


def test_keep_owner_export_preserves_owner_names_and_referential_integrity(
    results, plain, owners
):
    hands = {
        (row["owner_name"], row["tourn_id"], row["hand_id"]): row
        for row in plain[DIM_HAND]
    }
    tournaments = {
        (row["owner_name"], row["tourn_id"]): row for row in plain[DIM_TOURNAMENT]
    }
    joined = [
        {
            **e,
            **hands[e["owner_name"], e["tourn_id"], e["hand_id"]],
            **tournaments[e["owner_name"], e["tourn_id"]],
        }
        for e in plain[FACT]
    ]
    actual = results["gdpr_export_keep_owner"].result()
    assert_same_rows(actual, shared(select_columns(joined, actual[0]), SALT, owners))


def test_pseudonyms_are_stable_across_appended_sessions(
    results, plain, data_dir, output
):
    stored_keys = {(event["tourn_id"], event["hand_id"]) for event in plain[FACT]}
    incoming = run_reference_query_on_rows(
        FACT, read_table_rows(data_dir, "new_player_hands")
    )
    events = plain[FACT] + [
        event
        for event in incoming
        if (event["tourn_id"], event["hand_id"]) not in stored_keys
    ]
    player_hand_keys = {
        (event["player"], event["tourn_id"], event["hand_id"]) for event in events
    }
    hand_counts = Counter(
        (player, tuple(hand_key) in stored_keys)
        for player, *hand_key in player_hand_keys
    )
    expected = [
        {
            "player": player,
            "stored_hands": hand_counts[player, True],
            "appended_hands": hand_counts[player, False],
            "events": n,
        }
        for player, n in Counter(event["player"] for event in events).items()
    ]
    assert_same_rows(results["gdpr_append_session"].result(), shared(expected, SALT))
    assert list_visible_names(output / "gdpr_append_session/shared") == {
        *SHARED_TABLES,
        "reports",
    }


def test_session_append_is_idempotent(spark, results, data_dir, output):
    shared_dir = output / "gdpr_append_session/shared"
    counts_before = {
        name: len(read_output_rows(shared_dir / name)) for name in SHARED_TABLES
    }
    rerun_df = queries.gdpr_append_session(
        spark, data_dir, str(shared_dir.parent), SALT
    )
    assert_same_rows(rerun_df, results["gdpr_append_session"].result())
    assert {
        name: spark.read.parquet(str(shared_dir / name)).count()
        for name in SHARED_TABLES
    } == counts_before


def test_manifest_describes_every_column(results, plain, owners, output):
    expected = []
    for mode, exempt_names in [("full", frozenset()), ("keep-owner", owners)]:
        for name, rows in plain.items():
            exported = (
                [{}] * len(rows)
                if name == DIM_FINAL_RANK
                else shared(rows, SALT, exempt_names)
            )
            for column in rows[0]:
                pairs = [
                    (a[column], b.get(column))
                    for a, b in zip(rows, exported, strict=True)
                ]
                treatment = (
                    "kept"
                    if all(before == after for before, after in pairs)
                    else "pseudonymized"
                )
                if column not in exported[0]:
                    treatment = "omitted" if name == DIM_FINAL_RANK else "dropped"
                expected.append(
                    {
                        "gdpr_mode": mode,
                        "table_name": name,
                        "column_name": column,
                        "treatment": treatment,
                        "nulls": sum(before is None for before, _ in pairs),
                        "distinct_before": len(
                            {before for before, _ in pairs} - {None}
                        ),
                        "distinct_after": len({after for _, after in pairs} - {None}),
                        "clear_rows": sum(
                            before == after
                            for before, after in pairs
                            if after is not None
                        ),
                    }
                )
    assert len(expected) == 112
    assert_same_rows(results["anonymization_report"].result(), expected)
    assert_same_rows(
        read_output_rows(output / "anonymization_report/anonymization_manifest"),
        expected,
    )


def test_manifest_reports_cleartext_leaked_by_misconfigured_anonymizer(
    spark, monkeypatch
):
    monkeypatch.setattr(
        anonymizer, "IDENTIFYING_COLUMNS", ("tourn_id", "hand_id", "owner_name")
    )
    monkeypatch.setattr(anonymizer, "DROPPED_COLUMNS", ())
    archive_df = archive(
        spark, hand(seat("a", 1, play="bets 5"), seat("b", 2, play="folds"))
    )
    manifest_df = build_column_manifest(archive_df, make_pseudonymizer(SALT)).filter(
        "gdpr_mode = 'full'"
    )
    clear_counts = {
        (row.table_name, row.column_name): row.clear_rows
        for row in manifest_df.collect()
    }
    assert (
        clear_counts[FACT, "player"],
        clear_counts[DIM_HAND, "hand_time_cet"],
        clear_counts[FACT, "hand_id"],
    ) == (2, 1, 0)


def test_linkage_audit_links_players_via_hands_unique_in_both_datasets(spark):
    def make_hand(
        hand_id: int, bet: int, bettor: str, raiser: str, board: str = "2c 3d 4h"
    ) -> list[dict]:
        seats = seat(bettor, 1, play=f" / bets {bet}, calls 1"), seat(
            raiser, 2, play=" / raises 1"
        )
        return hand(
            *seats, hand_id=hand_id, tourn_id=hand_id % 2, board_flop=board.split()
        )

    exported = [
        make_hand(1, 10, "a", "b"),
        make_hand(2, 20, "a", "b"),
        make_hand(3, 30, "a", "c"),
        make_hand(4, 40, "d", "e"),
    ]
    exported += [
        make_hand(5, 40, "d", "e"),
        make_hand(6, 60, "f", "g"),
        make_hand(7, 70, "h", "a", board=""),
    ]
    external = [
        make_hand(1, 10, "a", "b"),
        make_hand(2, 20, "a", "B"),
        make_hand(9, 30, "A", "c"),
        make_hand(4, 40, "d", "e"),
    ]
    external += [
        make_hand(6, 60, "f", "g"),
        make_hand(8, 60, "f", "g"),
        make_hand(7, 70, "h", "a", board=""),
    ]
    fact_dfs = (
        fact_player_action(archive(spark, *hands)) for hands in (exported, external)
    )
    audit_df = audit_linkage(*fact_dfs, make_pseudonymizer(SALT))
    assert set(map(tuple, audit_df.collect())) == {
        (pseudonym("a", SALT), "a", 2, 2, 4, 2, True),
        (pseudonym("b", SALT), "B", 1, 2, 2, 2, False),
        (pseudonym("c", SALT), "c", 1, 1, 1, 1, True),
    }


def test_linkage_audit_matches_reference_implementation(spark, plain, data_dir):
    fingerprint_columns = ["street", "verb", "added_value", *BOARD_CARDS]

    def index_by_unique_fingerprint(events: list[dict]) -> dict[tuple, list[str]]:
        events_by_hand = defaultdict(list)
        players_by_fingerprint = defaultdict(list)
        for event in sorted(events, key=lambda event: event["action_order"]):
            events_by_hand[event["tourn_id"], event["hand_id"]].append(event)
        for hand_events in (
            group
            for group in events_by_hand.values()
            if any(event["board_c1"] for event in group)
        ):
            players_by_fingerprint[
                tuple(
                    tuple(map(event.get, fingerprint_columns)) for event in hand_events
                )
            ].append([event["player"] for event in hand_events])
        return {
            fingerprint: players[0]
            for fingerprint, players in players_by_fingerprint.items()
            if len(players) == 1
        }

    exported = index_by_unique_fingerprint(plain[FACT])
    external = index_by_unique_fingerprint(
        run_reference_query_on_rows(FACT, read_table_rows(data_dir, "new_player_hands"))
    )
    link_counts = Counter(
        link
        for key in exported.keys() & external.keys()
        for link in {*zip(exported[key], external[key], strict=True)}
    )
    expected = set()
    for player in {player for player, _ in link_counts}:
        candidates = sorted(
            (-count, nickname)
            for (linked_player, nickname), count in link_counts.items()
            if linked_player == player
        )
        hand_keys = {
            (event["tourn_id"], event["hand_id"])
            for event in plain[FACT]
            if event["player"] == player
        }
        (negated_count, nickname), exposure_counts = candidates[0], (
            len(hand_keys),
            len(dict(hand_keys)),
        )
        expected.add(
            (
                pseudonym(player, SALT),
                nickname,
                -negated_count,
                len(candidates),
                *exposure_counts,
                nickname == player,
            )
        )
    assert (
        expected
        and set(map(tuple, queries.gdpr_linkage_audit(spark, data_dir, SALT).collect()))
        == expected
    )


def test_large_request_batch_returns_one_row_per_request(spark, tmp_path):
    request_rows = [
        {"request_id": n, "owner_name": "a" if n == 10_000 else f"nobody {n}"}
        for n in range(10_001)
    ]
    archive_df = archive(spark, hand(seat("a", 1, play="folds")))
    session = Session.new(spark, str(tmp_path))
    outcomes_df = requests.run_requests(
        create_small_df(spark, request_rows, EXPORT_REQUESTS_SCHEMA),
        archive_df,
        session,
    )
    assert dict(outcomes_df.groupBy("status").count().collect()) == {
        "no_data": 10_000,
        "done": 1,
    }


def test_each_request_is_rejected_or_exported_to_its_own_directory(
    results, data_dir, output
):
    outcomes = {
        row["request_id"]: row for row in results["run_export_requests"].result()
    }
    assert {row["status"] for row in outcomes.values()} == {
        "bad_mode",
        "salt_without_mode",
        "no_data",
        "done",
    }
    (session_dir,) = (output / "run_export_requests").iterdir()
    archive_rows = read_table_rows(data_dir, "player_hands")

    @cache
    def build_owner_table(name: str, owner: str) -> list[dict]:
        return run_reference_query_on_rows(
            name, [row for row in archive_rows if row["owner_name"] == owner]
        )

    for request in read_table_rows(data_dir, "export_requests"):
        mode, salt, outcome = (
            request["gdpr_mode"],
            request["salt"],
            outcomes[request["request_id"]],
        )
        request_dir = session_dir / f"request-{request['request_id']}"
        rejection_checks = {
            "bad_mode": mode not in (None, "full", "keep-owner"),
            "salt_without_mode": salt and not mode,
            "no_data": not build_owner_table(DIM_HAND, request["owner_name"]),
        }
        assert outcome["status"] == next(
            (status for status, applies in rejection_checks.items() if applies), "done"
        )
        if outcome["status"] != "done":
            assert (
                not request_dir.exists()
                and outcome["salt_kind"] is outcome["fact_rows"] is None
            )
            continue

        tables = {
            name: build_owner_table(name, request["owner_name"])
            for name in (SHARED_TABLES if mode else STAR_KEYS)
        }
        assert list_visible_names(request_dir) - {"rejected_rows"} == {
            *tables,
            *["anonymization.txt"] * bool(mode),
        }
        assert outcome["salt_kind"] == (
            "none" if not mode else "given" if salt else "random"
        )
        row_counts = [
            outcome[f"{kind}_rows"] for kind in ("fact", "tournament", "hand", "rank")
        ]
        assert row_counts == [
            len(tables[name]) if name in tables else None for name in STAR_KEYS
        ]
        exempt_names = frozenset([request["owner_name"]] * (mode == "keep-owner"))
        for name, rows in tables.items():
            if outcome["salt_kind"] == "random":
                assert len(read_output_rows(request_dir / name)) == len(rows)
            else:
                assert_same_rows(
                    read_output_rows(request_dir / name),
                    shared(rows, salt, exempt_names) if mode else rows,
                )
