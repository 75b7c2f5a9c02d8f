"""Test table appends and upserts: file rewrites, data skipping and crash recovery."""

import contextlib
import itertools
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feltmill.parsing.convert import convert_logs
from feltmill.plans.share import SharedStar
from feltmill.schema import (
    FACT,
    FILE_ORDER,
    HAND_KEY,
    OWNER_HAND_KEY,
    PLAYER_HAND_KEY,
    STAR_KEYS,
)
from feltmill.sources import files, partitioned
from feltmill.sources.loads import PENDING
from feltmill.sources.partitioned import (
    FILE_ROWS_SETTING,
    PARTITIONS_SETTING,
    ParquetTable,
    Partitioning,
    by_hash,
)
from feltmill.sources.tables import with_settings
from feltmill.streaming.conversion import ARRIVAL_ORDER, DeduplicatedHands
from feltmill.streaming.star import StreamingSharedStarSchema, LiveStar
from feltmill.streaming.sync import SyncedStarSchema
from tests.support.archive import archive, hand, seat
from tests.support.compare import collect_rows
from tests.support.logs import KNOCKOUT_LOG, create_logs_df, delivery
from tests.support.plain_sql import SALT, pseudonym
from tests.support.stored import list_data_files, corrupt_columns


def counts(spark, first_id: int, last_id: int, step: int = 1):
    return spark.range(first_id, last_id + 1, step, numPartitions=1).selectExpr(
        "id", "1L AS seen"
    )


def summed(rows):
    return rows.groupBy("id").sum("seen").toDF("id", "seen")


def create_counts_table(spark, table_dir: Path) -> ParquetTable:
    return ParquetTable(
        with_settings(spark, {PARTITIONS_SETTING: "32"}),
        str(table_dir),
        Partitioning(["id"], "id"),
    )


def read_counts(table_dir: Path) -> list[tuple[int, int]]:
    """Read sorted (id, seen) pairs directly from Parquet, as an external reader would."""
    return sorted(
        (row["id"], row["seen"]) for row in pq.read_table(table_dir).to_pylist()
    )


def make_hand_batch(spark, day: int, hand_ids, bet: int = 5):
    """Build a batch of converted two-player hands from a file that arrived on the given day of June 2024."""
    hands = (
        hand(seat("a", 1, play=f"bets {bet}"), seat("b", 2, play="folds"), hand_id=n)
        for n in hand_ids
    )
    metadata = (
        f"{day}L AS file_id",
        f"TIMESTAMP_NTZ '2024-06-{day:02d}' AS arrived_at",
        "'T7.parquet' AS output_name",
    )
    return (
        archive(spark, *hands)
        .drop("source_file", "converted_at")
        .selectExpr("*", *metadata)
    )


def test_upsert_rewrites_only_files_with_updated_or_deleted_rows(spark, tmp_path):
    table_dir = tmp_path / "counts"
    table = create_counts_table(spark, table_dir)
    table.append(counts(spark, 0, 39))
    files_before = list_data_files(table_dir)
    assert len(files_before) == 32

    table.merge(counts(spark, 39, 41), ["id"], summed)
    table.replace(counts(spark, 20, 22).select("id"), counts(spark, 21, 22))
    table.append_new(counts(spark, 41, 42), ["id"])
    assert read_counts(table_dir) == [(n, 1 + (n == 39)) for n in range(43) if n != 20]
    assert sorted(
        path.parent.name for path in files_before - list_data_files(table_dir)
    ) == ["part=20", "part=7"]


def test_files_have_disjoint_key_ranges_and_each_updated_key_rewrites_one_file(
    spark, tmp_path
):
    session = with_settings(spark, {FILE_ROWS_SETTING: "100"})
    table_dir = tmp_path / "hashed"
    table = ParquetTable(session, str(table_dir), by_hash("id"))
    table.append(counts(spark, 0, 9999))
    files_before = list_data_files(table_dir)
    key_ranges = sorted(
        (path.parent, sorted(pq.read_table(path)["id"].to_pylist()))
        for path in files_before
    )
    assert len(files_before) >= 100
    assert all(
        prev[0] != curr[0] or prev[1][-1] < curr[1][0]
        for prev, curr in itertools.pairwise(key_ranges)
    )

    table.merge(counts(spark, 0, 9999, step=1000), ["id"], summed)
    assert 0 < len(files_before - list_data_files(table_dir)) <= 10
    assert read_counts(table_dir) == [(n, 1 + (n % 1000 == 0)) for n in range(10_000)]


@pytest.mark.parametrize("named_keys", [0, 100])
def test_merge_skips_row_groups_outside_key_range(
    spark, tmp_path, monkeypatch, named_keys
):
    monkeypatch.setattr(partitioned, "MAX_NAMED_KEYS", named_keys)
    table = ParquetTable(spark, str(tmp_path / "counts"), Partitioning(["id"], "id"))
    table.append(counts(spark, 0, 9))
    corrupt_columns(list_data_files(tmp_path / "counts"))
    for _ in range(2):
        table.merge(counts(spark, 10, 12), ["id"], summed)
    assert collect_rows(table.matching(counts(spark, 12, 13).select("id"))) == [
        {"id": 12, "seen": 2}
    ]


def test_sparse_keys_skip_rows_in_non_matching_files(spark, tmp_path):
    def make_hands_df(tournaments, seen: int):
        df = spark.range(300 * 50, numPartitions=1).filter(
            f"id DIV 50 IN {tuple(tournaments)}"
        )
        return df.selectExpr(
            "md5(string(id DIV 50)) AS tournament", "id", f"{seen}L AS seen"
        )

    session = with_settings(spark, {FILE_ROWS_SETTING: "250"})
    table_dir = tmp_path / "hashed"
    table = ParquetTable(session, str(table_dir), by_hash("tournament"))
    table.append(make_hands_df(range(200), 1))
    changed_tournaments = range(0, 300, 15)
    file_index = {
        path: {n // 50 for n in pq.read_table(path)["id"].to_pylist()}
        for path in list_data_files(table_dir)
    }
    unaffected_files = {
        path
        for path, tournaments in file_index.items()
        if tournaments.isdisjoint(changed_tournaments)
    }
    assert len(unaffected_files) >= 25
    corrupt_columns(unaffected_files, spare_dictionaries=True)

    keys_df = make_hands_df(changed_tournaments, 2).select("tournament", "id")
    table.replace(keys_df, make_hands_df(changed_tournaments, 2))
    assert unaffected_files <= list_data_files(table_dir)
    assert [row["seen"] for row in collect_rows(table.matching(keys_df))] == [
        2
    ] * 50 * len(changed_tournaments)


@pytest.mark.parametrize("named_keys", [0, 100])
def test_special_character_keys_match_with_and_without_key_list_pushdown(
    spark, tmp_path, monkeypatch, named_keys
):
    monkeypatch.setattr(partitioned, "MAX_NAMED_KEYS", named_keys)
    # Synthetic nicknames that could be parsed as SQL or trigger Spark variable substitution.
    names = [
        "",
        "it's",
        "back\\slash",
        "${java.version}",
        "${system:user.dir}",
        "two\nlines",
        "NULL",
        "🙂",
    ]
    df = spark.createDataFrame([(name, 1) for name in names], "id string, seen bigint")
    table = ParquetTable(spark, str(tmp_path / "players"), by_hash("id"))
    for _ in range(2):
        table.merge(df, ["id"], summed)
    assert read_counts(tmp_path / "players") == [(name, 2) for name in sorted(names)]
    for unmatched_keys_df in (
        df.select("id").limit(0),
        df.selectExpr("string(NULL) AS id"),
    ):
        assert table.matching(unmatched_keys_df).collect() == []


def test_matches_invalid_utf8_key(spark, tmp_path):
    # A synthetic nickname that is deliberately invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF') AS id, 1L AS seen")
    table = ParquetTable(spark, str(tmp_path / "players"), by_hash("id"))
    table.append(df)
    assert table.matching(table.read().select("id")).count() == 1


def test_last_load_lists_only_latest_partition(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "log"))
    for first_id in (0, 10):
        table.append(counts(spark, first_id, first_id + 1))
    assert sorted(map(tuple, table.last_load().collect())) == [(10, 1), (11, 1)]
    assert {Path(path).parent.name for path in table.last_load().inputFiles()} == {
        "part=1"
    }
    assert table.read().count() == 4
    table.append(counts(spark, 1, 0))
    assert (
        table.last_load().columns == ["id", "seen"]
        and table.last_load().collect() == []
    )


def test_compaction_sums_duplicate_counts_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "BATCHES_PER_COMPACTION", 2)
    deduped = DeduplicatedHands(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2):
        deduped.apply(make_hand_batch(spark, 1 + batch_id, [1, 1]), batch_id)
    assert pq.read_table(tmp_path / "repeats")["repeats"].to_pylist() == [5, 5]
    assert [row["copies"] for row in collect_rows(deduped.read())] == [6, 6]


def test_stream_periodically_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "BATCHES_PER_COMPACTION", 2)
    table = ParquetTable(spark, str(tmp_path / "counts"), Partitioning(["id"], "id"))
    for batch_id, expected_files in [(0, 3), (1, 6), (2, 3), (2, 3)]:
        table.append(counts(spark, 3 * batch_id, 3 * batch_id + 2), batch_id)
        assert len(list_data_files(tmp_path / "counts")) == expected_files
    assert read_counts(tmp_path / "counts") == [(n, 1) for n in range(9)]


@pytest.mark.parametrize("renames_copy", [False, True])
def test_batch_is_applied_exactly_once_despite_interrupted_renames(
    spark, tmp_path, monkeypatch, renames_copy
):
    table_dir = tmp_path / "counts"
    original_publish = files.publish
    table = create_counts_table(spark, table_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    for _ in range(2):
        table.merge(counts(spark, 1, 3), ["id"], summed, batch_id=0)
    rows_before = read_counts(table_dir)
    rows_after = [(1, 1), (2, 2), (3, 2), (4, 1), (33, 1)]

    def publish_then_interrupt(session, staged, final):
        source, target = (Path(path.removeprefix("file:")) for path in (staged, final))
        if renames_copy and not target.exists() and "copied-" not in final:
            target.parent.mkdir(parents=True, exist_ok=True)
            (shutil.copytree if source.is_dir() else shutil.copy)(source, target)
        else:
            original_publish(session, staged, final)
        if "/staged/" not in final:
            raise KeyboardInterrupt

    monkeypatch.setattr(files, "publish", publish_then_interrupt)
    for interruptions in itertools.count():
        with contextlib.suppress(KeyboardInterrupt):
            table.merge(
                counts(spark, 2, 4).union(counts(spark, 33, 33)),
                ["id"],
                summed,
                batch_id=1,
            )
            break
        with contextlib.suppress(pa.ArrowInvalid):
            assert read_counts(table_dir) in (rows_before, rows_after)
        if (table_dir / PENDING).exists():
            paths_before = set(tmp_path.rglob("*"))
            with pytest.raises(OSError, match="is pending"):
                create_counts_table(spark, table_dir).read()
            with pytest.raises(FileNotFoundError, match="not in the work folder"):
                ParquetTable(
                    spark, table.path, work=str(tmp_path / "elsewhere")
                ).finish_load()
            assert table.loads == 2 and set(tmp_path.rglob("*")) == paths_before
    assert interruptions >= 8 and read_counts(table_dir) == rows_after
    with pytest.raises(ValueError, match="progress lost"):
        table.append(counts(spark, 7, 7), batch_id=0)
    with pytest.raises(FileExistsError, match="work folder"):
        ParquetTable(spark, table.path, work=str(tmp_path / "elsewhere")).append(
            counts(spark, 7, 7)
        )


def test_duplicate_hand_is_dropped_by_source_order_without_touching_fact_files(
    spark, tmp_path
):
    star = LiveStar(spark, str(tmp_path))
    star.apply(archive(spark, hand(seat("a", 1, play="bets 5"))), 0)
    corrupt_columns(list_data_files(tmp_path / FACT))
    corrupt_columns(
        list_data_files(tmp_path / "_state/kept_rows"), [*PLAYER_HAND_KEY, *FILE_ORDER]
    )
    paths_before = set((tmp_path / FACT).rglob("*"))
    star.apply(archive(spark, hand(seat("a", 1, play="bets 9"), owner_name="z")), 1)
    assert set((tmp_path / FACT).rglob("*")) == paths_before


def test_shared_star_schema_rewrites_only_file_with_updated_hand(spark, tmp_path):
    session = with_settings(spark, {FILE_ROWS_SETTING: "7"})
    fact_dir = tmp_path / "shared" / FACT
    star = StreamingSharedStarSchema(
        session, str(fact_dir.parent), str(tmp_path / "private"), SALT
    )
    star.apply(make_hand_batch(session, 5, range(20)), 0)
    hand_ids_by_file = {
        path: set(pq.read_table(path)["hand_id"].to_pylist())
        for path in list_data_files(fact_dir)
    }
    assert len(hand_ids_by_file) > 4 and sum(map(len, hand_ids_by_file.values())) == 20

    files_before = list_data_files(fact_dir.parent)
    star.apply(make_hand_batch(session, 1, [11], bet=9), 1)
    (rewritten_file,) = files_before - list_data_files(fact_dir.parent)
    assert pseudonym(11, SALT) in hand_ids_by_file[rewritten_file]
    assert sorted(pq.read_table(fact_dir)["added_value"].to_pylist()) == [0] * 20 + [
        5
    ] * 19 + [9]


def test_appending_new_hands_reads_only_the_key_columns_of_the_shared_tables(
    spark, tmp_path
):
    streaming_star = StreamingSharedStarSchema(
        spark, str(tmp_path / "streamed"), str(tmp_path / "private-1"), SALT
    )
    batch_star = SharedStar(
        spark, str(tmp_path / "appended"), str(tmp_path / "private-2"), SALT
    )
    for batch_id, hand_ids in enumerate([[1, 3], [2, 4]]):
        streaming_star.apply(make_hand_batch(spark, 1 + batch_id, hand_ids), batch_id)
        batch_star.append(
            make_hand_batch(spark, 1, hand_ids).selectExpr(
                "*", "output_name AS source_file"
            )
        )
        corrupt_columns(
            list_data_files(tmp_path / "appended")
            | list_data_files(tmp_path / "streamed" / FACT),
            OWNER_HAND_KEY,
        )
    for star in (streaming_star, batch_star):
        assert (
            star.tables[FACT]
            .read()
            .groupBy(*HAND_KEY)
            .count()
            .toArrow()["count"]
            .to_pylist()
            == [2] * 4
        )


def test_duplicate_hand_does_not_read_or_rewrite_full_rows(spark, tmp_path):
    deduped = DeduplicatedHands(spark, str(tmp_path))
    deduped.apply(make_hand_batch(spark, 1, [1, 2, 2]), 0)
    files_before = list_data_files(tmp_path)
    corrupt_columns(
        deduped_files := list_data_files(tmp_path / "distinct_rows"),
        [*PLAYER_HAND_KEY, *ARRIVAL_ORDER],
    )
    for _ in range(2):
        deduped.apply(make_hand_batch(spark, 2, [2]), 1)
    assert list_data_files(
        tmp_path / "distinct_rows"
    ) == deduped_files and files_before < list_data_files(tmp_path)
    assert (
        sorted(map(tuple, deduped.read().select("hand_id", "copies").collect()))
        == [(1, 1)] * 2 + [(2, 3)] * 2
    )


def test_synced_star_schema_can_be_emptied_and_repopulated(spark, tmp_path):
    versions = [
        (KNOCKOUT_LOG, 15),
        (KNOCKOUT_LOG.replace("#501", "#"), 0),
        (KNOCKOUT_LOG, 15),
    ]
    for batch_id, (text, num_events) in enumerate(versions):
        star = SyncedStarSchema(spark, str(tmp_path))
        star.apply(
            convert_logs(create_logs_df(spark, delivery(batch_id, text, "HH1.txt"))),
            batch_id,
        )
        tables = {name: pq.read_table(tmp_path / name) for name in STAR_KEYS}
        assert len(tables[FACT]) == star.tables[FACT].read().count() == num_events
        assert all(
            bool(len(table)) == bool(num_events) and "owner_name" in table.column_names
            for table in tables.values()
        )
