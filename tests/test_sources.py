"""Tests for source validation, session directories and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feltmill.plans.convert import convert_source
from feltmill.sources import files
from feltmill.sources.converted import ROWS_TABLE, read_converted
from feltmill.sources.logs import read_logs
from feltmill.sources.scratch import scratch_folder
from feltmill.sources.sinks import FINISHED_MARKER, Session
from feltmill.streaming.feeds import run_row_stream
from tests.support.archive import hand, seat, write_rows
from tests.support.logs import SATELLITE_LOG, delivery
from tests.support.stored import list_data_files, corrupt_columns


@pytest.mark.parametrize("read", [read_logs, read_converted])
def test_invalid_source_fails_fast(spark, tmp_path, read):
    (tmp_path / "notes.md").write_text("no data")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError, match="holds no"):
        read(spark, str(tmp_path))
    with pytest.raises(NotADirectoryError):
        read(spark, str(tmp_path / "notes.md"))
    pq.write_table(pa.table({"other": [1]}), tmp_path / "other.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        read(spark, str(tmp_path / "other.parquet"))


def test_session_is_committed_atomically_and_only_once(spark, tmp_path):
    session = Session.new(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), session.writing() as staging_dir:
        files.write_text(spark, f"{staging_dir}/half", "")
        raise KeyboardInterrupt
    assert Session.finished_in(spark, str(tmp_path)) == []

    with session.writing() as staging_dir:
        files.write_text(spark, f"{staging_dir}/whole", "")
    assert files.list_child_names(spark, session.path, "*") == [
        FINISHED_MARKER,
        "whole",
    ]
    with pytest.raises(FileExistsError), session.writing():
        pass
    assert Session.new(spark, str(tmp_path)).session_id > session.session_id


def test_scratch_folder_uses_checkpoint_dir_with_no_local_fallback_on_cluster(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "x")


def test_partially_published_session_is_invisible_to_readers(
    spark, tmp_path, monkeypatch
):
    destination = str(tmp_path / "sessions")
    streamed_rows = []
    original_publish = files.publish

    def write_session(session_id: str, *hand_ids: int) -> None:
        with Session(spark, destination, session_id).writing() as staging_dir:
            for hand_id in hand_ids:
                path = Path(staging_dir, ROWS_TABLE, f"{hand_id}.parquet")
                write_rows(hand(seat("a", 1), hand_id=hand_id), "player_hands", path)

    def read_visible_hand_ids() -> list[str]:
        run_row_stream(
            spark,
            destination,
            ["hand_id"],
            lambda df, _: streamed_rows.extend(df.collect()),
            str(tmp_path),
        )
        batch_rows = sorted(
            read_converted(spark, destination).select("hand_id").collect()
        )
        assert sorted(streamed_rows) == batch_rows
        return [row.hand_id for row in batch_rows]

    def publish_one_file_then_interrupt(session, staging_path, final_path):
        if not Path(staging_path).is_dir():
            return original_publish(session, staging_path, final_path)
        first_file = min(list_data_files(Path(staging_path)))
        original_publish(
            session,
            str(first_file),
            f"{final_path}/{first_file.relative_to(staging_path)}",
        )
        raise KeyboardInterrupt

    write_session("first", 1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", publish_one_file_then_interrupt)
        write_session("second + last", 2, 3)
    assert len(list_data_files(Path(destination, "second + last"))) == 1
    assert (
        read_visible_hand_ids() == ["1"]
        and len(Session.finished_in(spark, destination)) == 1
    )
    with pytest.raises(FileNotFoundError, match="not finished"):
        read_converted(spark, f"{destination}/second + last")

    write_session("second + last", 3, 4)
    assert read_visible_hand_ids() == ["1", "3", "4"]


def test_session_does_not_overwrite_non_session_directory(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError, match="never overwritten"), Session(
        spark, str(tmp_path), "mine"
    ).writing():
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["mine"]


def test_tournament_lookup_skips_row_groups_using_bloom_filters(spark, tmp_path):
    logs = [
        delivery(file_id, SATELLITE_LOG.replace("#88", f"#{100 + file_id}"))
        for file_id in range(40)
    ]
    write_rows(logs, "hand_logs", tmp_path / "logs.parquet")
    session = convert_source(
        spark, str(tmp_path / "logs.parquet"), str(tmp_path / "out")
    )
    ids_by_file = {
        path: pq.read_table(path)["tourn_id"].to_pylist()
        for path in list_data_files(Path(session.folder(ROWS_TABLE)))
    }
    unmatched_files = [path for path, ids in ids_by_file.items() if "120" not in ids]
    assert unmatched_files and all(
        min(ids_by_file[path]) < "120" < max(ids_by_file[path])
        for path in unmatched_files
    )
    for path in unmatched_files:
        probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'tourn_id', '120')"
        assert duckdb.execute(probe_sql, [str(path)]).fetchall() == [(True,)]

    corrupt_columns(unmatched_files)
    assert (
        len(read_converted(spark, session.path).filter("tourn_id = '120'").collect())
        == 2
    )
