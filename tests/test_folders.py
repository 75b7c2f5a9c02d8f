"""Tests for reading folders of logs and converted files, both directly in tasks and with Spark's built-in reader."""

import os
import re
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from feltmill.schema import ARCHIVE_SCHEMA, CONVERTED_SCHEMA, HAND_LOGS_SCHEMA
from feltmill.sources.converted import PANDAS_NAMES, read_converted
from feltmill.sources.folders import (
    DIRECT_SETTING,
    MAX_LENGTH_SETTING,
    FolderSource,
    _list_object_store_entries,
)
from feltmill.sources.logs import LOG_GLOB, LogIngestor, read_logs
from feltmill.sources.tables import arrow_schema, with_settings
from tests.support.archive import hand, seat
from tests.support.compare import assert_same_rows, select_columns, collect_rows
from tests.support.logs import write_unreadable, write_with_wrong_checksum


@pytest.fixture(params=[True, False], ids=["by tasks", "by scan"])
def is_direct(request) -> bool:
    return request.param


@pytest.fixture
def session(spark, is_direct):
    return with_settings(spark, {DIRECT_SETTING: str(is_direct)})


def test_read_logs_returns_top_level_logs_including_empty_and_unreadable(
    spark, session, is_direct, tmp_path
):
    folder = tmp_path / "[ace]king {1} %41"
    settings_before = (spark.conf.getAll, session.conf.getAll)
    matching_files = {
        "HH1 Hold'em $1 + €0,10 %20 [x].txt": b"one \xff",
        "HH2 a+b %20.txt": b"",
    }
    ignored_files = [
        "hh3.txt",
        "HH4.txt.bak",
        "old/HH5.txt",
        "year=2020/HH6.txt",
        "HH8.txt/HH9.txt",
    ]
    for name, content in {
        **matching_files,
        **dict.fromkeys(ignored_files, b"other"),
    }.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    (write_unreadable if is_direct else write_with_wrong_checksum)(folder / "HH7.txt")
    logs_df = read_logs(session, str(folder))
    assert logs_df.dtypes == list(HAND_LOGS_SCHEMA.items())
    assert {row["file_name"]: row["raw_bytes"] for row in collect_rows(logs_df)} == {
        **matching_files,
        "HH7.txt": None,
    }
    assert (
        SparkSession.builder.getOrCreate().conf.getAll,
        session.conf.getAll,
    ) == settings_before


def test_non_utf8_file_name_is_not_silently_skipped(session, is_direct, tmp_path):
    for name in (b"HH1.txt", b"HH2 \xa3.txt"):
        (tmp_path / os.fsdecode(name)).write_text("log")
    if is_direct:
        logs = collect_rows(read_logs(session, str(tmp_path)))
        assert {row["file_name"]: row["raw_bytes"] for row in logs} == {
            "HH1.txt": b"log",
            r"HH2 \xa3.txt": None,
        }
    else:
        with pytest.raises(OSError, match="must be UTF-8"):
            read_logs(session, str(tmp_path))


def test_content_is_not_shuffled_and_file_missing_after_listing_reads_as_null(
    session, is_direct, tmp_path, capsys
):
    for name in ("HH1.txt", "HH2.txt"):
        (tmp_path / name).write_text(name)
    with FolderSource(session, [str(tmp_path)], LOG_GLOB).listing() as listing:
        assert listing.files.count() == 2
        (tmp_path / "HH2.txt").rename(tmp_path / "renamed.txt")
        logs_df = listing.read()
        logs_df.explain("formatted")
        assert dict(logs_df.select("file_name", "raw_bytes").collect()) == {
            "HH1.txt": b"HH1.txt",
            "HH2.txt": None,
        }
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"^\(\d+\) \w*Exchange\nInput.*", plan, re.MULTILINE)
    assert exchange_inputs and not any(
        re.search("content|raw_bytes", columns) for columns in exchange_inputs
    )
    assert not is_direct or "LocalTableScan" not in plan and "binaryFile" not in plan


def test_file_over_max_length_reads_as_null(session, tmp_path):
    for name, text in {"HH1.txt": "x" * 10, "HH2.txt": "x" * 11}.items():
        (tmp_path / name).write_text(text)
    logs_df = read_logs(
        with_settings(session, {MAX_LENGTH_SETTING: "10"}), str(tmp_path)
    )
    assert dict(logs_df.select("file_name", "raw_bytes").collect()) == {
        "HH1.txt": b"x" * 10,
        "HH2.txt": None,
    }


def test_missing_folder_is_skipped_until_restored(session, tmp_path):
    for owner in ("ann", "bob"):
        (tmp_path / owner).mkdir()
        (tmp_path / owner / "HH1.txt").write_text(owner)
    source = FolderSource(
        session, [str(tmp_path / "ann"), str(tmp_path / "bob")], LOG_GLOB
    )
    for old_name, new_name, expected in [
        ("ann", "away", [b"bob"]),
        ("bob", "gone", []),
        ("away", "ann", [b"ann"]),
    ]:
        (tmp_path / old_name).rename(tmp_path / new_name)
        with source.listing() as listing:
            assert [
                row["raw_bytes"] for row in collect_rows(listing.read())
            ] == expected


def test_large_folder_file_metadata_is_read_on_all_cores(spark, tmp_path):
    lengths = {f"HH{number}.txt": number % 7 for number in range(12_000)}
    for name, length in lengths.items():
        (tmp_path / name).write_bytes(bytes(length))
    with FolderSource(spark, [str(tmp_path)], LOG_GLOB).listing() as listing:
        entries = listing.files.selectExpr(
            "file_name", "length", "modified", "spark_partition_id() AS task"
        ).collect()
    expected = [
        (name, length, (tmp_path / name).stat().st_mtime_ns // 1000)
        for name, length in lengths.items()
    ]
    assert sorted(row[:3] for row in entries) == sorted(expected)
    assert (
        len({row.task for row in entries}) == spark.sparkContext.defaultParallelism > 1
    )


def test_object_store_listing_includes_lengths_and_excludes_subfolders(tmp_path):
    (tmp_path / "HH1.txt").write_text("log")
    (tmp_path / "HH2.txt").mkdir()
    os.utime(tmp_path / "HH1.txt", (7, 7))
    assert list(_list_object_store_entries(LocalFileSystem(), str(tmp_path))) == [
        ("HH1.txt", 3, 7_000_000)
    ]
    assert not list(
        _list_object_store_entries(LocalFileSystem(), str(tmp_path / "missing"))
    )


def test_symlinks_are_followed_and_broken_symlinks_read_as_null(spark, tmp_path):
    (tmp_path / "log").write_text("log")
    for name, target in {
        "HH1.txt": "log",
        "HH2.txt": "missing",
        "HH3.txt": "HH3.txt",
        "HH4.txt": ".",
    }.items():
        (tmp_path / name).symlink_to(target)
    logs_df = read_logs(spark, str(tmp_path)).select("file_name", "raw_bytes")
    assert dict(logs_df.collect()) == {
        "HH1.txt": b"log",
        "HH2.txt": None,
        "HH3.txt": None,
    }


def test_log_with_new_mtime_and_same_content_is_not_reingested(session, tmp_path):
    (tmp_path / "logs").mkdir()
    ingestor = LogIngestor(session, [str(tmp_path / "logs")], str(tmp_path))

    def write_and_poll(mtime: int, *texts: str) -> list[bytes]:
        for number, text in enumerate(texts):
            (tmp_path / f"logs/HH{number}.txt").write_text(text)
            os.utime(tmp_path / f"logs/HH{number}.txt", (mtime, mtime))
        ingestor.poll()
        versions = pq.read_table(ingestor.latest.path)["version"].to_pylist()
        assert [version["modified"] for version in versions] == [mtime * 10**6] * len(
            texts
        )
        return sorted(pq.read_table(ingestor.deliveries.path)["raw_bytes"].to_pylist())

    assert write_and_poll(1, "same", "old", "grow") == [b"grow", b"old", b"same"]
    expected = [b"grow", b"grown", b"new", b"old", b"same"]
    assert write_and_poll(2, "same", "new", "grown") == expected
    assert (
        write_and_poll(3, "same", "new", "grown") == expected
        and ingestor.deliveries.loads == 2
    )


def test_hadoop_only_filesystem_falls_back_to_spark_reader(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name, text in {"HH1.txt": "log", "HH2.txt": ""}.items():
        (tmp_path / "logs" / name).write_text(text)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.histories.link./mounted", tmp_path.as_uri()
    )
    logs_df = read_logs(spark, "viewfs://histories/mounted/logs")
    assert dict(logs_df.select("file_name", "raw_bytes").collect()) == {
        "HH1.txt": b"log",
        "HH2.txt": b"",
    }


def test_poll_job_count_is_independent_of_folder_count(session, tmp_path):
    def count_second_poll_jobs(num_folders: int) -> int:
        folders = [
            tmp_path / f"of-{num_folders}/{number}" for number in range(num_folders)
        ]
        job_group = uuid.uuid4().hex
        for folder in folders:
            folder.mkdir(parents=True)
            (folder / "HH1.txt").write_text("one")
        ingestor = LogIngestor(
            session, list(map(str, folders)), str(tmp_path / f"state-{num_folders}")
        )
        ingestor.poll()
        for folder in folders[::2]:
            (folder / "HH1.txt").write_text("one, two")
        session.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        ingestor.poll()
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(pq.read_table(ingestor.latest.path)) == num_folders
        assert len(pq.read_table(ingestor.deliveries.path)) == num_folders + len(
            folders[::2]
        )
        return len(session.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    # Disable adaptive query execution, which makes the job count depend on which stage finishes first.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert count_second_poll_jobs(200) == count_second_poll_jobs(1) > 0


def test_version_is_ingested_once_after_interruption_and_failed_read_is_retried(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "logs").mkdir()
    write_with_wrong_checksum(tmp_path / "logs/HH1.txt")
    ingestor = LogIngestor(
        with_settings(spark, {DIRECT_SETTING: "false"}),
        [str(tmp_path / "logs")],
        str(tmp_path),
    )

    def interrupt(*_):
        raise KeyboardInterrupt

    def poll_unread_flags() -> list[bool]:
        ingestor.poll()
        return (
            pq.read_table(ingestor.deliveries.path)
            .sort_by("arrived_at")["unread"]
            .to_pylist()
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingestor.latest, "replace", interrupt)
        ingestor.poll()
    assert poll_unread_flags() == [True] and ingestor.deliveries.loads == 1
    (tmp_path / "logs/.HH1.txt.crc").unlink()
    assert poll_unread_flags() == [True, False]
    assert pq.read_table(ingestor.latest.path)["unread"].to_pylist() == [False]


def test_pandas_files_are_read_with_archive_schema(spark, tmp_path, capsys):
    hands = {
        "20240501-T7.parquet": hand(seat("a", 1, "button", "calls 5"), seat("b", 2)),
        "20240501-T8.parquet": hand(
            seat("a", 1), hand_time_local=datetime(2024, 3, 31, 2, 30), prize=1.5
        ),
    }
    for file_name, rows in hands.items():
        columns = {}
        for name in CONVERTED_SCHEMA:
            values = pa.array([row[name] for row in rows])
            stored_name = PANDAS_NAMES.get(name, name.title().replace("_", ""))
            columns[stored_name] = (
                values.cast(pa.timestamp("ns"))
                if pa.types.is_timestamp(values.type)
                else values
            )
        assert pa.types.is_null(columns["HandTimezone"].type)
        pq.write_table(pa.table(columns), tmp_path / file_name)

    loaded_df = read_converted(spark, str(tmp_path))
    assert loaded_df.dtypes == list(ARCHIVE_SCHEMA.items())
    expected = [
        {**row, "source_file": f"{tmp_path.name}/{name}"}
        for name, rows in hands.items()
        for row in rows
    ]
    assert_same_rows(
        loaded_df.drop("converted_at"),
        select_columns(expected, ARCHIVE_SCHEMA.keys() - {"converted_at"}),
    )

    loaded_df.where("seat = 1").select("player").explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count(tmp_path.name) == 1
    )
    assert (
        "EqualTo(Seat,1)" in plan
        and "ReadSchema: struct<Player:string,Seat:bigint>" in plan
    )


def test_files_from_different_writers_use_one_scan_per_layout(
    session, tmp_path, capsys
):
    # This timestamp falls in the DST gap of the session time zone.
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 7000)
    timestamp_columns = ("hand_time_cet", "hand_time_local")
    writer_configs = {
        "nanos 1+1.parquet": (dict.fromkeys(timestamp_columns, pa.timestamp("ns")), {}),
        "nanos 2.parquet": (dict.fromkeys(timestamp_columns, pa.timestamp("ns")), {}),
        "micros.parquet": ({}, {}),
        "millis.parquet": (
            dict.fromkeys(timestamp_columns, pa.timestamp("ms", UTC)),
            {},
        ),
        "legacy.parquet": ({}, {"use_deprecated_int96_timestamps": True}),
        "it's narrow.parquet": (
            {
                "hand_time_local": pa.timestamp("ns"),
                "seat": pa.int8(),
                "prize": pa.float32(),
            }
            | {
                "tourn_id": pa.int64(),
                "blinds": pa.list_(pa.int32()),
                "ante": pa.decimal128(20, 2),
            },
            {},
        ),
    }
    expected = []
    for name, (type_overrides, options) in writer_configs.items():
        rows = hand(
            seat("a", 1),
            source_file=name,
            prize=1.5,
            ante=2.0,
            **dict.fromkeys(timestamp_columns, timestamp),
        )
        table = pa.Table.from_pylist(rows, arrow_schema(ARCHIVE_SCHEMA))
        file_schema = pa.schema(
            [
                (field.name, type_overrides.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(table.cast(file_schema), tmp_path / name, **options)
        expected += rows
    untyped_rows = hand(seat("a", 1))
    pq.write_table(
        pa.Table.from_pylist(untyped_rows),
        tmp_path / "micros with untyped columns.parquet",
    )

    loaded_df = read_converted(session, str(tmp_path))
    assert loaded_df.dtypes == list(ARCHIVE_SCHEMA.items())
    assert_same_rows(loaded_df, expected + untyped_rows)
    loaded_df.select("hand_time_cet").explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 4


def test_invalid_converted_file_raises_error_with_file_name(session, tmp_path):
    pq.write_table(pa.table({"other": [1]}), tmp_path / "other.parquet")
    with pytest.raises(
        ValueError, match="'other.parquet' .* lacks the columns modality"
    ):
        read_converted(session, str(tmp_path))
    (tmp_path / "torn.parquet").write_bytes(b"PAR1 and no footer")
    with pytest.raises(ValueError, match="'torn.parquet' .* cannot be read"):
        read_converted(session, str(tmp_path))
