"""Tests for micro-batch processing cost in the anonymized stream. All hands, logs and the salt are synthetic."""

import pyarrow.parquet as pq

from feltmill.parsing.convert import with_arrival_order_lineage
from feltmill.parsing.status import inspect_files
from feltmill.privacy.anonymize import Sharing, build_shared_star
from feltmill.schema import ARCHIVE_SCHEMA, FACT
from feltmill.sources import partitioned
from feltmill.streaming import conversion, star
from tests.support.compare import assert_same_rows
from tests.support.logs import KNOCKOUT_LOG, SATELLITE_LOG, create_logs_df, delivery
from tests.support.stored import list_data_files
from tests.support.work import plan_text
from tests.test_tables import make_hand_batch

SALT = "pepper"


def create_shared_star(spark, base_dir):
    return star.StreamingSharedStarSchema(
        spark, str(base_dir / "shared"), str(base_dir / "private"), SALT
    )


def assert_shared_tables_match(shared_star, source_df):
    for name, expected_df in build_shared_star(
        with_arrival_order_lineage(source_df), Sharing.with_kept_salt(SALT)
    ).items():
        assert shared_star.tables[name].read().columns == expected_df.columns
        assert_same_rows(shared_star.tables[name].read(), expected_df)


def test_fact_write_avoids_extra_shuffle_and_keeps_each_hand_in_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "DEFAULT_FILE_ROWS", 18)
    shared_star = create_shared_star(spark, tmp_path)
    written_dfs = []
    fact_table = shared_star.tables[FACT]
    original_replace = shared_star.tables[FACT].replace
    monkeypatch.setattr(
        fact_table,
        "replace",
        lambda *args: (written_dfs.append(args[1]), original_replace(*args)),
    )
    first_df = make_hand_batch(spark, 5, range(12))
    earlier_df = make_hand_batch(spark, 1, range(9, 15))
    later_df = make_hand_batch(spark, 9, [3, 20])
    shared_star.apply(first_df, 0)
    post_shuffle_plan, _, pre_shuffle_plan = plan_text(written_dfs[0]).partition(
        "Exchange rangepartitioning"
    )
    assert (
        partitioned.PARTITION_COLUMN in written_dfs[0].columns
        and "Window" in post_shuffle_plan
    )
    assert (
        "Exchange" not in post_shuffle_plan
        and "Python" not in post_shuffle_plan
        and "Python" in pre_shuffle_plan
    )
    hand_ids_per_file = [
        set(pq.ParquetFile(path).read()["hand_id"].to_pylist())
        for path in list_data_files(tmp_path / "shared" / FACT)
    ]
    assert len(hand_ids_per_file) > 2 and sum(map(len, hand_ids_per_file)) == 12
    shared_star.apply(earlier_df, 1)
    shared_star.apply(later_df, 2)
    assert_shared_tables_match(shared_star, first_df.union(earlier_df).union(later_df))


def test_resumes_from_state_with_full_archive_schema(spark, tmp_path, monkeypatch):
    first_df = make_hand_batch(spark, 5, [1])
    second_df = make_hand_batch(spark, 7, [2])
    with monkeypatch.context() as patch:
        patch.setattr(star, "FACT_SOURCES", tuple(ARCHIVE_SCHEMA))
        create_shared_star(spark, tmp_path).apply(first_df, 0)
    shared_star = create_shared_star(spark, tmp_path)
    shared_star.apply(second_df, 1)
    assert_shared_tables_match(shared_star, first_df.union(second_df))


def test_valid_logs_are_parsed_once_and_all_failures_are_recorded(
    spark, tmp_path, monkeypatch
):
    inspected_ids = []

    def spy_inspect_files(df):
        inspected_ids.extend(row["file_id"] for row in df.select("file_id").collect())
        return inspect_files(df)

    monkeypatch.setattr(conversion, "inspect_files", spy_inspect_files)
    shared_star = create_shared_star(spark, tmp_path)
    cache_flags = []
    logs_df = create_logs_df(
        spark,
        delivery(1, KNOCKOUT_LOG),
        delivery(2, None),
        delivery(3, SATELLITE_LOG),
        delivery(3, ""),
    )
    handler = conversion.make_conversion_handler(
        lambda df, _: cache_flags.append(shared_star.needed(df).storageLevel.useMemory),
        str(tmp_path),
        shared_star.needed,
    )
    handler(logs_df, 0)
    assert sorted(inspected_ids) == [2, 3, 3] and cache_flags == [True]
    failed_df = spark.read.parquet(str(tmp_path / conversion.FAILED_FILES)).select(
        "file_id", "status"
    )
    assert sorted(map(tuple, failed_df.collect())) == [(2, "unreadable"), (3, "empty")]
