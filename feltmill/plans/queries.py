"""Batch jobs that run on the tables in a data folder and return their output or results.

All output is written under ``output``, which defaults to a new folder in the shared scratch area.
"""

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import named
from feltmill.parsing.convert import CONVERTED_FILE_COLUMNS
from feltmill.plans.archive import append_to_archive, upsert_deliveries, compact_archive
from feltmill.plans.convert import (
    STATUS_TABLE,
    convert_source,
    read_session_rows,
    write_validation_results,
)
from feltmill.plans.model import logs_to_star, model_source, summarize_tables
from feltmill.plans.resume import resume_conversion
from feltmill.plans.upserts import (
    insert_new_hands,
    star_table,
    upsert_final_ranks,
    upsert_tournaments,
    with_change_type,
)
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_TOURNAMENT,
    FACT,
    HAND_KEY,
    PATH_KEY,
    REJECTED_ROWS,
    STAR_KEYS,
)
from feltmill.sources.partitioned import BY_TOURNAMENT, ParquetTable, by_hash
from feltmill.sources.scratch import materialize, output_folder
from feltmill.sources.sinks import Session
from feltmill.sources.tables import (
    convert_journal,
    hand_logs,
    new_player_hands,
    player_hands,
    table_path,
)


def convert_hand_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the input logs into a new session and return its rows."""
    session = convert_source(
        spark, table_path(data_dir, "hand_logs"), output_folder(spark, output)
    )
    return read_session_rows(session).selectExpr(*CONVERTED_FILE_COLUMNS)


def convert_status_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the success and failure logs, and return each input file's status and any failure reason."""
    return _dry_run(spark, data_dir, output).select(
        "file_id", *PATH_KEY, "status", "output_name", "hands", "player_rows", "detail"
    )


def validate_log_hands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid log files and return all their validation errors."""
    return _dry_run(spark, data_dir, output).selectExpr("file_id", "inline(faults)")


def convert_append_to_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the input logs to a stored copy of the archive and return each file's outcome."""
    folder = output_folder(spark, output)
    archive = _write_table_copy(player_hands(spark, data_dir), f"{folder}/archive")
    session = Session.new(spark, f"{folder}/sessions")
    return append_to_archive(hand_logs(spark, data_dir), archive, session).drop(
        "reason"
    )


def convert_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the files still pending in a stored copy of the journal and return each file's outcome."""
    folder = output_folder(spark, output)
    journal = _write_table_copy(convert_journal(spark, data_dir), f"{folder}/journal")
    return resume_conversion(hand_logs(spark, data_dir), journal, f"{folder}/sessions")


def upsert_redelivered_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_cutoff: str = "2024-07-01",
) -> DataFrame:
    """Upsert the deliveries in two loads and return the rows of each path's latest valid version."""
    table = ParquetTable(
        spark,
        f"{output_folder(spark, output)}/current_rows",
        by_hash("folder"),
        PATH_KEY,
    )
    logs = hand_logs(spark, data_dir)
    for operator in ("<", ">="):
        upsert_deliveries(
            logs.filter(f"arrived_at {operator} TIMESTAMP_NTZ '{first_load_cutoff}'"),
            table,
        )
    return table.read().select(
        *PATH_KEY,
        *("file_id", "source_row", "tourn_id", "hand_id", "player"),
        *("hand_result", "balance", "total_pot_log"),
    )


def compact_converted_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive and new sessions into a monthly table and return counts per month."""
    loads = [player_hands(spark, data_dir), new_player_hands(spark, data_dir)]
    compacted = compact_archive(loads, Session.new(spark, output_folder(spark, output)))
    return compacted.groupBy("play_month").agg(
        *named(
            rows_written="count(*)",
            hands="count(DISTINCT owner_name, tourn_id, hand_id)",
            source_files="count(DISTINCT source_file)",
            copies_dropped="sum(copies - 1)",
        )
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from the archive in a new session and return counts per table."""
    session = model_source(
        spark, table_path(data_dir, "player_hands"), output_folder(spark, output)
    )
    return summarize_tables(session)


def logs_to_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert and model the input logs, and return the written fact table.

    An output folder holds a single build, so rerunning with the same folder only resumes that build.
    """
    source = table_path(data_dir, "hand_logs")
    return logs_to_star(
        spark, source, output_folder(spark, output), session_id="build"
    ).table(FACT)


def merge_session_into_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's fact table, merge in the new sessions and return the merged events."""
    folder = output_folder(spark, output)
    fact = star_table(spark, folder, FACT)
    quarantine = ParquetTable(spark, f"{folder}/{REJECTED_ROWS}")
    insert_new_hands(player_hands(spark, data_dir), fact, quarantine)
    existing_hands = fact.read().selectExpr(*HAND_KEY, "'stored' AS origin").distinct()
    insert_new_hands(new_player_hands(spark, data_dir), fact, quarantine)
    return (
        fact.read()
        .join(existing_hands, list(HAND_KEY), "left")
        .fillna("inserted", ["origin"])
        .select(
            *STAR_KEYS[FACT],
            *("owner_name", "player", "street", "verb"),
            *("added_value", "total_value", "total_pot", "stack_after", "origin"),
        )
    )


def upsert_dim_tournament(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tournament dimension, upsert the new sessions and return each row with its change type."""
    folder = output_folder(spark, output)
    evidence = ParquetTable(
        spark, f"{folder}/tournament_evidence", BY_TOURNAMENT, STAR_KEYS[DIM_TOURNAMENT]
    )
    dimension = star_table(spark, folder, DIM_TOURNAMENT)
    upsert_tournaments(player_hands(spark, data_dir), evidence, dimension)
    before = materialize(dimension.read())
    upsert_tournaments(new_player_hands(spark, data_dir), evidence, dimension)
    return with_change_type(before, dimension.read(), STAR_KEYS[DIM_TOURNAMENT])


def upsert_dim_final_rank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the final-rank dimension, upsert the new sessions and return each row with its change type."""
    key_columns = STAR_KEYS[DIM_FINAL_RANK]
    dimension = star_table(spark, output_folder(spark, output), DIM_FINAL_RANK)
    upsert_final_ranks(player_hands(spark, data_dir), dimension)
    before = materialize(dimension.read())
    upsert_final_ranks(new_player_hands(spark, data_dir), dimension)
    return with_change_type(before, dimension.read(), key_columns)


def _dry_run(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    """Validate all files in a new session without writing converted rows, and return the file status."""
    session = Session.new(spark, output_folder(spark, output))
    with session.writing() as folder:
        write_validation_results(hand_logs(spark, data_dir), folder)
    return session.table(STATUS_TABLE)


def _write_table_copy(rows: DataFrame, path: str) -> ParquetTable:
    table = ParquetTable(rows.sparkSession, path)
    if not table.loads:
        table.append(rows)
    return table
