"""Streaming jobs that process all available data in a data directory's tables and then stop.

Each job returns its stored result. Tables and checkpoints are written under ``output``, by default a new
directory in the shared scratch area. Rerunning a job with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import named, struct
from feltmill.model.star import JOINED_COLUMNS, with_dimensions
from feltmill.parsing.convert import CONVERTED_FILE_COLUMNS
from feltmill.schema import FACT, FILE_ORDER, HAND_KEY, STAR_KEYS
from feltmill.sources.partitioned import Transform
from feltmill.sources.scratch import output_folder
from feltmill.sources.tables import table_path
from feltmill.streaming.activity import HourlyActivity, PlaySessions
from feltmill.streaming.conversion import (
    ConvertedRowArchive,
    DeduplicatedHands,
    make_conversion_handler,
)
from feltmill.streaming.feeds import BatchHandler, run_log_stream, run_row_stream
from feltmill.streaming.players import PlayerTotals, Standings
from feltmill.streaming.star import StreamingSharedStarSchema, LiveStar
from feltmill.streaming.sync import SyncedStarSchema


def stream_convert_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each log file as it arrives."""
    folder = output_folder(spark, output)
    archive = ConvertedRowArchive(spark, folder)
    _process_available_logs(spark, data_dir, archive.apply, folder)
    return archive.table.read().selectExpr(*CONVERTED_FILE_COLUMNS)


def stream_dedup_hands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming logs to one row per player and hand."""
    folder = output_folder(spark, output)
    deduplicated = DeduplicatedHands(spark, folder)
    _process_available_logs(spark, data_dir, deduplicated.apply, folder)
    return deduplicated.read().select(
        *HAND_KEY,
        *(
            "player",
            "file_id",
            "arrived_at",
            "owner_name",
            "seat",
            "hand_result",
            "balance",
            "copies",
        ),
    )


def stream_gdpr_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Publish pseudonymized hands from incoming logs using the given or configured salt, and return the events."""
    folder = output_folder(spark, output)
    shared_star = StreamingSharedStarSchema(
        spark, f"{folder}/shared", f"{folder}/private", salt
    )
    _process_available_logs(
        spark, data_dir, shared_star.apply, f"{folder}/private", shared_star.needed
    )
    return (
        shared_star.tables[FACT]
        .read()
        .select(
            *STAR_KEYS[FACT],
            "owner_name",
            "player",
            "street",
            "verb",
            "added_value",
            "total_pot",
        )
    )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each owner's play sessions from incoming logs."""
    folder = output_folder(spark, output)
    sessions = PlaySessions(spark, folder)
    _process_available_logs(spark, data_dir, sessions.apply, folder)
    return sessions.table.read()


def stream_star_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the star schema incrementally and return each hand's last event joined with all dimensions."""
    folder = output_folder(spark, output)
    star = LiveStar(spark, folder)
    _process_available_rows(spark, table_path(data_dir, "player_hands"), star, folder)

    last_event = (
        f"max_by({struct('owner_name', 'player', 'street', 'total_pot')}, action_order)"
    )
    hands = (
        star.tables[FACT]
        .read()
        .groupBy(*HAND_KEY)
        .agg(
            *named(events="count(*)", nicknames="collect_set(player)", last=last_event)
        )
        .selectExpr(
            *HAND_KEY, "events", "CAST(size(nicknames) AS bigint) AS players", "last.*"
        )
    )
    return with_dimensions(hands, lambda name: star.tables[name].read()).selectExpr(
        *HAND_KEY,
        "events",
        "players",
        "street AS last_street",
        "player AS last_player",
        "total_pot AS final_pot",
        "owner_name",
        "big_blind",
        "first_hand_time_cet",
        "final_rank AS last_player_rank",
    )


def sync_logs_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the star schema with each path's latest valid version and return its events joined with the dimensions."""
    folder = output_folder(spark, output)
    star = SyncedStarSchema(spark, folder)
    _process_available_logs(spark, data_dir, star.apply, folder)
    return with_dimensions(
        star.tables[FACT].read(), lambda name: star.tables[name].read()
    ).select(
        *STAR_KEYS[FACT],
        *(
            "owner_name",
            "player",
            "street",
            "verb",
            "added_value",
            "total_pot",
            "hand_result",
            "balance",
        ),
        *JOINED_COLUMNS.values(),
    )


def stream_player_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each player's totals and rates incrementally."""
    folder = output_folder(spark, output)
    totals = PlayerTotals(spark, folder)
    _process_available_rows(spark, table_path(data_dir, "player_hands"), totals, folder)
    return totals.table.read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct hands, tournaments, owners, players and late-arriving hands per hour of play."""
    folder = output_folder(spark, output)
    activity = HourlyActivity(spark, folder)
    _process_available_rows(
        spark, table_path(data_dir, "player_hands"), activity, folder
    )
    return activity.table.read()


def stream_tournament_standings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each player's latest stack and status per tournament from newly converted sessions."""
    folder = output_folder(spark, output)
    standings = Standings(spark, folder)
    _process_available_rows(
        spark, table_path(data_dir, "new_player_hands"), standings, folder
    )
    return standings.table.read().drop(*FILE_ORDER)


def _process_available_logs(
    spark: SparkSession,
    data_dir: str,
    apply_rows: BatchHandler,
    folder: str,
    needed: Transform | None = None,
) -> None:
    run_log_stream(
        spark,
        [table_path(data_dir, "hand_logs")],
        make_conversion_handler(apply_rows, folder, needed),
        folder,
    )


def _process_available_rows(
    spark: SparkSession,
    source: str,
    job: LiveStar | PlayerTotals | HourlyActivity | Standings,
    folder: str,
) -> None:
    run_row_stream(spark, source, job.COLUMNS, job.apply, folder)
