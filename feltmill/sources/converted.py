"""Readers for converted rows in feltmill tables or in folders with one Parquet file per tournament."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.clock import from_epoch_micros
from feltmill.functions.sql import aliased
from feltmill.schema import ARCHIVE_SCHEMA, to_ddl
from feltmill.sources import files
from feltmill.sources.footers import (
    NANOSECONDS,
    NO_TIMES,
    PARQUET_GLOB,
    SchemaGroup,
    group_files_by_schema,
)
from feltmill.sources.sinks import Session
from feltmill.sources.tables import (
    scan_with_small_splits,
    is_table,
    read_source_table,
    with_settings,
)

# Name of the converted rows table in a conversion session's folder.
ROWS_TABLE = "player_hands"

# Files written with pandas use CamelCase for most column names (``TournID``, ``PostedAnte``).
# This maps the names that differ by more than case and underscores.
PANDAS_NAMES = {
    "hand_time_cet": "HandStartTimeCET",
    "hand_time_local": "HandStartTimeLocal",
    "level_label": "Level",
    "owner_name": "Owner",
    "owner_cards": "OwnersHand",
    "seat_position": "Position",
    "start_stack": "Stack",
    "preflop_actions": "PreflopAction",
    "flop_actions": "FlopAction",
    "turn_actions": "TurnAction",
    "river_actions": "RiverAction",
    "hand_result": "Result",
}

# Read nanosecond timestamps as longs and pack many small files into each task.
_MIXED_TYPES_CONF = {
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.files.openCostInBytes": "256k",
}

# The non-vectorized reader can read Parquet's null type as any type, not just numeric, but is several times slower.
_NON_VECTORIZED_CONF = {"spark.sql.parquet.enableVectorizedReader": "false"}

# Missing lineage columns default to the file's own path, row index and modification time.
_FILE_LINEAGE_EXPRS = {
    "source_file": files.decode_uri_expr(
        "substring_index(_metadata.file_path, '/', -2)"
    ),
    "source_row": "_metadata.row_index",
    "converted_at": from_epoch_micros("unix_micros(_metadata.file_modification_time)"),
}


def read_converted(spark: SparkSession, source: str) -> DataFrame:
    """Read converted rows from a source using :data:`~feltmill.schema.ARCHIVE_SCHEMA`.

    The source can be a completed conversion session, a destination containing multiple sessions, a table
    with the archive schema that is partitioned or named ``*.parquet``, or a folder supported by
    :func:`load_converted_folder`. Any other source fails fast.
    """
    if not files.is_folder(spark, source):
        if files.exists(spark, source) and not source.endswith(".parquet"):
            raise NotADirectoryError(
                f"source {source!r} is neither a folder nor a Parquet file"
            )
        return read_source_table(spark, source, ARCHIVE_SCHEMA)
    escaped_path = files.escape_glob(source)
    if files.exists(spark, f"{source}/{ROWS_TABLE}"):
        return read_sessions(spark, [Session.at(spark, source)])
    if files.has_glob_match(spark, f"{escaped_path}/[!_.]*/{ROWS_TABLE}") and (
        sessions := Session.finished_in(spark, source)
    ):
        return read_sessions(spark, sessions)
    is_partitioned = files.has_glob_match(spark, f"{escaped_path}/*=*")
    if (is_table(source) or is_partitioned) and not files.exists(
        spark, f"{source}/success.txt"
    ):
        if not is_partitioned and not files.has_glob_match(
            spark, f"{escaped_path}/{PARQUET_GLOB}"
        ):
            raise FileNotFoundError(f"source {source!r} holds no {PARQUET_GLOB} file")
        return read_source_table(spark, source, ARCHIVE_SCHEMA)
    return load_converted_folder(spark, source)


def read_sessions(spark: SparkSession, sessions: Sequence[Session]) -> DataFrame:
    """Read converted rows from completed sessions in one scan. Sessions from other jobs contribute no rows."""
    folders = (session.folder(ROWS_TABLE) for session in sessions)
    paths = [
        files.escape_glob(folder) for folder in folders if files.exists(spark, folder)
    ]
    return scan_with_small_splits(
        spark,
        lambda scan_spark: scan_spark.read.schema(to_ddl(ARCHIVE_SCHEMA)).parquet(
            *paths, recursiveFileLookup=True
        ),
    )


def load_converted_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of Parquet files from any mix of writers and normalize them to the archive schema.

    Files may differ in column naming, timestamp precision and numeric types, and may use Parquet's null
    type for empty columns. Footers are read on the executors, and each schema group is read with one
    native scan in a separate Spark session that has the required reader settings.

    Fails fast, naming the file, if one is not valid Parquet or is missing a required column.
    """
    qualified_path = files.resolve_source_folder(spark, folder)
    schema_groups = group_files_by_schema(spark, folder, ARCHIVE_SCHEMA, PANDAS_NAMES)
    reader_conf = (
        {} if all(group.columnar for group in schema_groups) else _NON_VECTORIZED_CONF
    )
    scan_spark = with_settings(spark, _MIXED_TYPES_CONF | reader_conf)
    dfs = []
    for group in schema_groups:
        if missing := [
            name
            for name in ARCHIVE_SCHEMA
            if name not in group.columns and name not in _FILE_LINEAGE_EXPRS
        ]:
            raise ValueError(
                f"{group.example!r} in source {folder!r} lacks the columns {', '.join(missing)}"
            )
        dfs.append(_read_with_archive_schema(scan_spark, qualified_path, group))
    return reduce(DataFrame.union, dfs)


def _read_with_archive_schema(
    spark: SparkSession, folder: str, group: SchemaGroup
) -> DataFrame:
    read_schema, exprs = {}, dict(_FILE_LINEAGE_EXPRS)
    for name, (column, source_type) in group.columns.items():
        if source_type == NO_TIMES:
            exprs[name] = f"CAST(NULL AS {ARCHIVE_SCHEMA[name]})"
        elif source_type == NANOSECONDS:
            read_schema[column], exprs[name] = "bigint", from_epoch_micros(
                f"({column} - pmod({column}, 1000)) DIV 1000"
            )
        else:
            read_schema[column], exprs[name] = (
                source_type,
                f"CAST({column} AS {ARCHIVE_SCHEMA[name]})",
            )
    df = files.read_folders(
        spark, [folder], PARQUET_GLOB, "parquet", schema=to_ddl(read_schema)
    ).where(group.condition)
    return df.selectExpr(*aliased(**{name: exprs[name] for name in ARCHIVE_SCHEMA}))
