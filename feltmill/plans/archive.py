"""Maintain the converted archive: append new logs, upsert redelivered ones, and run compaction."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from feltmill.functions.clock import format_month, utc_now
from feltmill.functions.sql import add_columns, literal, named, struct
from feltmill.model.hands import HAND
from feltmill.model.rows import rejected_rows, usable_rows
from feltmill.operators.firsts import (
    first_per_key,
    first_with_copies,
    reduce_in_bounded_partitions,
)
from feltmill.operators.joins import lookup_join, anti_join_ids
from feltmill.parsing.convert import (
    convert_logs,
    with_arrival_order_lineage,
    with_lineage,
)
from feltmill.parsing.status import (
    DELIVERY_COLUMNS,
    IS_COLLISION,
    IS_DONE,
    inspect_files,
)
from feltmill.plans.convert import write_validation_results
from feltmill.schema import (
    ARCHIVE_SCHEMA,
    FILE_ORDER,
    HAND_KEY,
    OWNER_HAND_KEY,
    PATH_KEY,
    REJECTED_ROWS,
    UNKNOWN,
)
from feltmill.sources.converted import ROWS_TABLE
from feltmill.sources.partitioned import ParquetTable
from feltmill.sources.scratch import materialize
from feltmill.sources.sinks import Session, run_concurrently, write_table
from feltmill.sources.tables import repartition_large_logs, read_table

OUTCOMES_TABLE = "append_outcomes"

COMPACTED_SCHEMA = {**ARCHIVE_SCHEMA, "copies": "bigint", "play_month": "string"}

_HAND_KEYS = "transform(filter(hands, h -> h.playing > 0), h -> struct(first_hand.tourn_id, h.hand_id))"


def append_to_archive(
    logs: DataFrame, archive: ParquetTable, session: Session
) -> DataFrame:
    """Convert and append logs, rejecting files whose output name is already archived for their owner.

    Returns each valid file's ``outcome``, rejection ``reason`` and count of hands new to the archive,
    and writes them to the session alongside the validation results. All rows are appended as a
    single partition, so a rerun after the append rejects the same files.
    """
    archive.finish_load()
    archived = archive.read()
    with session.writing() as folder:
        status = write_validation_results(logs, folder, hand_keys=_HAND_KEYS)
        existing_names = archived.selectExpr(
            "owner_name",
            "substring_index(source_file, '/', -1) AS output_name",
            "true AS is_taken",
        ).distinct()
        named_files = status.filter(f"{IS_DONE} OR {IS_COLLISION}").drop("hand_keys")
        files = materialize(
            lookup_join(named_files, existing_names, ["owner_name", "output_name"])
        )
        outcomes = files.filter(IS_DONE).join(
            _count_new_hands(status.filter(IS_DONE), archived), "file_id", "left"
        )
        outcomes = outcomes.selectExpr(
            "file_id",
            "owner_name",
            "output_name",
            "if(is_taken, 'refused', 'appended') AS outcome",
            "if(is_taken, 0, player_rows) AS rows_appended",
            "coalesce(new_hands, 0) AS new_hands",
            "if(is_taken, concat('the owner already has ', output_name), NULL) AS reason",
        )
        rows = convert_logs(
            anti_join_ids(logs, files.filter(f"is_taken OR {IS_COLLISION}"), "file_id")
        )
        rows = with_lineage(rows, literal(session.session_id), utc_now()).selectExpr(
            *ARCHIVE_SCHEMA
        )
        run_concurrently(
            logs.sparkSession,
            partial(archive.append, rows),
            partial(write_table, outcomes, f"{folder}/{OUTCOMES_TABLE}"),
        )
    return session.table(OUTCOMES_TABLE)


def _count_new_hands(status: DataFrame, archived: DataFrame) -> DataFrame:
    incoming_keys = status.selectExpr("file_id", "inline(hand_keys)").filter(
        f"'{UNKNOWN}' NOT IN (tourn_id, hand_id)"
    )
    existing_keys = archived.selectExpr(*HAND_KEY, "true AS is_known").distinct()
    joined = lookup_join(incoming_keys, existing_keys, HAND_KEY)
    return joined.groupBy("file_id").agg(*named(new_hands="count_if(is_known IS NULL)"))


def upsert_deliveries(logs: DataFrame, table: ParquetTable) -> None:
    """Upsert the latest valid delivery for each path, replacing the rows stored for that path.

    Invalid deliveries and those no newer than the stored one are ignored, so loads are idempotent
    and can arrive out of order.
    """
    delivery_version = struct("arrived_at", "file_id")
    valid_files = materialize(
        inspect_files(logs).filter(IS_DONE).select(*DELIVERY_COLUMNS)
    )
    latest = first_per_key(valid_files, PATH_KEY, ["arrived_at DESC", "file_id DESC"])
    if table.loads:
        first_rows = table.matching(valid_files.select(*PATH_KEY)).filter(
            "source_row = 0"
        )
        stored_versions = first_rows.selectExpr(
            *PATH_KEY, f"{delivery_version} AS stored"
        )
        latest = latest.join(stored_versions, list(PATH_KEY), "left").filter(
            f"({delivery_version} <= stored) IS NOT TRUE"
        )
    current_logs = anti_join_ids(
        logs, valid_files.join(latest, "file_id", "left_anti"), "file_id"
    )
    rows = with_arrival_order_lineage(
        convert_logs(repartition_large_logs(current_logs))
    ).selectExpr(*ARCHIVE_SCHEMA, *DELIVERY_COLUMNS)
    table.replace(latest.select(*PATH_KEY), rows)


def compact_archive(loads: Sequence[DataFrame], session: Session) -> DataFrame:
    """Deduplicate converted rows per owner and rewrite them as a table partitioned by month of play.

    Keeps the row from the earliest of ``loads``, breaking ties by file order, and counts occurrences
    in ``copies``. Rows with unusable ids go to a separate table. Returns the compacted rows.
    """
    combined = reduce(
        DataFrame.unionByName,
        (add_columns(rows, load_no=str(n)) for n, rows in enumerate(loads)),
    )
    sort_key = [*OWNER_HAND_KEY, "player"]
    keep_first = partial(
        first_with_copies,
        keys=[*HAND, "owner_name", "player"],
        order=["load_no", *FILE_ORDER],
        weight="copies",
    )
    deduplicated = reduce_in_bounded_partitions(
        add_columns(usable_rows(combined).drop("copies"), copies="1L"), HAND, keep_first
    )
    with_month = add_columns(
        deduplicated, play_month=format_month("hand_time_cet")
    ).selectExpr(
        *(
            f"CAST({name} AS {data_type})"
            for name, data_type in COMPACTED_SCHEMA.items()
        )
    )
    # Rebalance by month to avoid small files and to split skewed months across tasks.
    clustered = with_month.hint("rebalance", "play_month").sortWithinPartitions(
        "play_month", *sort_key
    )
    with session.writing() as folder:
        run_concurrently(
            session.spark,
            partial(write_table, clustered, f"{folder}/{ROWS_TABLE}", ["play_month"]),
            partial(
                write_table,
                rejected_rows(combined).drop("load_no"),
                f"{folder}/{REJECTED_ROWS}",
            ),
        )
    return read_table(session.spark, session.folder(ROWS_TABLE), COMPACTED_SCHEMA)
