"""Incrementally update stored star schema tables from new converted rows, without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feltmill.functions.sql import struct
from feltmill.model.dimensions import (
    dim_final_rank,
    merge_evidence,
    merge_ranks,
    tournament_evidence,
    tournaments_from,
)
from feltmill.model.fact import fact_player_action
from feltmill.model.rows import rejected_rows, usable_rows
from feltmill.schema import (
    BUILD_PARTITION_KEYS,
    DIM_FINAL_RANK,
    FILE_ORDER,
    HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    STAR_KEYS,
)
from feltmill.sources.partitioned import BY_TOURNAMENT, ParquetTable, Transform
from feltmill.sources.sinks import run_concurrently


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (identity transform)."""
    return rows


def star_table(spark: SparkSession, folder: str, name: str) -> ParquetTable:
    """Return one of the four tables of an incrementally updated, non-anonymized star schema in ``folder``."""
    return ParquetTable(
        spark,
        f"{folder}/{name}",
        BY_TOURNAMENT,
        STAR_KEYS[name],
        together=BUILD_PARTITION_KEYS[name],
    )


def insert_new_hands(
    rows: DataFrame, fact: ParquetTable, quarantine: ParquetTable
) -> None:
    """Insert the events of hands that are not yet in the fact table.

    Existing hands are never updated, so events from duplicate copies are never mixed. All events of a hand
    go into one file, so a hand is never partially written.
    """
    run_concurrently(
        rows.sparkSession,
        lambda: fact.append_new(fact_player_action(rows), HAND_KEY),
        lambda: quarantine.append_new(rejected_rows(rows), FILE_ORDER),
    )


def upsert_final_ranks(
    rows: DataFrame, dimension: ParquetTable, batch_id: int | None = None
) -> None:
    """Upsert final ranks and prizes. Both are max aggregates, so no separate state table is needed."""
    dimension.merge(
        dim_final_rank(rows), STAR_KEYS[DIM_FINAL_RANK], merge_ranks, batch_id
    )


def upsert_tournaments(
    rows: DataFrame,
    evidence: ParquetTable,
    dimension: ParquetTable,
    batch_id: int | None = None,
    publish: Transform = unchanged,
) -> None:
    """Upsert the tournament dimension, producing the same result as a full rebuild.

    A late-arriving hand can predate the source hand of a stored value, so ``evidence`` tracks each value's
    provenance. Timestamp ties go to the earlier load. All micro-batches of a stream count as
    one load, within which ties are broken by file order.
    """
    incoming_evidence = tournament_evidence(
        rows, evidence.loads if batch_id is None else 0
    )
    evidence.merge(incoming_evidence, OWNER_TOURNAMENT_KEY, merge_evidence, batch_id)
    refresh(
        dimension,
        evidence,
        usable_rows(rows).select(*OWNER_TOURNAMENT_KEY),
        tournaments_from,
        batch_id,
        publish,
    )


def refresh(
    table: ParquetTable,
    state: ParquetTable,
    affected_keys: DataFrame,
    build_rows: Transform,
    batch_id: int | None,
    publish: Transform = unchanged,
) -> None:
    """Replace a table's rows for ``affected_keys`` with the result of applying ``build_rows`` to their state."""
    if not table.loads:
        table.append(publish(build_rows(state.read())), batch_id)
    elif not table.has_batch(batch_id):
        table.replace(
            publish(affected_keys.distinct()),
            publish(build_rows(state.matching(affected_keys))),
            batch_id,
        )


def with_change_type(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Label each row of ``after`` as ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    values = struct(*(name for name in after.columns if name not in key_columns))
    return after.join(
        before.selectExpr(*key_columns, f"{values} AS was"), list(key_columns), "left"
    ).selectExpr(
        *after.columns,
        f"""CASE
            WHEN was IS NULL THEN 'inserted'
            WHEN was = {values} THEN 'unchanged'
            ELSE 'updated'
        END AS change_kind""",
    )
