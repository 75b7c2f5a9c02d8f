"""The three dimension tables. Each is scoped to an owner's archive, so every key includes the owner."""

from pyspark.sql import DataFrame

from feltmill.functions.numbers import level_number
from feltmill.functions.sql import aliased, named, struct
from feltmill.model.hands import HAND
from feltmill.model.rows import usable_rows
from feltmill.operators.firsts import first_per_key
from feltmill.schema import (
    DIM_FINAL_RANK,
    FILE_ORDER,
    OWNER_HAND_KEY,
    OWNER_TOURNAMENT_KEY,
    STAR_KEYS,
)

# Tournament columns taken from the earliest hand with a non-null value, mapped to their source columns.
_FIRST_HAND_COLUMNS = {
    "tourn_timezone": "hand_timezone",
    "modality": "modality",
    "buy_in": "buy_in",
}
_FIRST_HAND_TIME_COLUMNS = {
    "first_hand_time_cet": "hand_time_cet",
    "first_hand_time_local": "hand_time_local",
}

# Columns of the converted rows required to build the tournament and hand dimensions.
CONTEXT_SOURCE_COLUMNS = (
    *FILE_ORDER,
    *OWNER_HAND_KEY,
    *_FIRST_HAND_COLUMNS.values(),
    *_FIRST_HAND_TIME_COLUMNS.values(),
    *("table_size", "playing", "level_label", "ante", "blinds"),
)


def dim_tournament(rows: DataFrame) -> DataFrame:
    """Build one row per owner and tournament, with its attributes and the time of the owner's first hand."""
    return tournaments_from(tournament_evidence(rows))


def tournament_evidence(rows: DataFrame, load_no: int = 0) -> DataFrame:
    """Build the tournament dimension with lineage: the source hand and file of each value.

    Unlike the final dimension, this result can be merged across loads. Ties on hand time are
    broken by the lower ``load_no``, then by file order.
    """
    lineage_structs = {
        name: "if({} IS NULL, NULL, {})".format(
            source,
            struct("hand_time_cet", f"{load_no} AS load_no", *FILE_ORDER, value=source),
        )
        for name, source in _FIRST_HAND_COLUMNS.items()
    }
    return merge_evidence(
        usable_rows(rows).selectExpr(
            *OWNER_TOURNAMENT_KEY,
            *aliased(**_FIRST_HAND_TIME_COLUMNS, **lineage_structs),
        )
    )


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Merge :func:`tournament_evidence` from multiple loads into one row per owner and tournament."""
    min_exprs = {
        name: f"min({name})"
        for name in (*_FIRST_HAND_TIME_COLUMNS, *_FIRST_HAND_COLUMNS)
    }
    return evidence.groupBy(*OWNER_TOURNAMENT_KEY).agg(*named(**min_exprs))


def tournaments_from(evidence: DataFrame) -> DataFrame:
    """Project merged ``evidence`` to the tournament dimension, dropping the lineage fields."""
    return evidence.selectExpr(
        *OWNER_TOURNAMENT_KEY,
        *_FIRST_HAND_TIME_COLUMNS,
        *(f"{name}.value AS {name}" for name in _FIRST_HAND_COLUMNS),
    )


def dim_hand(rows: DataFrame) -> DataFrame:
    """Build one row per owner and hand, with the attributes shared by all of the hand's events."""
    return dim_hand_with_lineage(rows).drop(*FILE_ORDER)


def dim_hand_with_lineage(rows: DataFrame) -> DataFrame:
    """Build :func:`dim_hand` with each hand's source file and row."""
    return first_hand_rows(usable_rows(rows)).selectExpr(
        *OWNER_HAND_KEY,
        "hand_time_cet",
        "hand_time_local",
        "hand_timezone",
        "table_size",
        "playing",
        f"{level_number('level_label')} AS level_number",
        "ante",
        "get(blinds, 0) AS small_blind",
        "get(blinds, 1) AS big_blind",
        *FILE_ORDER,
    )


def first_hand_rows(rows: DataFrame) -> DataFrame:
    """Return the first row in file order for each owner and hand."""
    return first_per_key(rows, [*HAND, "owner_name"], FILE_ORDER)


def dim_final_rank(rows: DataFrame) -> DataFrame:
    """Build one row per owner, tournament and player, with the rank and prize recorded in the owner's archive."""
    return merge_ranks(usable_rows(rows))


def merge_ranks(ranks: DataFrame) -> DataFrame:
    """Take the maximum rank and prize per key, so known ranks override -1 and re-entries keep the worst rank."""
    return ranks.groupBy(*STAR_KEYS[DIM_FINAL_RANK]).agg(
        *named(final_rank="max(final_rank)", prize="max(prize)")
    )
