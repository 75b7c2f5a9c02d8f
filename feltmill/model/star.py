"""Helpers to build, sort, join and register the star schema tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from feltmill.model.dimensions import dim_final_rank, dim_hand, dim_tournament
from feltmill.model.fact import fact_player_action
from feltmill.operators.joins import lookup_join
from feltmill.schema import DIM_FINAL_RANK, DIM_HAND, DIM_TOURNAMENT, FACT, STAR_KEYS

BUILDERS = {
    FACT: fact_player_action,
    DIM_TOURNAMENT: dim_tournament,
    DIM_HAND: dim_hand,
    DIM_FINAL_RANK: dim_final_rank,
}

# One column per dimension, used to check that the stored tables join correctly.
JOINED_COLUMNS = {
    DIM_HAND: "big_blind",
    DIM_TOURNAMENT: "first_hand_time_cet",
    DIM_FINAL_RANK: "final_rank",
}


def build_star_schema(
    rows: DataFrame, table_names: Sequence[str] = tuple(BUILDERS)
) -> dict[str, DataFrame]:
    """Build the named star schema tables (all four by default) from converted rows."""
    return {name: BUILDERS[name](rows) for name in table_names}


def sort_partitions_by_key(table_name: str, table: DataFrame) -> DataFrame:
    """Sort each partition by the table's key, which puts a hand's events in play order."""
    return table.sortWithinPartitions(*STAR_KEYS[table_name])


def with_dimensions(
    events: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add :data:`JOINED_COLUMNS` to events, loading each stored dimension by name with ``read_table``."""
    for name, column in JOINED_COLUMNS.items():
        dimension = read_table(name).select(*STAR_KEYS[name], column)
        events = lookup_join(events, dimension, STAR_KEYS[name], size=dimension.count())
    return events


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table under its name as a temporary view for ``spark.sql``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
