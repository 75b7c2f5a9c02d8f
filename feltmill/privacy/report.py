"""Anonymization report and column manifest for data controllers and recipients."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.fact import BOARD_CARDS
from feltmill.model.star import build_star_schema
from feltmill.privacy.anonymize import (
    DROPPED_COLUMNS,
    FULL,
    IDENTIFYING_COLUMNS,
    KEEP_OWNER,
    MODES,
    SHARED_TABLES,
    Sharing,
    anonymize_for_mode,
    build_fact_with_owner_flag,
)
from feltmill.privacy.pseudonyms import Pseudonymizer
from feltmill.schema import DIM_FINAL_RANK, FACT
from feltmill.sources.scratch import materialize
from feltmill.sources.tables import create_small_df

REPORT_FILE = "anonymization.txt"

_SALT_NOTES = {
    True: "given by the user. Whoever holds it can test a guessed nickname or id, so these tables\n"
    "are still personal data (GDPR Recital 26). Guard the salt like the logs themselves.",
    False: "random, drawn for this run and stored nowhere. No pseudonym can be traced back by\n"
    "hashing guesses, and no other run will produce the same ones.",
}
_OWNER_RISKS = {
    FULL: "An owner sits in every hand of their archive, so their pseudonym is easy to spot.",
    KEEP_OWNER: "The owners are named on purpose, together with every card they held.",
}

# Fact columns that change together. All other columns are constant per player and hand.
_CORRELATED_COLUMN_GROUPS = (
    BOARD_CARDS,
    ("owner_combination", "owner_score", "revealed_combination", "revealed_score"),
    ("street", "verb", "action_index", "action_order"),
    ("added_value", "total_value"),
    ("stack_after",),
    ("total_pot",),
)
_COLUMN_KEY = ["table_name", "column_name"]


def render_report(sharing: Sharing) -> str:
    """Render a report of the anonymization applied and the residual risks. The salt is never included."""
    pseudonymized_columns = [
        name
        for name in IDENTIFYING_COLUMNS
        if (sharing.mode, name) != (KEEP_OWNER, "owner_name")
    ]
    return f"""How these tables were anonymized

Mode: {sharing.mode}
Salt: {_SALT_NOTES[sharing.salt_given]}

Shared tables: {", ".join(SHARED_TABLES)}
Withheld table: {DIM_FINAL_RANK}
Columns replaced by salted BLAKE2b pseudonyms: {", ".join(pseudonymized_columns)}
Columns removed: {", ".join(DROPPED_COLUMNS)}
All other columns are unchanged, the owners' and the revealed cards included.

Remaining risks
* {_OWNER_RISKS[sharing.mode]}
* Players who play unusually much stand out by their volume alone.
* Board and bets identify most hands to anyone who has another copy of them.
* Buy-ins, levels and table sizes narrow down which tournaments were played.
Whether the tables may be shared is still for their controller to decide.
"""


def build_column_manifest(
    converted_df: DataFrame, pseudonym: Pseudonymizer
) -> DataFrame:
    """Return each star schema column's treatment and its statistics before and after anonymization, per mode.

    The exported columns and identifier values come from the same anonymizer that the export uses, so any
    leak in the export also appears in the manifest.
    """
    tables = build_star_schema(converted_df) | {
        FACT: build_fact_with_owner_flag(converted_df)
    }
    tables = {name: materialize(df) for name, df in tables.items()}
    entries, comparison_dfs = [], []
    for mode in MODES:
        for name, df in tables.items():
            exported_columns = (
                anonymize_for_mode(mode, df, pseudonym).columns
                if name in SHARED_TABLES
                else None
            )
            for column in df.drop("is_owner").columns:
                treatment = _get_column_treatment(mode, column, exported_columns)
                entries.append(
                    {
                        "gdpr_mode": mode,
                        "table_name": name,
                        "column_name": column,
                        "treatment": treatment,
                    }
                )
            if exported_columns:
                comparison_dfs.append(
                    add_columns(
                        _compare_identifiers(name, df, mode, pseudonym),
                        gdpr_mode=f"'{mode}'",
                    )
                )

    value_counts_df = _union(
        _unpivot_value_counts(name, df, group)
        for name, df in tables.items()
        for group in _get_column_groups(df)
    )
    source_stats_df = value_counts_df.groupBy(*_COLUMN_KEY).agg(
        *named(
            nulls="sum(if(value IS NULL, size, 0))",
            distinct_before="count(DISTINCT value)",
            size="sum(size)",
        )
    )
    export_stats_df = (
        _union(comparison_dfs)
        .groupBy("gdpr_mode", *_COLUMN_KEY)
        .agg(
            *named(
                distinct_after="count(DISTINCT after)",
                clear_rows="sum(if(after = before, size, 0))",
            )
        )
    )
    columns_df = create_small_df(
        converted_df.sparkSession, entries, dict.fromkeys(entries[0], "string")
    )
    joined_df = columns_df.join(source_stats_df, _COLUMN_KEY, "left").join(
        export_stats_df, ["gdpr_mode", *_COLUMN_KEY], "left"
    )
    return joined_df.selectExpr(
        *columns_df.columns,
        "nulls",
        "distinct_before",
        "coalesce(distinct_after, if(treatment = 'kept', distinct_before, 0)) AS distinct_after",
        "coalesce(clear_rows, if(treatment = 'kept', size - nulls, 0)) AS clear_rows",
    ).fillna(0)


def _get_column_treatment(
    mode: str, column: str, exported_columns: Sequence[str] | None
) -> str:
    if exported_columns is None:
        return "omitted"
    if column not in exported_columns:
        return "dropped"
    if column in IDENTIFYING_COLUMNS and (mode, column) != (KEEP_OWNER, "owner_name"):
        return "pseudonymized"
    return "kept"


def _get_column_groups(df: DataFrame) -> list[Sequence[str]]:
    groups = [
        group for group in _CORRELATED_COLUMN_GROUPS if set(group) <= set(df.columns)
    ]
    return [
        *groups,
        df.drop("is_owner", *(name for group in groups for name in group)).columns,
    ]


def _unpivot_value_counts(
    table_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by ``columns``, then unpivot them, keeping each group's row count as ``size``."""
    stack_args = ", ".join(f"'{column}', string({column})" for column in columns)
    counts_df = df.groupBy(*columns).agg(*named(size="count(*)"))
    return counts_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        "size",
    )


def _compare_identifiers(
    table_name: str, df: DataFrame, mode: str, pseudonym: Pseudonymizer
) -> DataFrame:
    """Return identifier values ``before`` and ``after`` anonymization, processing each distinct combination once."""
    columns = [column for column in IDENTIFYING_COLUMNS if column in df.columns]
    counts_df = df.groupBy(*columns, *{"is_owner"} & {*df.columns}).agg(
        *named(size="count(*)")
    )
    anonymized_df = anonymize_for_mode(
        mode, add_columns(counts_df, plain=struct(*columns)), pseudonym
    )
    stack_args = ", ".join(
        f"'{column}', string(plain.{column}), string({column})" for column in columns
    )
    return anonymized_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, before, after)",
        "size",
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
