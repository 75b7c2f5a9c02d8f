"""Survival analysis of tournament entries by blind level."""

from pyspark.sql import DataFrame

from feltmill.functions.numbers import level_number
from feltmill.functions.sql import CUMULATIVE_FRAME, add_columns, named, over
from feltmill.model.rows import kept_rows


def survival_by_level(rows: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over blind levels for each table size.

    An owner observes a player only while they share a table, so an entry is at risk from its first
    observed level, and is right-censored if observation ends without an elimination.
    """
    # Pre-aggregate by level label so that fewer numerals need parsing.
    entry_levels = (
        kept_rows(rows)
        .groupBy("tourn_id", "player", "level_label")
        .agg(
            *named(
                table_size="max(table_size)",
                is_out="max(final_rank = 0 OR final_rank > 1)",
            )
        )
    )
    entries = (
        add_columns(entry_levels, level=level_number("level_label"))
        .groupBy("tourn_id", "player")
        .agg(
            *named(
                table_size="max(if(level IS NULL, NULL, table_size))",
                first_level="min(level)",
                last_level="max(level)",
                fate="if(max(if(is_out, level, NULL)) = max(level), 'eliminated', 'censored')",
            )
        )
        .filter("last_level IS NOT NULL")
    )
    risk_set_changes = entries.selectExpr(
        "table_size",
        "stack(2, first_level, 'entered', last_level, fate) AS (level_number, change)",
    )
    level_counts = risk_set_changes.groupBy("table_size", "level_number").agg(
        *named(
            **{
                kind: f"count_if(change = '{kind}')"
                for kind in ("entered", "eliminated", "censored")
            }
        )
    )
    cumulative_window = over(["table_size"], ["level_number"], CUMULATIVE_FRAME)
    exit_count = "(eliminated + censored)"
    risk_table = add_columns(
        level_counts,
        at_risk=f"sum(entered - {exit_count}) {cumulative_window} + {exit_count}",
    )
    return risk_table.filter(f"{exit_count} > 0").selectExpr(
        *("table_size", "level_number", "at_risk", "eliminated", "censored"),
        f"""if(max(eliminated = at_risk) {cumulative_window},
            0D, exp(sum(ln(1 - eliminated / at_risk)) {cumulative_window})) AS survival""",
    )
