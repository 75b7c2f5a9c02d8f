"""Validate fact table invariants and referential integrity with the dimension tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from feltmill.functions.sql import named
from feltmill.schema import (
    DIM_FINAL_RANK,
    DIM_HAND,
    DIM_TOURNAMENT,
    FACT,
    HAND_KEY,
    STAR_KEYS,
)

EVENT_RULES = {
    "missing_amount": "added_value IS NULL",
    "negative_added": "added_value < 0",
    "total_below_added": "total_value < added_value",
    "passive_adds": "verb IN ('folds', 'checks') AND added_value <> 0",
    "negative_stack": "stack_after < 0",
}


def integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per rule with its ``checked`` and ``violations`` counts.

    The fact table is scanned once per group of rules, so it should be materialized.
    """
    fact = tables[FACT]
    order_checks = fact.groupBy(*HAND_KEY).agg(
        *named(is_dense="""min(action_order) = 1 AND max(action_order) = count(*)
                AND count(DISTINCT action_order) = count(*)""")
    )
    checks = [
        _count_violations(
            fact, {name: ("1", rule) for name, rule in EVENT_RULES.items()}
        ),
        _count_violations(order_checks, {"order_gap": ("1", "NOT is_dense")}),
    ]
    for dimension in (DIM_HAND, DIM_TOURNAMENT, DIM_FINAL_RANK):
        key = STAR_KEYS[dimension]
        unioned = fact.selectExpr(*key, "true AS is_event").union(
            tables[dimension].selectExpr(*key, "false")
        )
        counts = unioned.groupBy(*key).agg(
            *named(events="count_if(is_event)", matches="count_if(NOT is_event)")
        )
        rules = {f"no_{dimension}": ("events", "matches <> 1")}
        if dimension == DIM_HAND:
            rules["hand_without_events"] = ("matches", "events = 0")
        checks.append(_count_violations(counts, rules))
    return reduce(DataFrame.union, checks)


def _count_violations(df: DataFrame, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Aggregate checked and violation counts for rules given as (row weight, violation condition)."""
    rule_structs = ", ".join(
        f"""struct(
            '{name}' AS rule_name,
            coalesce(sum({weight}), 0) AS checked,
            coalesce(sum(if({condition}, {weight}, 0)), 0) AS violations)"""
        for name, (weight, condition) in rules.items()
    )
    return df.agg(*named(tallies=f"array({rule_structs})")).selectExpr(
        "inline(tallies)"
    )
