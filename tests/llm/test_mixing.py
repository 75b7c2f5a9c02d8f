"""Test source mix targets against hand-computed values and check the rounding invariants."""

import itertools
import random
from collections import Counter
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from feltmill.llm import mixing, queries
from tests.llm.corpus import create_documents_df, documents, with_conflicting_columns
from tests.support.archive import get_fixture_dir, read_fixture_table
from tests.support.compare import (
    assert_same_rows,
    collect_concurrently,
    select_columns,
    collect_rows,
)

# Sorted by code point, the sources are assigned weights 5, 2, 1, 5, 2.
SOURCE_SIZES = {"B": 100, "a": 2000, "b": 15_900, "é": 0, None: 2000}


def corpus() -> list[dict]:
    rng = random.Random(2)
    rows = [{"text": None, "source": "é"}, {"text": " \t", "source": "a"}]
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            num_words = min(remaining_words, rng.randint(1, 60))
            rows.append({"text": "\n".join(["a\u00a0b"] * num_words), "source": source})
            remaining_words -= num_words
    return [{**row, "doc_id": doc_id} for doc_id, row in enumerate(rows)]


def assert_near_targets(plan: list[dict]) -> None:
    for source in {row["source"] for row in plan}:
        source_rows = [row for row in plan if row["source"] == source]
        assert sum(row["size"] for row in source_rows) == source_rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )
    for row in (row for row in plan if row["size"]):
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]


@pytest.fixture(scope="module")
def results(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*corpus(), *corpus()[:9], {"text": "no id"}]),
        "size",
        "copies",
        "row",
    )
    return collect_concurrently(
        {
            "mixed": lambda: mixing.apply_mix(
                docs, mixing.plan_mix(docs.repartition(5), (5, 2, 1))
            ),
            "cycled": partial(mixing.plan_mix, docs, (5, 2, 1)),
            "named": partial(mixing.plan_mix, docs, {"B": 1, None: 1}, share=0.25),
            "empty": partial(mixing.plan_mix, create_documents_df(spark, []), (1,)),
            "long": partial(
                mixing.plan_mix, documents(spark, ["word " * 400_000]), (1,), share=2.2
            ),
            "given": partial(queries.source_mix, spark, get_fixture_dir("sf0.01")),
        }
    )


def test_excess_over_source_caps_is_redistributed_by_weight(results):
    plan = results["cycled"].result()
    assert len(plan) == len(corpus())
    assert {row["source"]: row["target"] for row in plan} == {
        "B": 300,
        "a": 6000,
        "b": 7700,
        "é": 0,
        None: 6000,
    }
    assert_near_targets(plan)


def test_plan_handles_named_weights_fractional_share_and_empty_input(results):
    plan = results["named"].result()
    assert {row["source"]: row["target"] for row in plan} == {
        "B": 300,
        "a": 0,
        "b": 0,
        "é": 0,
        None: 4700,
    }
    assert_near_targets(plan)
    assert results["empty"].result() == []


def test_query_targets_sum_to_total_word_count(results):
    plan = results["given"].result()
    assert sum(
        {row["source"]: row["target"] for row in plan}.values()
    ) == pytest.approx(sum(r["size"] for r in plan))
    assert_near_targets(plan)


@pytest.mark.parametrize("plan", ["given", "cycled"])
def test_sizes_and_targets_match_reference(results, plan):
    rows = (
        read_fixture_table("sf0.01", "documents").to_pylist()
        if plan == "given"
        else corpus()
    )
    sizes = {row["doc_id"]: len((row["text"] or "").encode().split()) for row in rows}
    totals = Counter()
    for row in rows:
        totals[row["source"]] += sizes[row["doc_id"]]
    sources = sorted(totals, key=lambda name: (name is None, name))
    weights, capped = dict(zip(sources, itertools.cycle([5, 2, 1]))), {}
    while True:
        words_per_weight = Fraction(
            totals.total() - sum(capped.values()),
            sum(weights[name] for name in totals.keys() - capped),
        )
        targets = {
            name: capped.get(name, words_per_weight * weights[name]) for name in totals
        }
        if not (
            newly_capped := {
                name: 3 * totals[name]
                for name in totals
                if targets[name] > 3 * totals[name]
            }
        ):
            break
        capped |= newly_capped
    expected = [
        {
            "doc_id": doc_id,
            "size": sizes[doc_id],
            "source_size": totals[source],
            "target": float(targets[source]),
        }
        for doc_id, source in ((row["doc_id"], row["source"]) for row in rows)
    ]
    assert_same_rows(select_columns(results[plan].result(), expected[0]), expected)


def test_long_text_is_counted_and_sampled_without_truncation(results):
    assert [(row["size"], row["taken"]) for row in results["long"].result()] == [
        (400_000, 800_000)
    ]


def test_copy_counts_are_independent_of_partitioning(results):
    mixed_rows = results["mixed"].result()
    planned_copies = Counter(
        {row["doc_id"]: row["copies"] for row in results["cycled"].result()}
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == planned_copies
    assert {(row["copies"], row["row"]) for row in mixed_rows} == {("clash", "clash")}


def test_deep_rounding_tree_stays_within_error_bound(spark, results, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    plan = mixing.plan_mix(create_documents_df(spark, corpus()), (5, 2, 1))
    assert_near_targets(collect_rows(plan))
    assert_same_rows(
        plan.select("doc_id"),
        [{"doc_id": row["doc_id"]} for row in results["cycled"].result()],
    )


def test_rounding_preserves_marginal_probabilities_and_weighted_sum():
    rng = np.random.default_rng(0)
    sizes = [50, 9, 9, 4, 1]
    probabilities = [0.3, 0.9, 0.5, 0.1, 0.7]
    node = {"doc_id": range(5), "size": sizes, "chance": probabilities}
    nodes = (pa.table({**node, "draw": rng.random(5)}) for _ in range(4000))
    rounded = np.array([mixing.round_node(node)["chance"].to_numpy() for node in nodes])
    assert rounded @ sizes == pytest.approx(np.full(4000, np.dot(probabilities, sizes)))
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.025)
