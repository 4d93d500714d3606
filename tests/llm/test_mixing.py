"""Test source targets against a reference budget redistribution, and positions against the source schedules."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_query_plan,
    records,
    settings,
    table,
    collect_sorted_tuples,
)
from wattloom.llm import mixing, queries

SCHEDULES = {"early": [4.0, 0.0], "late": [0.0, 0.0, 4.0], None: [1.0]}


def compute_expected_targets(sizes, weights, budget, epochs):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                epochs * sizes[source]
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (i, generate_text(i, 5 + i % 11), None, [*SCHEDULES, "unlisted"][i % 4])
        for i in range(1200)
    ]
    return documents(spark, rows), table(
        spark, "source string, schedule array<double>", list(SCHEDULES.items())
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return records(mixing.plan_mix(*corpus, budget=1.2, max_epochs=2))


def test_source_consumption_follows_schedule(plan):
    expected_cdfs = {
        "early": lambda t: 2 * t - t * t,
        "late": lambda t: max(0, 2 * t - 1) ** 2,
        None: lambda t: t,
    }
    for source, cdf in expected_cdfs.items():
        rows = [row for row in plan if row["source"] == source]
        for progress in np.linspace(0, 1, 21):
            consumed = sum(
                row["size"]
                for row in rows
                for position in row["positions"]
                if position <= progress
            )
            assert consumed == pytest.approx(cdf(progress) * rows[0]["target"], abs=7.6)
    assert {
        (row["target"], row["taken"]) for row in plan if row["source"] == "unlisted"
    } == {(0, 0)}


def test_mix_is_sorted_by_position_regardless_of_partitioning(spark, corpus, plan):
    with settings(spark, LARGE_DATA_SETTINGS):
        mixed_df = mixing.mix(*corpus, budget=1.2, max_epochs=2)
        actual = [row.doc_id for row in mixed_df.collect()]
    assert actual == [
        doc_id
        for _, doc_id in sorted(
            (position, row["doc_id"]) for row in plan for position in row["positions"]
        )
    ]
    assert mixed_df.columns == corpus[0].columns and "Python" not in get_query_plan(
        mixed_df
    )


def test_plan_includes_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a\xa0b c", None, "😀")] * 2,
        (9, "d e", None, "\uffff"),
    ]
    docs = documents(spark, rows)
    schedules = mixing.assign_schedules_round_robin(docs, [[5], [2]])
    assert collect_sorted_tuples(schedules) == [
        (None, [5]),
        ("\uffff", [5]),
        ("😀", [2]),
    ]
    sizes = [0, 0, 0, 1, 1, 2, 2, 2, 2, 60_000]
    plan_df = mixing.plan_mix(docs, schedules, budget=9, max_epochs=3)
    assert collect_sorted_tuples(plan_df, "size", "taken") == [
        (size, 3 * size) for size in sizes
    ]


def test_empty_corpus_gives_empty_mix(spark):
    docs = documents(spark, [])
    assert mixing.mix(docs, mixing.assign_schedules_round_robin(docs, [[1]])).isEmpty()


def test_sample_corpus_meets_source_targets(spark, data_dir):
    docs = {
        row["doc_id"]: row for row in read_sample_rows(data_dir / "sf0.01", "documents")
    }
    plan_rows = queries.curriculum_plan(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(docs)
    assert all(row.size == len(docs[row.doc_id]["text"].split()) for row in plan_rows)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        source = docs[row.doc_id]["source"]
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    for row in plan_rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(sampled_sizes[source] - row.target) <= max_doc_sizes[source] / 2
        )
