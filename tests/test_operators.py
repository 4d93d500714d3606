"""Tests comparing the distributed operators with brute-force results on multi-partition data."""

import math
from datetime import timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    timestamp_at,
    get_query_plan,
    records,
    settings,
    table,
    collect_sorted_tuples,
)
from wattloom.domain import TimeWindow
from wattloom.operators import constraints, ordering, proximity, statistics
from wattloom.operators.components import connected_components
from wattloom.operators.kmeans import fit_k_means
from wattloom.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    exclude_existing_keys,
)
from wattloom.operators.ordering import (
    number_rows,
    number_rows_by_key,
    with_running_sums,
    with_previous_row,
)
from wattloom.operators.timeline import (
    Timeline,
    compute_trailing_aggregates,
    with_time_lag,
)
from wattloom.session import pin

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed():
    """Return (key, line, value) rows in which one hot key accounts for about half of the data."""
    rng = Random(0)
    return [
        (rng.choice("abhhhz"), line, rng.choice([1, 2, None]))
        for line in rng.sample(range(9999), 400)
    ]


def compute_expected_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def km(a, b):
    (lat, lon), (other_lat, other_lon) = np.radians(a), np.radians(b)
    lon_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
    )


def test_row_numbers_are_contiguous_and_hot_key_spans_partitions(spark, skewed):
    numbered_df, last_row_no = number_rows(
        table(spark, "k string, line int, v int", skewed), ["k", "line"], "no", after=10
    )
    assert collect_sorted_tuples(numbered_df) == [
        (row_no, *row) for row_no, row in enumerate(sorted(skewed), 11)
    ]
    assert last_row_no == 410
    assert (
        numbered_df.filter("k = 'h'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_row_numbers_restart_for_each_key(spark, skewed):
    numbered_df = number_rows_by_key(
        table(spark, "k string, line int, v int", skewed), ["k"], ["line"], "no"
    )
    expected = [
        (line, sum(other[0] == k and other[1] <= line for other in skewed))
        for k, line, _ in skewed
    ]
    assert collect_sorted_tuples(numbered_df, "line", "no") == sorted(expected)


def test_running_sums_carry_across_range_partitions(spark, skewed):
    summed_df = with_running_sums(
        table(spark, "k string, line int, v int", skewed), ["line"], s="v"
    )
    lines, values = zip(*sorted((line, value or 0) for _, line, value in skewed))
    assert collect_sorted_tuples(summed_df, "line", "s", "s_total") == [
        (*pair, sum(values)) for pair in zip(lines, accumulate(values))
    ]


@pytest.mark.parametrize(
    "limit", ["10", "100", "1000"], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_previous_row_carries_across_range_partitions_but_not_keys(
    spark, skewed, limit
):
    with settings(spark, {ordering.WINDOW_LIMIT_SETTING: limit}):
        lagged_df = with_previous_row(
            table(spark, "k string, line int, v int", skewed), ["k"], ["line"], ["v"]
        )
    rows = sorted(skewed)
    expected = {
        curr[1]: {"v": prev[2]} if prev[0] == curr[0] else None
        for prev, curr in zip([(None,), *rows], rows)
    }
    assert {row["line"]: row["previous"] for row in records(lagged_df)} == expected


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for limit, join_strategy in (
        ("200000", "BroadcastHashJoin"),
        ("50000", "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert join_strategy in get_query_plan(
                spark.range(1000).join(broadcast_if_small(lookup_df), "id")
            )


def test_skew_join_applies_above_broadcast_limit_even_when_grouping_by_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", "xxhash64(id) AS v"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_settings):
        joined_df = skewed_df.join(
            broadcast_if_small(spark.range(100).selectExpr("id AS k").distinct()), "k"
        )
        counts_df = joined_df.groupBy("k").agg(F.count("*"), F.max("v"))
        assert max(count for _, count, _ in counts_df.collect()) == 20_001
    assert "SortMergeJoin(skew=true)" in get_query_plan(counts_df)


@pytest.mark.parametrize("limit", ["-1", "100000"])
def test_existing_keys_are_excluded_with_or_without_broadcast(spark, limit):
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        new_df = exclude_existing_keys(
            spark.range(998, 1002), spark.range(1000), ["id"]
        )
    assert collect_sorted_tuples(new_df) == [(1000,), (1001,)]
    assert ("BroadcastHashJoin LeftSemi" in get_query_plan(new_df)) == (limit != "-1")


def test_as_of_join_matches_across_gaps_of_any_length(spark):
    minutes = [-5e8, 0, 5, 29.99, 30, 31, 600, 1440, 2880, 4321, 90000]
    series = [
        (key, timestamp_at(minute), minute)
        for key in "ab"
        for minute in minutes[key == "b" :]
    ]
    probes = [
        (key, minute + offset)
        for key in ("a", "b", "c", None)
        for minute in [*minutes, 9e8]
        for offset in (-1e-3, 0, 45)
    ]
    timeline = Timeline(
        table(spark, "k string, t timestamp, v double", series), "k", "t"
    )
    probes_df = table(
        spark,
        "no int, k string, t timestamp",
        [(i, k, timestamp_at(m)) for i, (k, m) in enumerate(probes)],
    )
    expected = [
        max(
            (v for series_key, _, v in series if series_key == key and v <= minute),
            default=None,
        )
        for key, minute in probes
    ]
    assert collect_sorted_tuples(
        timeline.attach(probes_df, "k", "t", "found"), "no", "found.v"
    ) == list(enumerate(expected))


def test_as_of_join_on_literal_key_uses_equi_join(spark):
    series_df = table(
        spark, "k string, t timestamp", [("a", timestamp_at(0)), ("a", timestamp_at(5))]
    )
    plan = get_query_plan(
        Timeline(series_df, "k", "t").attach(
            series_df.select("t"), lit("a"), "t", "found"
        )
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_trailing_aggregates_include_both_window_bounds(spark):
    minutes = sorted(Random(0).sample(range(0, 1500, 5), 60))
    series_df = table(
        spark,
        "k string, t timestamp, v long",
        [("a", timestamp_at(minute), minute) for minute in minutes],
    )
    timeline = Timeline(
        compute_trailing_aggregates(
            series_df, "k", "t", timedelta(minutes=30), s=F.sum("v")
        ),
        "k",
        "t",
    )
    window_ends = [step * 2.5 for step in range(-2, 640)]
    result_df = timeline.attach(
        table(
            spark, "m double, t timestamp", [(m, timestamp_at(m)) for m in window_ends]
        ),
        lit("a"),
        "t",
        "w",
    )
    windows = [
        [minute for minute in minutes if end - 30 <= minute <= end]
        for end in window_ends
    ]
    assert collect_sorted_tuples(result_df, "m", "w.s") == [
        (end, sum(values) if values else None)
        for end, values in zip(window_ends, windows)
    ]


def test_time_lag_requires_exact_offset(spark):
    df = table(
        spark,
        "k string, t timestamp, v int",
        [("a", timestamp_at(m), m) for m in (0, 5, 60, 66, 180)],
    )
    lagged_df = with_time_lag(df, ["k"], "t", timedelta(hours=1), ["v"])
    assert collect_sorted_tuples(lagged_df, "v", "earlier.v AS e") == [
        (0, None),
        (5, None),
        (60, 0),
        (66, None),
        (180, None),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((250, n) for n in range(200, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components_df = connected_components(
        table(spark, "a long, b long", edges + edges[:50]), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == [
        (node, root)
        for node, root in compute_expected_roots(range(500), edges).items()
        if node != root
    ]


def test_nearest_neighbours_and_candidate_counts_are_exact_for_dense_points(spark):
    rng = Random(0)

    def sample_points(n, stddev):
        return [(rng.gauss(-43.9, stddev), rng.gauss(147.0, stddev)) for _ in range(n)]

    points = sample_points(150, 0.02) + sample_points(150, 0.0005)
    targets = [(f"T{i:03d}", *point) for i, point in enumerate(points + points[:40])]
    probes = [
        (i, *point)
        for i, point in enumerate(
            sample_points(60, 0.025) + sample_points(15, 0.0005) + [(-20.0, 130.0)]
        )
    ]
    result_df = proximity.find_nearest_within_radius(
        table(spark, "no int, lat double, lon double", probes),
        table(spark, "name string, lat double, lon double", targets),
        "name",
        radius_km=2.0,
        max_abs_lat=44.1,
        max_points_per_tile=12,
    )
    for probe, (_, count, name, distance) in zip(
        probes,
        collect_sorted_tuples(result_df, "no", "n_candidates", "name", "distance_km"),
    ):
        candidates = sorted(
            (km(probe[1:], point), label)
            for label, *point in targets
            if km(probe[1:], point) <= 2
        )
        nearest = (
            (pytest.approx(candidates[0][0]), candidates[0][1])
            if candidates
            else (None, None)
        )
        assert (count, distance, name) == (len(candidates), *nearest)


def test_single_linkage_clusters_are_exact_for_dense_points(spark):
    rng = Random(1)
    centres = [(rng.uniform(-44, -43.95), rng.uniform(147, 147.06)) for _ in range(60)]
    points = [
        (rng.gauss(lat, 2e-4), rng.gauss(lon, 2e-4))
        for lat, lon in centres
        for _ in range(6)
    ]
    points += [points[0]] * 30
    df = table(
        spark,
        "no int, lat double, lon double",
        [(i, *point) for i, point in enumerate(points)],
    )
    assignments = collect_sorted_tuples(
        proximity.cluster_by_distance(df, "site", 0.5, 44.1, max_points_per_tile=3),
        "no",
        "site",
    )
    edges = [
        (a, b)
        for a in range(len(points))
        for b in range(a)
        if km(points[a], points[b]) <= 0.5
    ]
    first_member = {site: i for i, site in reversed(assignments)}
    assert {i: first_member[site] for i, site in assignments} == compute_expected_roots(
        range(len(points)), edges
    )
    assert 5 < len(first_member) < 50


def test_quantiles_and_histograms_match_numpy(spark):
    values = np.random.default_rng(0).integers(0, 61, 502) / 10
    df = table(
        spark, "x double, one double, none double", [(x, 7.0, None) for x in values]
    )
    stats = {
        row["measure"]: row
        for row in records(statistics.describe(df, ["x", "one", "none"]))
    }
    assert [stats["x"][name] for name in statistics.QUARTILES] == pytest.approx(
        np.percentile(values, [25, 50, 75])
    )
    assert (stats["one"]["p25"], stats["none"]["n_values"], stats["none"]["p50"]) == (
        7.0,
        0,
        None,
    )
    counts = collect_sorted_tuples(
        statistics.compute_histograms(df, ["x", "one", "none"], 60),
        "measure",
        "bin_no",
        "n_values",
    )
    assert [n for *_, n in counts] == [
        *np.histogram([7.0] * 502, 60)[0],
        *np.histogram(values, 60)[0],
    ]


def test_k_means_caps_cluster_count_at_number_of_distinct_vectors(spark):
    df = table(
        spark, "k int, v array<double>", [(i, [float(i % 2), 1.0]) for i in range(9)]
    )
    assignments_df, clusters = fit_k_means(df, "k", "v", 4)
    assert sorted(clusters) == [([0.0, 1.0], 5), ([1.0, 1.0], 4)]
    assert collect_sorted_tuples(assignments_df.select("distance").distinct()) == [
        (0.0,)
    ]


def test_k_means_converges_within_misassignment_tolerance(spark):
    points = np.random.default_rng(0).random((20_000, 24))
    df = table(spark, "k int, v array<double>", list(enumerate(points.tolist())))
    assignments_df, clusters = fit_k_means(pin(df), "k", "v", 4, misplaced_share=0.02)
    labels = np.array(
        [
            cluster_id
            for _, cluster_id in collect_sorted_tuples(
                assignments_df, "k", "cluster_id"
            )
        ]
    )
    centroids = np.array([cluster.centre for cluster in clusters])
    assert centroids == pytest.approx(
        np.array([points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)])
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) != labels
        )
        <= 0.02
    )


def test_each_constraint_type_detects_violations(spark):
    child_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (2, "a+", -1),
        (3, "x", 30),
        (None, "x", None),
        (None, None, 0),
    ]
    tables = {
        "child": table(spark, "id int, code string, n int", child_rows),
        "parent": table(spark, "code string", [("a",), ("a",), ("unused",), (None,)]),
    }
    expected = {
        constraints.unique("child.id"): 1,
        constraints.unique("child.id+code"): 1,
        constraints.not_null("child.id"): 2,
        constraints.relationships("child.code", "parent.code"): 3,
        constraints.accepted_values("child.code", ["a"]): 2,
        constraints.accepted_range("child.n", 0, 23): 2,
        constraints.non_negative("child.n"): 1,
        constraints.non_negative("child.id"): 0,
    }
    checks = list(expected)
    assert (
        constraints.count_failures(
            constraints.find_violating_values(tables, checks), checks
        )
        == expected
    )
    assert collect_sorted_tuples(
        constraints.find_violating_rows(tables, checks[3]), "code"
    ) == [("a+",), ("x",), ("x",)]
    with pytest.raises(KeyError, match="nowhere"):
        constraints.find_violating_values(tables, [constraints.unique("nowhere.id")])


def test_key_check_detects_duplicates_among_dense_sparse_and_negative_keys(spark):
    ids = [*range(-70, 200), 2**63 - 1, -(2**63)]
    for duplicate_ids in ([], [-64, -1, 0, 63, 64, 2**63 - 1]):
        df = table(spark, "id long", [(key,) for key in ids + duplicate_ids])
        violations_df = constraints.find_violating_values(
            {"t": df}, constraints.key("t.id")
        )
        assert collect_sorted_tuples(
            violations_df, "bigint(offending_value)", "n_rows"
        ) == [(key, 2) for key in duplicate_ids]


def test_violating_timestamps_are_reported_in_utc(spark):
    tables = {
        "t": table(
            spark, "time timestamp", [(timestamp_at(0),), (timestamp_at(60),), (None,)]
        )
    }
    check = constraints.within_window(
        "t.time", TimeWindow(timestamp_at(0), timestamp_at(60))
    )
    assert collect_sorted_tuples(
        constraints.find_violating_values(tables, [check]), "offending_value"
    ) == [(timestamp_at(60).isoformat(),)]
    assert collect_sorted_tuples(constraints.find_violating_rows(tables, check)) == [
        (timestamp_at(60),)
    ]
