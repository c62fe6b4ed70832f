"""Test the generic operators against brute-force results on skewed inputs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ledgerlake.analytics.batch_quality import fact_batch_changes
from ledgerlake.functions.date_sets import MAX_DATES
from ledgerlake.operators.components import (
    connected_components,
    components_from_memberships,
)
from ledgerlake.operators.frames import keep_top_row_per_key
from ledgerlake.operators.joins import salted_join
from ledgerlake.operators.numbering import number_rows, number_within_groups
from ledgerlake.operators.timelines import join_as_of, timeline_from_versions
from tests.comparing import collect_sorted_rows
from tests.rows import DAY_1, fact, frame
from tests.settings import simulate_large_tables


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with simulate_large_tables(spark):
        yield


def group_by_label(labels):
    members = {}
    for node, component in labels:
        members.setdefault(component, set()).add(node)
    return {frozenset(group) for group in members.values()}


def compute_expected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_keep_top_row_per_key_ranks_nulls_lowest(spark):
    rows = [(1, 1, None), (1, 1, "a"), (1, None, "z"), (None, None, None)]
    result = keep_top_row_per_key(
        frame(spark, "k int, a int, b string", rows), ["k"], ["a", "b"]
    )
    assert collect_sorted_rows(result) == [(None, None, None), (1, 1, "a")]


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    values = random.Random(1).sample(range(10_000), 700)
    df = frame(spark, "x int", [(value,) for value in values])
    numbered, sizes = number_rows(df, [desc("x")], "n", start=2**40)
    assert sizes.total() == len(values)
    assert collect_sorted_rows(numbered, "n", "x") == list(
        enumerate(sorted(values, reverse=True), 2**40)
    )


def test_number_within_groups_handles_skewed_group(spark):
    rows = [("hot" if x % 10 else f"cold {x % 30}", x) for x in range(600)]
    ranked = number_within_groups(
        frame(spark, "g string, x int", rows), "g", ["x"], "n"
    )
    group_sizes = Counter(group for group, _ in rows)
    row_numbers = Counter()
    expected = []
    for group, x in rows:
        row_numbers[group] += 1
        expected.append((group, x, row_numbers[group], group_sizes[group]))
    assert collect_sorted_rows(ranked, "g", "x", "n", "group_size") == sorted(expected)


def test_salted_join_matches_regular_join_and_distributes_hot_key(spark):
    keys = ["hot"] * 200 + ["a", "a", "b", None]
    left = frame(
        spark,
        "k string, x int",
        [(key, x) for x, key in enumerate(keys)] + [("hot", 0)],
    )
    right = frame(
        spark, "k string, y int", [(key, y) for y, key in enumerate(keys[180:] + ["c"])]
    )
    salted = salted_join(left, right, ["k"], rows_per_piece=10)
    assert collect_sorted_rows(salted) == collect_sorted_rows(left.join(right, "k"))
    assert (
        salted.filter("k = 'hot'").select(spark_partition_id()).distinct().count() > 1
    )


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(150)),
        *((1000, 1001 + leaf) for leaf in range(200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    labels = connected_components(
        frame(spark, "a bigint, b bigint", edges + edges[:20])
    )
    assert group_by_label(
        collect_sorted_rows(labels, "node", "component")
    ) == compute_expected_components(edges)


def test_long_chain_converges_to_single_component(spark):
    chain = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    sizes = connected_components(chain).groupBy("component").count()
    assert collect_sorted_rows(sizes, "count") == [(50_001,)]


def test_nodes_without_shared_link_form_singleton_components(spark):
    memberships = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (4, "w")]
    labels = components_from_memberships(
        frame(spark, "n int, link string", memberships), "n", "link"
    )
    assert group_by_label(collect_sorted_rows(labels, "n", "component")) == {
        frozenset({1, 2, 3}),
        frozenset({4}),
    }


def test_as_of_join_matches_effective_version_and_preserves_all_rows(spark):
    rng = random.Random(3)
    days = [DAY_1 + timedelta(offset) for offset in range(12)]
    keys = [1, 1, 1, 2, 3, None]
    versions = [(rng.choice(keys), n, *rng.choices(days, k=2)) for n in range(60)]
    lookups = [(key, day) for key in (1, 1, 2, 3, 4, None) for day in days]

    def get_effective_id(key, day):
        valid = [
            (start, n)
            for k, n, start, end in versions
            if k == key and start <= day < end
        ]
        return max(valid)[1] if valid and key else None

    versions_df = frame(
        spark, "k int, id int, valid_from_date date, valid_to_date date", versions
    )
    timeline = timeline_from_versions(versions_df, ["k"], ["id"])
    result = join_as_of(
        frame(spark, "k int, day date", lookups), timeline, ["k"], "day"
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        (*row, get_effective_id(*row)) for row in lookups
    )


def test_batch_changes_span_date_set_boundaries(spark):
    rng = random.Random(4)
    dates = [DAY_1 + timedelta(offset) for offset in range(2 * MAX_DATES)]
    batches = {day: set(rng.sample(range(6), 3)) for day in dates}
    rows = [
        fact(val=value, day=day) for day, values in batches.items() for value in values
    ]
    expected = [
        (
            day,
            7,
            len(current - previous),
            len(previous - current),
            len(previous & current),
        )
        for (_, previous), (day, current) in pairwise(batches.items())
    ]
    assert (
        collect_sorted_rows(
            fact_batch_changes(frame(spark, "fact_rows", rows * 2), dates)
        )
        == expected
    )
