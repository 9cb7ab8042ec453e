"""Test the DataFrame operators against plain Python implementations on skewed data."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tests.support.comparing import collect_sorted_rows
from tumbleturn.operators.components import connected_components
from tumbleturn.operators.dedupe import keep_first, mark_duplicates
from tumbleturn.operators.joins import lookup, tiled_join, semi_join, without_match
from tumbleturn.operators.ordered import with_previous_value, with_running_totals
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.operators.ranking import (
    lower_medians,
    filter_top_ranks,
    value_positions,
    with_dense_rank,
)

SCHEMA = "id bigint, key string, value double"

_random = Random(3)
ROWS = [
    (
        row_id,
        _random.choice(["hot"] * 6 + [None, "a", f"k{row_id}"]),
        _random.randint(-8, 40) / 16,
    )
    for row_id in range(300)
]
GROUPS = {key: [row for row in ROWS if row[1] == key] for _, key, _ in ROWS}


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS[::-1])


@pytest.fixture(params=[None, "id div 7"])
def block(request, many_partitions):
    """Run with both Spark-assigned blocks and an explicit block expression."""
    return request.param and F.expr(request.param)


def test_keep_first_uses_sort_order_not_input_order(rows):
    deduplicated_df = keep_first(rows, ["key"], ["id"])
    assert collect_sorted_rows(deduplicated_df) == sorted(
        group[0] for group in GROUPS.values()
    )


def test_mark_duplicates_collapses_exact_duplicates_and_skips_exempt_keys(
    spark, many_partitions
):
    duplicates = ROWS[:20] * 2
    df = create_df(spark, SCHEMA, ROWS + duplicates)
    marked_df = mark_duplicates(df, ["key"], "id", only=F.isnotnull("key"))

    def get_original_id(row):
        first = GROUPS[row[1]][0]
        return None if row[1] is None or row == first else first[0]

    assert collect_sorted_rows(marked_df) == [
        (*row, row in duplicates, get_original_id(row)) for row in ROWS
    ]


def test_running_totals_accumulate_across_blocks(rows, block):
    amounts = {"sum": F.col("value"), "count": F.lit(1)}
    totals_df = with_running_totals(rows, ["key"], ["id"], amounts, block)
    assert collect_sorted_rows(totals_df) == sorted(
        (*group[index], total, index + 1)
        for group in GROUPS.values()
        for index, total in enumerate(accumulate(value for *_, value in group))
    )


def test_previous_value_crosses_block_boundaries(rows, block):
    assert collect_sorted_rows(
        with_previous_value(rows, ["key"], ["id"], "value", "before", block)
    ) == sorted(
        (*row, previous_row[2])
        for group in GROUPS.values()
        for previous_row, row in pairwise([(None, None, None), *group])
    )


def test_dense_ranks_have_no_gaps(rows, many_partitions):
    def get_expected_rank(row):
        return len({value for *_, value in GROUPS[row[1]] if value >= row[2]})

    expected = [(*row, get_expected_rank(row)) for row in ROWS]
    assert (
        collect_sorted_rows(with_dense_rank(rows, ["key"], ["value"], "rank"))
        == expected
    )
    top_two_df = filter_top_ranks(rows, ["key"], ["value"], 2, "rank")
    assert collect_sorted_rows(top_two_df) == [row for row in expected if row[-1] <= 2]


def test_positions_and_medians_account_for_ties(rows):
    values = [value for *_, value in ROWS]
    assert collect_sorted_rows(value_positions(rows, [], "value")) == [
        (value, 1 + sum(v < value for v in values), sum(v <= value for v in values))
        for value in sorted(set(values))
    ]
    assert set(collect_sorted_rows(lower_medians(rows, ["key"], "value"))) == {
        (key, median_low(value for *_, value in group), len(group))
        for key, group in GROUPS.items()
    }


def test_lookup_joins_are_null_safe(spark, rows):
    names = {None: "none", "a": "first"}
    lookup_df = create_df(spark, "key string, name string", names.items())
    assert collect_sorted_rows(lookup(rows, lookup_df, ["key"], "left")) == [
        (*r, names.get(r[1])) for r in ROWS
    ]
    assert collect_sorted_rows(semi_join(rows, lookup_df, ["key"])) == [
        r for r in ROWS if r[1] in names
    ]
    assert collect_sorted_rows(without_match(rows, lookup_df, ["key"])) == [
        r for r in ROWS if r[1] not in names
    ]


def test_tiled_join_emits_each_pair_once_and_splits_skewed_key(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    right_df = rows.selectExpr("key", "id AS other")
    joined_df = tiled_join(rows, right_df, ["key"], left_id="id", tile_rows=4)
    pairs = collect_sorted_rows(joined_df.select("id", "other", F.spark_partition_id()))

    expected = [(a[0], b[0]) for a in ROWS if a[1] is not None for b in GROUPS[a[1]]]
    assert [pair[:2] for pair in pairs] == expected
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 3
    )


def test_connected_components_handles_long_chains(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(node, 1000) for node in range(1001, 1040)]
    degenerate_edges = [(2000, 2001), (2001, 2000), (2000, 2001), (3000, 3000)]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", chain + star + degenerate_edges)
    )

    components = {}
    for node, label in collect_sorted_rows(labels_df):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [
        [*range(201)],
        [*range(1000, 1040)],
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_connected_components_is_empty_without_edges(spark):
    assert (
        connected_components(create_df(spark, "a string, b string", [])).collect() == []
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    actions = {
        "fails": lambda: 1 / 0,
        "counts": lambda: completed.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert completed == [3]
