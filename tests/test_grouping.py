"""Tests that high-cardinality aggregations scale task count rather than task size as input grows."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_entry, create_df, create_results_df
from tests.support.comparing import collect_sorted_rows
from tests.support.workbooks import workbooks_to_sheet_rows, make_valid_workbook
from tumbleturn.analytics import progress
from tumbleturn.analytics.participation import participation_rollup
from tumbleturn.analytics.progress import swimmer_trends
from tumbleturn.analytics.rivals import head_to_head
from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.operators import grouping
from tumbleturn.plans import weekly_totals
from tumbleturn.quality.workbook_checks import find_violations
from tumbleturn.questions import results as questions
from tumbleturn.scratch import materialise
from tumbleturn.views.totals import v_coach_scorecard

REPARTITIONED_AGG_PATTERN = (
    r"HashAggregate.*partial_.*\n(.*- Project .*\n)*"
    r".*Exchange hashpartitioning\(.*, 97\), REPARTITION_BY_NUM"
)


@pytest.fixture
def groups_in_many_tasks(spark, monkeypatch, capsys):
    """Return a predicate that checks a query repartitions by input file size just before aggregating."""
    monkeypatch.setattr(grouping, "TASK_BYTES", 1)
    monkeypatch.setattr(grouping, "_MOST_TASKS", 97)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    def has_repartitioned_agg(df):
        capsys.readouterr()
        df.explain()
        return bool(re.search(REPARTITIONED_AGG_PATTERN, capsys.readouterr().out))

    return has_repartitioned_agg


def test_sum_by_swimmer_combines_all_source_row_ranges(spark):
    entries = [make_entry("swmr00", source_row=n << 19, points=n) for n in range(6)]
    results_df = create_results_df(spark, [*entries, make_entry("swmr01", points=None)])
    sums_df = grouping.sum_by_swimmer(
        results_df, ["week"], {"points": F.col("points"), "n": F.lit(1)}
    )
    assert collect_sorted_rows(sums_df) == [
        ("swmr00", 1, 15, 6),
        ("swmr01", 1, None, 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        participation_rollup,
        head_to_head,
        swimmer_trends,
        v_coach_scorecard,
        questions.strongest_strokes,
        questions.workload_to_date,
    ],
)
def test_query_task_count_scales_with_input_size(
    spark, odd_dir, groups_in_many_tasks, query
):
    assert groups_in_many_tasks(query(spark, odd_dir))


def test_key_validation_task_count_scales_with_input_size(spark, groups_in_many_tasks):
    sheet_rows_df = create_df(
        spark, "sheet_rows", workbooks_to_sheet_rows({(1, 1): make_valid_workbook()})
    )
    assert groups_in_many_tasks(
        find_violations(materialise(clean_records(sheet_rows_df)))
    )


def test_weekly_totals_task_count_scales_with_input_size(
    odd_results, groups_in_many_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        weekly_totals, "materialise", Mock(wraps=weekly_totals.materialise)
    )
    weekly_totals.add_weeks(odd_results.filter("week = 1"), str(tmp_path))
    assert groups_in_many_tasks(weekly_totals.materialise.call_args.args[0])


def test_window_metrics_carry_across_blocks_for_skewed_swimmer_id(spark, monkeypatch):
    monkeypatch.setattr(progress, "TASK_SWIMS", 2)
    guest_entries = [
        make_entry("swmr00", 1 + n // 2, 40.0 - 2 * n, source_row=n << 20)
        for n in range(4)
    ]
    results_df = create_results_df(
        spark,
        [*guest_entries, make_entry("swmr01", 2, 31.0), make_entry("swmr01", 1, 35.0)],
    )
    averages = collect_sorted_rows(
        progress.compute_running_averages(results_df), "running_avg_seconds"
    )
    assert averages == [(33.0,), (35.0,), (37.0,), (38.0,), (39.0,), (40.0,)]
    assert collect_sorted_rows(
        progress.compute_improvements(results_df), "improvement_seconds"
    ) == [(2.0,)] * 3 + [(4.0,)]


def test_key_validation_uses_small_partitions(spark, monkeypatch, capsys):
    sheet_rows_df = create_df(
        spark, "sheet_rows", workbooks_to_sheet_rows({(1, 1): make_valid_workbook()})
    )
    records_df = materialise(clean_records(sheet_rows_df))
    monkeypatch.setattr(grouping, "TASK_BYTES", 64)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    find_violations(records_df).explain()
    plan = capsys.readouterr().out
    partition_counts = re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z_]+,", plan)
    assert len(partition_counts) == 3
    assert min(map(int, partition_counts)) >= 8 * grouping.task_count(records_df)
    assert not re.search("BroadcastHashJoin.*LeftAnti", plan)
