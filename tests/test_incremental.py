"""Tests for incremental table updates by workbook revision or by week."""

import pytest

from tests.support.builders import make_entry, create_df, create_results_df
from tests.support.comparing import (
    assert_same_result,
    run_sql_definition,
    collect_sorted_rows,
)
from tests.support.failures import Stopped, stopping_at_release
from tests.support.workbooks import workbooks_to_sheet_rows
from tumbleturn.plans.revisions import (
    APPLIED_REVISIONS,
    CLUB_LANES,
    merge_revisions,
    diff_revisions,
)
from tumbleturn.plans.weekly_totals import (
    SEASON_TOTALS,
    add_weeks,
    update_season_totals,
)
from tumbleturn.sources.releases import get_current_release


def make_lanes_workbook(**times):
    """Build a workbook containing only race lanes from ``lane_id=time`` keyword arguments."""
    return {
        "race_lanes": [[lane_id, time, "rc1", "l1"] for lane_id, time in times.items()]
    }


WORKBOOK_REVISIONS = {
    (1, 1): make_lanes_workbook(same="30.5", corrected="31", gone="32", back="33"),
    (1, 4): make_lanes_workbook(corrected="31.5", same="30.50", junk="n/a"),
    (1, 6): make_lanes_workbook(same="30.5", corrected="31.5", back="33", junk=""),
    (2, 2): make_lanes_workbook(same="40"),
}
MERGED = [
    (1, "back", 33.0, 6, 6),
    (1, "corrected", 31.5, 1, 4),
    (1, "junk", None, 4, 4),
    (1, "same", 30.5, 1, 1),
    (2, "same", 40.0, 2, 2),
]


@pytest.fixture
def sheet_rows(spark):
    return create_df(spark, "sheet_rows", workbooks_to_sheet_rows(WORKBOOK_REVISIONS))


def read_lane_rows(release):
    columns = ["club_id", "race_lane_id", "time_taken", "inserted_in", "changed_in"]
    return collect_sorted_rows(CLUB_LANES.read(release), *columns)


def test_diff_compares_text_with_previous_revision(sheet_rows):
    changes_df = diff_revisions(sheet_rows.filter("revision < 6"))
    assert collect_sorted_rows(changes_df, "revision", "record_key", "change_type") == [
        (4, "back", "removed"),
        (4, "corrected", "changed"),
        (4, "gone", "removed"),
        (4, "junk", "added"),
        (4, "same", "changed"),
    ]


def test_interrupted_merge_resumes_and_is_idempotent(spark, sheet_rows, tmp_path):
    store_dir = str(tmp_path)
    with pytest.raises(Stopped), stopping_at_release(2):
        merge_revisions(sheet_rows, store_dir)
    assert collect_sorted_rows(
        APPLIED_REVISIONS.read(get_current_release(spark, store_dir))
    ) == [(1, 1), (2, 2)]

    release = merge_revisions(sheet_rows, store_dir)
    assert (release.number, read_lane_rows(release)) == (3, MERGED)
    assert merge_revisions(sheet_rows.filter("revision < 6"), store_dir) == release


def test_single_commit_merge_matches_incremental_merge(sheet_rows, tmp_path):
    release = merge_revisions(sheet_rows, str(tmp_path), max_commits=1)
    assert (release.number, read_lane_rows(release)) == (1, MERGED)


def test_weeks_are_added_exactly_once_despite_failures_and_replays(spark, tmp_path):
    store_dir = str(tmp_path)
    results_df = create_results_df(
        spark, [make_entry("a", 1), make_entry("a", 3, result=None), make_entry("b", 3)]
    )
    with pytest.raises(Stopped), stopping_at_release(2):
        add_weeks(results_df, store_dir)
    assert collect_sorted_rows(
        SEASON_TOTALS.read(get_current_release(spark, store_dir))
    ) == [("a", 1, 1, 8, 1, 1)]

    add_weeks(results_df, store_dir)
    late_results_df = create_results_df(
        spark, [make_entry("a", 1), make_entry("a", 2, result="DNS")]
    )
    assert collect_sorted_rows(
        SEASON_TOTALS.read(add_weeks(late_results_df, store_dir))
    ) == [
        ("a", 3, 2, 8, 1, 3),
        ("b", 1, 1, 8, 1, 3),
    ]


def test_incremental_totals_match_full_recompute(spark, odd_dir, tmp_path):
    partial_totals_df = update_season_totals(
        spark, odd_dir, str(tmp_path), through_week=2
    )
    assert max(collect_sorted_rows(partial_totals_df, "last_week")) == (2,)
    totals_df = update_season_totals(spark, odd_dir, str(tmp_path), through_week=4)
    assert_same_result(
        totals_df, run_sql_definition(odd_dir, "swimmer_totals").drop_columns("dnf_dsq")
    )
