"""Test the datasets published by the reporting jobs."""

from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tests.support.builders import lane, register, write_tables
from tests.support.comparing import (
    assert_same_result,
    run_sql_definition,
    collect_sorted_rows,
)
from tumbleturn.cleaning.poolside import cleaning_audit
from tumbleturn.plans.publishing import adhoc_view_sql, publish_views
from tumbleturn.plans.reports import dashboard_refresh, season_report_run
from tumbleturn.quality.season_checks import load_validation_report
from tumbleturn.sources.releases import get_current_release


@pytest.mark.parametrize(
    ("job", "data_sets"),
    [(season_report_run, 12), (dashboard_refresh, 7), (publish_views, 6)],
)
def test_published_datasets_match_sql_definitions(
    spark, odd_dir, tmp_path, job, data_sets
):
    job(spark, odd_dir, str(tmp_path))
    release = get_current_release(spark, str(tmp_path))
    assert len(release.data_sets) == data_sets
    for name in release.data_sets:
        definition_name = name.rpartition("/")[2].replace(
            "headline_figures", "dashboard_refresh"
        )
        assert_same_result(
            release.read(name), run_sql_definition(odd_dir, definition_name)
        )


def test_validation_report_is_published_with_roster(spark, odd_dir, tmp_path):
    report = load_validation_report(spark, odd_dir, str(tmp_path))
    roster = get_current_release(spark, str(tmp_path)).read("division_roster")
    assert collect_sorted_rows(report, "passed") == [(None,)] * 12 + [(False,)] * 3
    assert_same_result(roster, run_sql_definition(odd_dir, "division_roster"))


def test_audit_trail_is_published_with_fix_counts(spark, odd_dir, tmp_path):
    expected_counts = Counter(
        collect_sorted_rows(
            cleaning_audit(spark, odd_dir, str(tmp_path)), "table_name", "fix"
        )
    )
    counts_df = get_current_release(spark, str(tmp_path)).read("fix_counts")
    assert len(expected_counts) == 5
    assert collect_sorted_rows(counts_df) == [
        (*fix, count) for fix, count in expected_counts.items()
    ]


def test_republishing_replaces_views_for_all_readers(spark, tmp_path):
    views_dir = str(tmp_path / "views")
    for swimmer in ("swmr01", "swmr02"):
        tables = register() | {"race_lanes": [lane(1, swimmer, "1st", 30.0)]}
        publish_views(spark, write_tables(tmp_path / swimmer, tables), views_dir)

    statement = "WITH r AS (SELECT swimmer_id, '{x}' AS mark FROM v_race_results) SELECT * FROM r;"
    new_session_df = adhoc_view_sql(spark.newSession(), views_dir, statement=statement)
    assert (
        collect_sorted_rows(spark.sql(statement))
        == collect_sorted_rows(new_session_df)
        == [("swmr02", "{x}")]
    )
    assert collect_sorted_rows(
        pq.read_table(f"{views_dir}/v_race_results"), "swimmer_id"
    ) == [("swmr02",)]


def test_adhoc_sql_rejects_ddl(spark, odd_dir):
    with pytest.raises(ParseException):
        adhoc_view_sql(spark, odd_dir, statement="DROP VIEW v_race_results")
    assert spark.catalog.tableExists("v_race_results")


def test_weekly_trends_output_is_clustered_by_division(spark, odd_dir, tmp_path):
    dashboard_refresh(spark, odd_dir, str(tmp_path))
    (trends_dir,) = get_current_release(spark, str(tmp_path)).folders(
        "trending/v_weekly_trends"
    )
    divisions = [
        division_id
        for division_id, _ in groupby(
            pq.read_table(trends_dir)["division_id"].to_pylist()
        )
    ]
    assert len(divisions) == len(set(divisions)) > 1
