"""Tests for the reporting views against hand-calculated results."""

import math

from tests.support.builders import (
    make_entry,
    lane,
    make_nomination,
    create_results_df,
    make_season,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn import Season
from tumbleturn.views.dimensions import build_swimmer_dim
from tumbleturn.views.nominations import (
    HONOURED,
    NO_SHOW,
    UNANNOUNCED,
    build_nomination_audit,
)
from tumbleturn.views.results import build_race_results
from tumbleturn.views.totals import build_coach_scorecard, season_points


def test_race_results_consider_only_first_lane_per_swimmer_and_race(
    spark, many_partitions
):
    lanes = [
        lane(1, "swmr01", "1st", lane_number=9),
        lane(2, "swmr01", "1st"),
        *[lane(3, "swmr02", "no such result", math.nan)] * 2,
        lane(4, "swmr03", "DSQ", 30.0),
        lane(5, "stranger", "2nd"),
        lane(6, None),
    ]
    results = build_race_results(make_season(spark, race_lanes=lanes))
    columns = [
        "source_row",
        "time_seconds",
        "result_type_id",
        "points",
        "completed_flag",
    ]
    assert collect_sorted_rows(results, *columns) == [
        (3, None, None, None, 1),
        (4, 30.0, "DSQ", 0, 0),
    ]


def test_season_points_use_swimmer_division_and_scorecard_uses_race_division(spark):
    results = create_results_df(spark, [make_entry("swmr03", division_id="boys")])
    points = season_points(results, build_swimmer_dim(make_season(spark)))
    columns = [
        "swimmer_id",
        "division_id",
        "races_entered",
        "races_completed",
        "total_points",
    ]
    assert collect_sorted_rows(points, *columns) == [
        ("swmr01", "boys", 0, None, 0),
        ("swmr02", "boys", 0, None, 0),
        ("swmr03", "girls", 1, 1, 8),
    ]
    assert collect_sorted_rows(
        build_coach_scorecard(results), "division_id", "total_points"
    ) == [("boys", 8)]


def test_dns_counts_as_entry_but_not_as_failure(spark):
    entries = [
        make_entry("a", result=outcome) for outcome in ("1st", "DNS", "DNF", "DSQ")
    ]
    entries.append(make_entry("b", result=None, division_id="girls"))
    assert [
        row[3:]
        for row in collect_sorted_rows(
            build_coach_scorecard(create_results_df(spark, entries))
        )
    ] == [
        (1, 4, 1, 8, 8.0, 1, 2, 50.0),
        (1, 1, 1, None, None, 0, 0, 0.0),
    ]


def test_nomination_audit_has_one_row_per_swimmer_and_event(spark):
    second_heat = lane(3, "swmr03", race="girls/freestyle/1")
    lanes = [lane(1, "swmr01", "DNS"), lane(2, "swmr03"), second_heat]
    nominations = [
        make_nomination(1, " swmr1"),
        make_nomination(2, "swmr01"),
        make_nomination(3, "swmr02"),
    ]
    audit = build_nomination_audit(
        make_season(spark, race_lanes=lanes, nominations=nominations)
    )
    assert collect_sorted_rows(audit, "swimmer_id", "status") == [
        ("swmr01", HONOURED),
        ("swmr02", NO_SHOW),
        ("swmr03", UNANNOUNCED),
    ]


def test_skewed_divisions_are_split_across_partitions_without_losing_rows(
    spark, odd_dir, odd_results, monkeypatch
):
    monkeypatch.setattr("tumbleturn.views.results.DIVISION_RACES", 2)
    monkeypatch.setattr("tumbleturn.views.results.task_count", lambda rows: 4)
    results = build_race_results(Season.from_folder(spark, odd_dir), by_division=True)
    with_partition_ids = results.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toArrow()
    assert collect_sorted_rows(
        with_partition_ids, *results.columns
    ) == collect_sorted_rows(odd_results)
    division_partitions = set(
        collect_sorted_rows(with_partition_ids, "division_id", "task")
    )
    assert len(division_partitions) > len(
        {division for division, _ in division_partitions}
    )
