"""Tests for the season analytics, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_entry,
    create_df,
    lane,
    get_meet_date,
    create_results_df,
    make_season,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.analytics import best_times, participation, progress, rivals, standings
from tumbleturn.analytics.meet_planning import build_start_lists
from tumbleturn.entities import GUEST_ID
from tumbleturn.quality.registrations import find_likely_duplicates
from tumbleturn.quality.result_checks import find_place_conflicts, find_time_outliers
from tumbleturn.views.nominations import UNANNOUNCED
from tumbleturn.views.totals import build_coach_scorecard, season_points


def test_leaderboard_breaks_ties_by_wins_and_uses_dense_rank(spark):
    outcomes = {
        "a": ["1st"] * 2,
        "b": ["1st"] * 2,
        "c": ["1st", "2nd", "8th"],
        "d": ["DNS"],
    }
    results_df = create_results_df(
        spark, [make_entry(s, result=r) for s, rs in outcomes.items() for r in rs]
    )
    points_df = season_points(results_df, results_df.dropDuplicates(["swimmer_id"]))
    ranks = collect_sorted_rows(
        standings.build_leaderboard(points_df),
        "swimmer_id",
        "total_points",
        "division_rank",
    )
    assert ranks == [("a", 16, 1), ("b", 16, 1), ("c", 16, 2)]


def test_coach_ranks_skip_after_ties_and_put_nulls_last(spark):
    outcomes = {"a": "1st", "b": "1st", "c": "2nd", "d": None, "e": None}
    results_df = create_results_df(
        spark, [make_entry(s, result=r, division_id=s) for s, r in outcomes.items()]
    )
    ranks = collect_sorted_rows(
        standings.rank_coaches(build_coach_scorecard(results_df)),
        "division_id",
        "points_rank",
    )
    assert ranks == [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4)]


def test_weekly_top_performers_include_ties(spark):
    entries = [
        make_entry("a"),
        make_entry("b"),
        make_entry("c", result=None),
        make_entry("c", week=2, result=None),
    ]
    top_performers_df = standings.get_top_performers(create_results_df(spark, entries))
    assert collect_sorted_rows(top_performers_df, "swimmer_id", "week") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_standings_carry_points_forward_over_missed_weeks(spark):
    results_df = create_results_df(
        spark, [make_entry("a", week=1, result="2nd"), make_entry("b", week=3)]
    )
    assert collect_sorted_rows(
        standings.compute_weekly_standings(results_df, swimmers=results_df)
    ) == [
        ("a", 1, "boys", 7, 7, 1, None),
        ("a", 3, "boys", 0, 7, 2, -1),
        ("b", 3, "boys", 8, 8, 1, None),
    ]


def test_improvement_skips_failed_swims(spark):
    entries = [
        make_entry("a", 1, 33.0),
        make_entry("a", 2, 20.0, "DNF"),
        make_entry("a", 3, 31.5),
    ]
    improvements_df = progress.get_top_improvements(create_results_df(spark, entries))
    assert collect_sorted_rows(
        improvements_df, "week", "prev_week_time", "improvement_seconds"
    ) == [(3, 33.0, 1.5)]


@pytest.mark.parametrize("huge", [9e11, 9e14, 1e16, 1e300, 1.7e308])
def test_extreme_times_are_included_without_affecting_other_swimmers(spark, huge):
    typo_entries = [make_entry("typo", 1, huge)] * 11 + [make_entry("typo", 2, 30.0)]
    results_df = create_results_df(
        spark, [make_entry("a", 1, 32.49), make_entry("a", 2, 32.5), *typo_entries]
    )

    improvements = collect_sorted_rows(
        progress.compute_improvements(results_df), "improvement_seconds"
    )
    assert improvements == [(-0.01,), *[(0.0,)] * 10, (huge - 30,)]
    averages = [
        row[-2]
        for row in collect_sorted_rows(progress.compute_running_averages(results_df))
    ]
    assert averages[:2] == [32.49, 32.5]
    assert averages[2:] == pytest.approx([huge] * 11 + [huge / 12 * 11])
    normal_trend, outlier_trend = collect_sorted_rows(
        progress.compute_stroke_trends(results_df)
    )
    assert normal_trend[3:] == (
        32.495,
        pytest.approx(0.01 / 2**0.5),
        0.01,
        "plateauing",
    )
    assert outlier_trend[3:] == pytest.approx(
        (huge / 12 * 11, huge / 12**0.5, -huge, "improving")
    )


def test_running_averages_round_half_up_and_count_by_swim_or_by_week(spark):
    results_df = create_results_df(
        spark,
        [
            make_entry("a", 1, 32.49),
            make_entry("a", 1, 32.5),
            make_entry("a", 2, 31.01),
        ],
    )
    by_swim_df = progress.compute_running_averages(results_df)
    by_week_df = progress.get_swimmer_history(results_df, "Swimmer a")
    assert [row[-2:] for row in collect_sorted_rows(by_swim_df)] == [
        (32.49, 1),
        (32.5, 2),
        (32.0, 3),
    ]
    assert [row[-2:] for row in collect_sorted_rows(by_week_df)] == [
        (32.49, 2),
        (32.5, 2),
        (32.0, 3),
    ]


def test_slope_at_threshold_is_classified_as_plateauing(spark):
    times = {
        "edge": (30.2, 30.1),
        "fast": (30.2, 30.099),
        "flat": (30.1, 30.1),
        "once": (30.0,),
    }
    entries = [
        make_entry(s, week, t)
        for s, ts in times.items()
        for week, t in enumerate(ts, start=1)
    ]
    trends_df = progress.compute_stroke_trends(create_results_df(spark, entries))
    assert collect_sorted_rows(
        trends_df, "swimmer_id", "seconds_per_week", "trend"
    ) == [
        ("edge", -0.1, "plateauing"),
        ("fast", -0.101, "improving"),
        ("flat", 0.0, "plateauing"),
    ]


def test_tied_best_time_is_attributed_to_earliest_week(spark):
    results_df = create_results_df(
        spark,
        [make_entry("a", 4, 30.0), make_entry("a", 2, 30.0), make_entry("a", 1, 31.0)],
    )
    assert collect_sorted_rows(best_times.count_personal_bests_by_week(results_df)) == [
        (2, 1)
    ]
    assert collect_sorted_rows(
        best_times.get_fastest_swims(results_df), "set_in_week"
    ) == [(2,)]
    assert [
        row[2:]
        for row in collect_sorted_rows(best_times.build_record_history(results_df))
    ] == [
        (get_meet_date(1), "a", 31.0, None, get_meet_date(2)),
        (get_meet_date(2), "a", 30.0, 31.0, None),
    ]


def test_reliability_handles_no_nominations_and_empty_input(spark):
    audit_df = create_df(spark, "status string", [(UNANNOUNCED,)] * 2)
    assert collect_sorted_rows(
        participation.compute_nomination_reliability(audit_df)
    ) == [(0, 0, 2, None)]
    assert collect_sorted_rows(
        participation.compute_nomination_reliability(audit_df.limit(0))
    ) == [(None, None, None, None)]


def test_full_attendance_lists_distinct_swimmers_with_same_name(spark):
    entries = [
        make_entry(s, w, result="DNS", swimmer_name="Al")
        for s in "ab"
        for w in (1, 2, 3, 4)
    ]
    entries += [make_entry("c", week) for week in (1, 2, 3, 3)]
    attendance_df = participation.build_attendance_lists(
        create_results_df(spark, entries)
    )
    assert collect_sorted_rows(attendance_df) == [("boys", "13M", 2, "Al, Al")]


def test_season_failure_rate_excludes_swimmers_below_min_entries(spark):
    outcomes = {"a": ["DNF", "1st", "DNS"], "b": ["1st"] * 5, "c": ["DSQ"] * 2}
    results_df = create_results_df(
        spark, [make_entry(s, result=r) for s, rs in outcomes.items() for r in rs]
    )
    assert collect_sorted_rows(
        participation.find_high_failure_swimmers(results_df)
    ) == [("a", "Swimmer a", "13M", 3, 1, 33.33, 12.5)]


def test_lane_fill_rate_counts_non_starters_but_not_duplicates(spark):
    swimmers = ["a", "b", "c", "d", "e", "a", None, None]
    lanes = [lane(row, swimmer, "DNS") for row, swimmer in enumerate(swimmers, start=1)]
    fill_rates_df = participation.compute_lane_fill_rates(
        make_season(spark, race_lanes=lanes)
    )
    assert collect_sorted_rows(fill_rates_df) == [
        ("50 m freestyle", "freestyle", 8, 5, 62.5)
    ]


def test_all_rounder_results_include_untracked_strokes(spark):
    strokes_by_swimmer = {
        "a": ["freestyle", "butterfly", "medley", "backstroke"],
        "b": ["freestyle", "freestyle", "medley", "backstroke"],
    }
    entries = [
        make_entry(s, 2, stroke=stroke)
        for s, strokes in strokes_by_swimmer.items()
        for stroke in strokes
    ]
    all_rounders_df = participation.get_all_rounder_results(
        create_results_df(spark, [*entries, make_entry("a", 3)])
    )
    assert collect_sorted_rows(all_rounders_df, "source_row") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_outliers_are_strictly_below_half_or_above_twice_the_lower_median(spark):
    entries = [
        make_entry("a", time=time) for time in (0.0, 15.0, 30.0, 40.0, 60.0, 60.01)
    ]
    outliers_df = find_time_outliers(create_results_df(spark, entries))
    assert [row[4:] for row in collect_sorted_rows(outliers_df)] == [
        (0.0, 30.0, 6, "too_fast"),
        (60.01, 30.0, 6, "too_slow"),
    ]


def test_place_conflicts_ignore_tied_times_and_places(spark, many_partitions):
    swims = [("1st", 32.0), ("2nd", 32.0), ("2nd", 31.0), ("8th", 30.0), ("DSQ", 10.0)]
    entries = [
        make_entry(f"s{n}", time=time, result=place)
        for n, (place, time) in enumerate(swims)
    ]
    conflicts_df = find_place_conflicts(create_results_df(spark, entries))
    assert [row[3:] for row in collect_sorted_rows(conflicts_df)] == [
        (1, 32.0, 2, 30.0),
        (2, 32.0, 1, 30.0),
        (2, 31.0, 1, 30.0),
    ]


def test_duplicate_registrations_differ_by_at_most_one_code_point(spark):
    names = {"a": "Zoë", "b": " zoë", "c": "Zo😀", "d": "Zëo", "e": "Zooë"}
    birth_date = date(2012, 1, 1)
    swimmers = [
        (swimmer_id, name, "Lake", birth_date, 13, "F", "girls")
        for swimmer_id, name in names.items()
    ]
    swimmers.append(("namesake", "Zoë", "Lake", date(2012, 1, 2), 13, "F", "girls"))
    pairs_df = find_likely_duplicates(create_df(spark, "swimmers", swimmers))
    assert [row[:3] for row in collect_sorted_rows(pairs_df)] == [
        *(("a", "b", 0), ("a", "c", 1), ("a", "e", 1)),
        *(("b", "c", 1), ("b", "e", 1)),
    ]


def test_guest_id_does_not_merge_connected_components(spark):
    races = [
        ("b", "c", GUEST_ID),
        ("c", "a"),
        ("a", "d"),
        ("x", "y", GUEST_ID),
        ("z", GUEST_ID),
    ]
    entries = [
        make_entry(s, race_id=f"rc{n}")
        for n, swimmers in enumerate(races)
        for s in swimmers
    ]
    assert collect_sorted_rows(
        rivals.find_swimmer_components(create_results_df(spark, entries))
    ) == [
        *((swimmer, "a", 4) for swimmer in "abcd"),
        (GUEST_ID, GUEST_ID, 1),
        *((swimmer, "x", 2) for swimmer in "xy"),
        ("z", "z", 1),
    ]


def test_connected_components_match_union_find_reference(league_results):
    entries = collect_sorted_rows(league_results.select("race_id", "swimmer_id"))
    components = {swimmer: {swimmer} for _, swimmer in entries}
    first_swimmer_by_race = {}
    for race, swimmer in entries:
        if swimmer != GUEST_ID:
            pair = (
                components[swimmer],
                components[first_swimmer_by_race.setdefault(race, swimmer)],
            )
            smaller, larger = sorted(pair, key=len)
            if smaller is not larger:
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))

    expected = sorted(
        (swimmer, min(component), len(component))
        for swimmer, component in components.items()
    )
    assert (
        collect_sorted_rows(rivals.find_swimmer_components(league_results)) == expected
    )


def test_heats_are_seeded_by_earlier_times_only(spark, many_partitions):
    nominees_df = create_results_df(
        spark, [make_entry(swimmer, week=2) for swimmer in "abcdefghi"]
    )
    swims = [
        make_entry("i", 1, 31.0),
        make_entry("h", 1, 30.0),
        make_entry("a", 2, 20.0),
        make_entry("b", 1, 0.0),
    ]
    start_lists_df = build_start_lists(
        nominees_df.withColumn("meet_event_id", F.lit("me")),
        create_results_df(spark, swims),
    )
    seeds = {row[1]: row[3:] for row in collect_sorted_rows(start_lists_df)}

    assert [seeds[swimmer] for swimmer in "hia"] == [
        (30.0, 1, 4),
        (31.0, 1, 5),
        (None, 1, 3),
    ]
    assert seeds["g"] == (None, 2, 4)
    assert len({seed[1:] for seed in seeds.values()}) == 9
