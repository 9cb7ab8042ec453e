"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support.comparing import collect_sorted_rows
from tumbleturn.analytics import sketches
from tumbleturn.sources.releases import get_current_release
from tumbleturn.views.results import filter_valid_swims


def test_percentiles_are_observed_times_within_rank_error(league_results):
    times_by_group = defaultdict(list)
    swims = filter_valid_swims(league_results).select(
        "event_type_id", "division_label", "time_seconds"
    )
    for event_type, division, time in collect_sorted_rows(swims):
        times_by_group[event_type, division].append(time)

    estimates = collect_sorted_rows(sketches.estimate_time_percentiles(league_results))
    assert len(estimates) == len(times_by_group)
    for event_type, division, count, *percentiles in estimates:
        group_times = times_by_group[event_type, division]
        assert count == len(group_times)
        for quantile, time in zip((0.1, 0.5, 0.9), percentiles, strict=True):
            ranks = range(
                bisect_left(group_times, time) + 1, bisect_right(group_times, time) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_span_estimates_count_distinct_swimmers_at_high_cardinality(spark):
    entries = spark.range(150_000).selectExpr(
        "'13M' AS division_label",
        "array(1, 2, 4)[int(id div 50000)] AS week",
        "string(id % 80000) AS swimmer_id",
    )
    spans = collect_sorted_rows(
        sketches.estimate_swimmers_per_span(
            sketches.build_weekly_swimmer_sketches(entries)
        )
    )
    assert [span[1:3] for span in spans] == [
        (1, 1),
        (1, 2),
        (1, 4),
        (2, 2),
        (2, 4),
        (4, 4),
    ]
    for *_, count, estimate in spans:
        assert abs(estimate / min(count, 80_000) - 1) <= 0.05


def test_span_estimates_are_reproducible_from_stored_sketches(
    spark, odd_dir, odd_results, tmp_path
):
    spans = collect_sorted_rows(
        sketches.approx_distinct_swimmers(spark, odd_dir, str(tmp_path))
    )
    stored_sketches = get_current_release(spark, str(tmp_path)).read("weekly_sketches")
    assert spans == collect_sorted_rows(
        sketches.estimate_swimmers_per_span(stored_sketches)
    )

    entries = collect_sorted_rows(odd_results, "division_label", "week", "swimmer_id")
    for division, first_week, last_week, count, estimate in spans:
        swimmers = [
            s
            for label, week, s in entries
            if label == division and first_week <= week <= last_week
        ]
        assert count == len(swimmers)
        assert abs(estimate - len(set(swimmers))) <= 2


def test_find_frequent_ids_returns_only_heavy_hitters(spark):
    df = spark.range(0, 220_000, numPartitions=16).selectExpr(
        """CASE WHEN id >= 200000 THEN NULL
                WHEN id % 4 = 1 THEN 'guest'
                WHEN id % 100 = 0 THEN 'one in a hundred'
                WHEN id % 204 = 2 THEN 'just too rare'
                ELSE string(id) END AS swimmer_id"""
    )
    frequent_ids = collect_sorted_rows(sketches.find_frequent_ids(df))
    assert [swimmer for swimmer, *_ in frequent_ids] == ["guest", "one in a hundred"]
    for (_, estimate, total), exact_count in zip(
        frequent_ids, (50_000, 2000), strict=True
    ):
        assert total == 200_000
        assert abs(estimate - exact_count) <= 0.005 * total
    assert sketches.find_frequent_ids(df.filter(F.isnull("swimmer_id"))).collect() == []


def test_guest_id_is_flagged_as_overused_in_both_tables(spark, data_dir):
    overused_df = sketches.approx_overused_ids(spark, str(data_dir / "sf0.01"))
    assert collect_sorted_rows(overused_df, "table_name", "swimmer_id") == [
        ("nominations", "swmr00"),
        ("race_lanes", "swmr00"),
    ]
