"""Test the models against reference implementations and on held-out weeks."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_entry, create_results_df
from tests.support.comparing import assert_same_result, collect_sorted_rows
from tumbleturn import Season
from tumbleturn.analytics.rivals import compute_head_to_head_records
from tumbleturn.models import (
    pool_speed,
    risk_forecast,
    strength,
    stroke_profiles,
    time_forecast,
)
from tumbleturn.models.stroke_profiles import PROFILE_STROKES
from tumbleturn.sources.releases import get_current_release
from tumbleturn.views.dimensions import build_race_dim
from tumbleturn.views.results import filter_valid_swims


def area_under_roc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def override_last_week(results, column, value):
    return results.withColumn(
        column, F.when(F.col("week") == 4, value).otherwise(F.col(column))
    )


def test_strengths_match_reference_implementation(odd_results):
    races = defaultdict(list)
    for race, *swim in collect_sorted_rows(
        filter_valid_swims(odd_results), "race_id", "swimmer_id", "time_seconds"
    ):
        races[race].append(swim)
    opponents, wins = defaultdict(list), Counter()
    for swims in races.values():
        for (swimmer, time), (opponent, opponent_time) in permutations(swims, 2):
            opponents[swimmer].append(opponent)
            wins[swimmer] += 0.5 if time == opponent_time else time < opponent_time
    ratings = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        opponent_terms = {
            s: sum(1 / (ratings[s] + ratings[o]) for o in opponents[s]) for s in ratings
        }
        ratings = {
            s: (wins[s] + 1) / (2 / (ratings[s] + 1) + opponent_terms[s])
            for s in ratings
        }

    assert collect_sorted_rows(
        strength.fit_strengths(compute_head_to_head_records(odd_results))
    ) == [
        (
            swimmer,
            len(opponents[swimmer]),
            wins[swimmer],
            pytest.approx(ratings[swimmer], rel=1e-9),
        )
        for swimmer in sorted(ratings)
    ]


@pytest.mark.parametrize("league", ["odd_results", "league_results"])
def test_pool_factors_match_closed_form_ridge_solution(request, league):
    results = request.getfixturevalue(league)
    swims = filter_valid_swims(results).toArrow().to_pandas()
    log_time = np.log(swims.time_seconds)
    group_means = log_time.groupby(
        [swims.event_type_id, swims.division_label]
    ).transform("mean")
    pool_index, pools = pd.factorize(swims.pool_location, sort=True)
    effect_indices = (pool_index, len(pools) + pd.factorize(swims.swimmer_id)[0])
    normal_matrix = 5 * np.eye(effect_indices[1].max() + 1)
    rhs = np.zeros(effect_indices[1].max() + 1)
    for row in effect_indices:
        np.add.at(rhs, row, log_time - group_means)
        for column in effect_indices:
            np.add.at(normal_matrix, (row, column), 1)
    factors = np.exp(np.linalg.solve(normal_matrix, rhs))

    assert collect_sorted_rows(pool_speed.fit_pool_effects(results)) == [
        (pool, (pool_index == index).sum(), pytest.approx(factors[index], rel=2e-4))
        for index, pool in enumerate(pools)
    ]


def test_time_forecast_outperforms_group_median_baseline(league_results):
    forecast = time_forecast.forecast_times(league_results)
    group_cols = ["event_type_id", "division_label"]
    swims = filter_valid_swims(league_results).toArrow().to_pandas()
    medians = (
        swims[swims.week < 4]
        .groupby(group_cols)
        .time_seconds.median()
        .rename("baseline")
    )
    holdout = swims.merge(forecast.predictions.toArrow().to_pandas()).join(
        medians, on=group_cols
    )
    model_error = (
        (holdout.predicted_seconds / holdout.actual_seconds - 1).abs().median()
    )
    baseline_error = (holdout.baseline / holdout.actual_seconds - 1).abs().median()

    assert sorted(holdout.source_row) == sorted(swims[swims.week == 4].source_row)
    assert model_error <= 0.7 * baseline_error
    assert forecast.metrics.first()[1:] == pytest.approx(
        (model_error, baseline_error), rel=0.05
    )


def test_time_forecast_has_no_holdout_leakage(odd_results):
    original_df, perturbed_df = (
        time_forecast.forecast_times(results).predictions.drop("actual_seconds")
        for results in (
            odd_results,
            override_last_week(filter_valid_swims(odd_results), "time_seconds", 99.0),
        )
    )
    assert_same_result(perturbed_df, original_df)


def test_time_forecast_handles_unseen_swimmers_divisions_and_strokes(spark):
    entries = [
        make_entry("a", 1, 30.0),
        make_entry("new swimmer", 2),
        make_entry("new age group", 2, division_label="9F"),
        make_entry("a", 2, stroke="medley"),
    ]
    predictions = time_forecast.forecast_times(
        create_results_df(spark, entries)
    ).predictions
    assert collect_sorted_rows(predictions, "predicted_seconds") == [(30.0,)] * 3


def test_forecasts_are_empty_for_single_week(spark):
    results = create_results_df(spark, [make_entry("a"), make_entry("b", result="DNF")])
    assert time_forecast.forecast_times(results).predictions.collect() == []
    assert risk_forecast.forecast_failures(results).predictions.collect() == []


def test_failure_forecast_meets_auc_and_calibration_thresholds(league_results):
    forecast = risk_forecast.forecast_failures(league_results)
    scored = forecast.predictions.toArrow().to_pandas()
    auc = area_under_roc(scored.failed, scored.probability)

    assert len(scored) == league_results.where("week = 4").count()
    assert auc >= 0.68
    assert abs(scored.probability.mean() - scored.failed.mean()) <= 0.02
    assert forecast.metrics.first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_failure_forecast_has_no_holdout_leakage(odd_results):
    original, perturbed = (
        [
            row[-1]
            for row in collect_sorted_rows(
                risk_forecast.forecast_failures(results).predictions
            )
        ]
        for results in (
            odd_results,
            override_last_week(odd_results, "position_result", "DSQ"),
        )
    )
    assert perturbed == pytest.approx(original, rel=1e-6)


def test_failure_probability_is_zero_without_training_failures(spark):
    results = create_results_df(
        spark, [make_entry("a", 1), make_entry("a", 2, result="DSQ")]
    )
    predictions = risk_forecast.forecast_failures(results).predictions
    assert collect_sorted_rows(predictions, "failed", "probability") == [(True, 0.0)]


def test_no_show_forecast_meets_auc_and_calibration_thresholds(
    spark, data_dir, tmp_path
):
    predictions = risk_forecast.no_show_forecast(
        spark, str(data_dir / "sf0.01"), str(tmp_path)
    )
    scored = predictions.toArrow().to_pandas()
    auc = area_under_roc(scored.no_show, scored.probability)
    metrics = get_current_release(spark, str(tmp_path)).read("metrics").first()

    assert auc >= 0.57
    assert abs(scored.probability.mean() - scored.no_show.mean()) <= 0.05
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_no_show_forecast_has_no_holdout_leakage(spark, data_dir):
    season = Season.from_folder(spark, str(data_dir / "sf0.001"))
    holdout_races = build_race_dim(season).where("week = 4")
    lanes = season["race_lanes"].join(holdout_races, "race_id", "left_anti")
    original, perturbed = (
        risk_forecast.forecast_no_shows(tables).predictions.toArrow()
        for tables in (season, season.replacing(race_lanes=lanes))
    )
    assert collect_sorted_rows(perturbed, "no_show") != collect_sorted_rows(
        original, "no_show"
    )
    before, after = (
        collect_sorted_rows(table.drop_columns("no_show"))
        for table in (original, perturbed)
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=1e-6
    )


def test_stroke_profiles_are_centred_and_clipped(spark):
    times = {
        "even": (30.0, 30.0, 30.0, 30.0 * math.exp(0.2)),
        "typo": (3000.0, 30.0, 30.0, 30.0),
    }
    entries = [
        make_entry(swimmer, time=time, stroke=stroke)
        for swimmer, best_times in times.items()
        for stroke, time in zip(PROFILE_STROKES, best_times, strict=True)
    ]
    results = create_results_df(
        spark, [*entries, make_entry("even", time=99.0), make_entry("one stroke")]
    )
    balanced, outlier = collect_sorted_rows(
        stroke_profiles.cluster_profiles(stroke_profiles.build_stroke_profiles(results))
    )

    assert balanced[1:5] == pytest.approx((-0.05, -0.05, -0.05, 0.15))
    assert outlier[1:5] == (0.3, -0.3, -0.3, -0.3)
    assert balanced[5] != outlier[5]


def test_four_clusters_explain_at_least_half_the_variance(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.01")
    out_dir = str(tmp_path)
    assignments = stroke_profiles.stroke_profile_clusters(
        spark, tables_dir, out_dir
    ).toPandas()
    profiles = assignments[list(PROFILE_STROKES)]
    residuals = profiles - profiles.groupby(assignments.cluster_id).transform("mean")
    clusters = get_current_release(spark, out_dir).read("clusters")

    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2
    assert dict(collect_sorted_rows(clusters, "cluster_id", "swimmers")) == Counter(
        assignments.cluster_id
    )


def test_strengths_are_independent_of_tile_and_block_size(
    odd_results, monkeypatch, configure
):
    records = compute_head_to_head_records(odd_results)
    expected = collect_sorted_rows(strength.fit_strengths(records, iterations=2))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(strength, "TILE_PAIRS", 20)
    monkeypatch.setattr(strength, "BLOCK_BITS", 2)
    assert collect_sorted_rows(strength.fit_strengths(records, iterations=2)) == [
        (*totals, pytest.approx(rating, rel=1e-12)) for *totals, rating in expected
    ]
