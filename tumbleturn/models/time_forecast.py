"""Predict swim times."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.models.holdout import Forecast, hold_out_latest_week
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import materialise
from tumbleturn.views.results import v_race_results, filter_valid_swims

_GROUP_KEYS = ("event_type_id", "division_label")

# Times below half or above twice the group median are treated as typos and excluded from the fit.
_MAX_LOG_DEVIATION = math.log(2)

# Pseudo-counts, in swims, that shrink swimmer ability and event-specific talent toward zero.
_ABILITY_PRIOR = 0.5
_TALENT_PRIOR = 0.3


def forecast_times(results: DataFrame) -> Forecast:
    """Predict the time of each swim in the latest week.

    Log time is modelled as the median for the event type and age group, plus a swimmer effect
    (ability), a swimmer-by-event-type effect (talent) and a league-wide weekly trend. Estimates
    from few swims are shrunk toward the median, and new swimmers fall back to it entirely.
    """
    columns = ["source_row", "swimmer_id", *_GROUP_KEYS, "week", "time_seconds"]
    swims = hold_out_latest_week(filter_valid_swims(results).select(columns))
    train_df = swims.filter("NOT held_out")
    test_df = swims.filter("held_out")
    medians = materialise(
        train_df.groupBy(*_GROUP_KEYS).agg(
            _approx_median("time_seconds").alias("baseline")
        )
    )
    swimmer_form = materialise(
        _compute_swimmer_form(lookup(train_df, medians, _GROUP_KEYS))
    )
    abilities = swimmer_form.groupBy("swimmer_id").agg(
        (F.sum("deviation") / (F.sum("swims") + _ABILITY_PRIOR)).alias("ability")
    )
    weekly_slope = swimmer_form.selectExpr(
        "try_divide(sum(joint_spread), sum(week_spread))"
    ).scalar()
    # Fallback baselines for age groups or event types missing from the training data.
    event_means = medians.groupBy("event_type_id").agg(
        F.avg("baseline").alias("event_mean")
    )
    league_mean = medians.agg(F.avg("baseline")).scalar()

    test_df = lookup(test_df, medians, _GROUP_KEYS, "left")
    test_df = lookup(test_df, event_means, ["event_type_id"], "left")
    test_df = lookup(test_df, swimmer_form, ["swimmer_id", "event_type_id"], "left")
    test_df = lookup(test_df, abilities, ["swimmer_id"], "left")
    talent = F.expr("deviation - swims * ability") / (F.col("swims") + _TALENT_PRIOR)
    trend = weekly_slope * F.expr("week - mean_week")
    log_offset = F.zeroifnull("ability") + F.zeroifnull(talent) + F.zeroifnull(trend)
    base_time = F.coalesce("baseline", "event_mean", league_mean)
    predictions = materialise(
        test_df.select(
            "source_row",
            "swimmer_id",
            "event_type_id",
            F.col("time_seconds").alias("actual_seconds"),
            (base_time * F.exp(log_offset)).alias("predicted_seconds"),
            "baseline",
        )
    )
    return Forecast(predictions.drop("baseline"), _compute_error_metrics(predictions))


def time_forecast(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the latest week's times from earlier weeks and publish them with error metrics."""
    return forecast_times(v_race_results(spark, tables_dir)).publish(out_dir)


def _approx_median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, accuracy=1000)


def _compute_swimmer_form(swims: DataFrame) -> DataFrame:
    """Aggregate log deviation from the median and weekly trend terms per swimmer and event type."""
    return (
        swims.withColumn("deviation", F.expr("ln(time_seconds) - ln(baseline)"))
        .filter(F.abs("deviation") < _MAX_LOG_DEVIATION)
        .groupBy("swimmer_id", "event_type_id")
        .agg(
            F.count("*").alias("swims"),
            F.sum("deviation").alias("deviation"),
            F.avg("week").alias("mean_week"),
            F.regr_sxy("deviation", "week").alias("joint_spread"),
            F.regr_sxx("deviation", "week").alias("week_spread"),
        )
    )


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and of the group-median baseline."""
    return predictions.filter("baseline IS NOT NULL").agg(
        F.count("*").alias("swims_compared"),
        _approx_median(F.expr("abs(predicted_seconds / actual_seconds - 1)")).alias(
            "model_error"
        ),
        _approx_median(F.expr("abs(baseline / actual_seconds - 1)")).alias(
            "baseline_error"
        ),
    )
