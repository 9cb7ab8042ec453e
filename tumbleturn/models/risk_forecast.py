"""Predict no-shows and failed swims using logistic regression on historical rates."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import clean_nominations
from tumbleturn.functions.outcomes import is_failure
from tumbleturn.models.holdout import Forecast, hold_out_latest_week
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.nominations import NO_SHOW, UNANNOUNCED, build_audit_pairs
from tumbleturn.views.results import v_race_results

# Pseudo-count of positives that smooths each group's rate toward the league-wide rate.
_PRIOR_POSITIVES = 1.5

# Nomination lead time is capped at this many days.
_MAX_LEAD_DAYS = 28


def forecast_outcome(
    df: DataFrame,
    outcome: str,
    keep: Sequence[str],
    histories: Sequence[str],
    measures: Mapping[str, Column],
) -> Forecast:
    """Predict the ``probability`` of a boolean ``outcome`` for each row in the latest week.

    Features are the ``measures`` plus a target encoding of each column in ``histories``, based on
    historical outcome rates. The ``keep`` columns are passed through to the predictions.
    """
    feature_cols = [*measures, *(f"{column}_history" for column in histories)]
    input_cols = dict.fromkeys([*keep, *histories, *measures, "week", outcome])
    df = hold_out_latest_week(df.withColumns(dict(measures)).select(*input_cols))
    df = df.withColumn(
        "label", F.when(~F.col("held_out"), F.col(outcome).cast("double"))
    )
    base_rate = df.agg(F.avg("label")).first()[0] or 0.0

    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        features_df = df
        for column in histories:
            features_df = lookup(
                features_df, _history(df, column, base_rate), [column, "week"]
            )
        df = materialise(features_df)
        probability = _fit_logistic_regression(df.filter("NOT held_out"), feature_cols)
    predictions = df.filter("held_out").select(
        *keep, outcome, probability.alias("probability")
    )
    return Forecast(predictions, evaluate_predictions(predictions, outcome))


def evaluate_predictions(predictions: DataFrame, outcome: str) -> DataFrame:
    """Return one row with the ROC AUC (ties count half) and predicted and actual positive rates.

    Probabilities are rounded to five decimal places, so at most 100,001 rows are sorted.
    """
    buckets = predictions.groupBy(F.round("probability", 5).alias("level")).agg(
        F.count_if(outcome).cast("double").alias("hits"),
        F.count_if(~F.col(outcome)).cast("double").alias("misses"),
        F.sum("probability").alias("expected"),
    )
    cumulative_negatives = F.sum("misses").over(Window.orderBy("level"))
    return buckets.withColumn(
        "outranked", cumulative_negatives - F.col("misses") / 2
    ).selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(expected) / sum(hits + misses) AS predicted_share",
        "sum(hits) / sum(hits + misses) AS true_share",
    )


def forecast_no_shows(season: Season) -> Forecast:
    """Predict no-shows from swimmer history, event type history and nomination lead time."""
    join_keys = ["swimmer_id", "meet_event_id"]
    nomination_dates = clean_nominations(season["nominations"]).select(
        *join_keys, "date_nominated"
    )
    nominations = (
        build_audit_pairs(season)
        .filter(F.col("status") != UNANNOUNCED)
        .join(nomination_dates, join_keys)
        .withColumn("no_show", F.col("status") == NO_SHOW)
    )
    lead_days = F.greatest(F.datediff("meet_date", "date_nominated"), F.lit(0))
    measures = {
        "lead_days": F.least(lead_days, F.lit(_MAX_LEAD_DAYS)),
        "undated": F.isnull("date_nominated").cast("int"),
    }
    return forecast_outcome(
        nominations, "no_show", join_keys, ["swimmer_id", "event_type_id"], measures
    )


def forecast_failures(results: DataFrame) -> Forecast:
    """Predict DNF and DSQ from age and historical failure rates by swimmer, stroke and coach."""
    return forecast_outcome(
        results.withColumn("failed", is_failure()),
        outcome="failed",
        keep=["source_row", "swimmer_id", "stroke_type"],
        histories=["swimmer_id", "stroke_type", "coach_id"],
        measures={"age": F.col("swimmer_age")},
    )


def no_show_forecast(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict and publish no-show probabilities for the latest week's nominations."""
    return forecast_no_shows(Season.from_folder(spark, tables_dir)).publish(out_dir)


def dnf_risk_forecast(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict and publish DNF/DSQ probabilities for the latest week's entries."""
    return forecast_failures(v_race_results(spark, tables_dir)).publish(out_dir)


def _history(df: DataFrame, column: str, base_rate: float) -> DataFrame:
    """Target-encode ``column`` per week as the smoothed log ratio of actual to expected positives.

    Only the other training weeks are counted, which prevents target leakage.
    """
    weekly_totals = df.groupBy(column, "week").agg(
        F.zeroifnull(F.sum("label")).alias("hits"),
        (F.count("label") * base_rate).alias("expected"),
    )
    observed, expected = (
        F.sum(name).over(Window.partitionBy(column)) - F.col(name) + _PRIOR_POSITIVES
        for name in ("hits", "expected")
    )
    return weekly_totals.select(
        column, "week", F.log(observed / expected).alias(f"{column}_history")
    )


def _fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    # Round features to one decimal and merge duplicates into weighted rows to speed up the solver.
    binned_features = [
        (F.rint(F.col(name) * 10) / 10).alias(name) for name in feature_cols
    ]
    weighted_df = materialise(train_df.groupBy("label", *binned_features).count())
    assembled_df = weighted_df.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        assembled_df
    )
    coefficients = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * coef for name, coef in coefficients), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
