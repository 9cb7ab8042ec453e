"""Season totals per swimmer and per coached division."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.numbers import percentage, rounded_ratio
from tumbleturn.functions.outcomes import entry_metrics, sum_entry_metrics
from tumbleturn.operators.grouping import repartition_by_size
from tumbleturn.sources.tables import Season
from tumbleturn.views.dimensions import build_swimmer_dim
from tumbleturn.views.results import (
    RESULT_COLUMNS,
    build_race_results,
    build_results_without_swimmer_details,
)


def season_points(
    results: DataFrame, swimmers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate totals for every swimmer in the dimension, attributed to their home division.

    A swimmer who never raced has null ``races_completed`` and 0 in the other totals.
    """
    key = [*scope, "swimmer_id"]
    totals = results.groupBy(key).agg(
        *sum_entry_metrics(
            "races_entered", "races_completed", "total_points", "wins", "dnf_dsq"
        )
    )
    return (
        swimmers.select(
            *key, "swimmer_name", "division_id", "division_label", "coach_name"
        )
        .join(totals, key, "left")
        .fillna(0, ["races_entered", "total_points", "wins", "dnf_dsq"])
    )


def build_coach_scorecard(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate KPIs over each division's races, including visiting swimmers.

    ``total_points`` is null if none of the division's entries has a result.
    """
    division_columns = [*scope, "division_id", "division_label", "coach_name"]
    metrics = entry_metrics() | {"total_points": F.col("points")}
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    entries = results.withColumns(metrics).select(
        *division_columns, "swimmer_id", *metrics
    )
    totals = (
        repartition_by_size(entries, *scope, "division_id", "swimmer_id")
        .groupBy(*division_columns, "swimmer_id")
        .agg(*sum_exprs)
        .groupBy(division_columns)
        .agg(F.count("swimmer_id").alias("swimmer_count"), *sum_exprs)
    )
    return totals.select(
        *scope,
        "coach_name",
        "division_id",
        "division_label",
        "swimmer_count",
        "races_entered",
        "races_completed",
        "total_points",
        rounded_ratio("total_points", "swimmer_count").alias("points_per_swimmer"),
        "wins",
        "dnf_dsq",
        percentage("dnf_dsq", "races_entered").alias("dnf_dsq_rate_pct"),
    )


def v_season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return season totals for every swimmer, including those who never raced."""
    season = Season.from_folder(spark, tables_dir)
    return season_points(
        build_results_without_swimmer_details(season), build_swimmer_dim(season)
    )


def v_coach_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return KPIs per coach and division, normalised for comparison across division sizes."""
    season = Season.from_folder(spark, tables_dir)
    columns = [name for name in RESULT_COLUMNS if name != "race_lane_id"]
    return build_coach_scorecard(build_race_results(season, columns, by_division=True))
