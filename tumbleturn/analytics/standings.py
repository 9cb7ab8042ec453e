"""Rankings of swimmers within divisions and of divisions across the league."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.functions.outcomes import sum_entry_metrics
from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ranking import (
    filter_top_ranks,
    value_positions,
    with_dense_rank,
)
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.dimensions import build_swimmer_dim
from tumbleturn.views.results import build_race_results, v_race_results
from tumbleturn.views.totals import v_coach_scorecard, v_season_points

# Rank within a division by points, with wins as the tiebreaker.
_SCORE_COLUMNS = ("total_points", "wins")

_LEADERBOARD_COLUMNS = (
    "division_id",
    "division_label",
    "division_rank",
    "swimmer_id",
    "swimmer_name",
    "coach_name",
    "races_completed",
    "total_points",
    "wins",
)


def build_leaderboard(season_points: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Assign each swimmer with points a dense rank within their own division."""
    scorers = materialise(
        season_points.filter("total_points > 0").drop("races_entered", "dnf_dsq")
    )
    ranked = with_dense_rank(
        scorers, [*scope, "division_id"], _SCORE_COLUMNS, "division_rank"
    )
    return ranked.select(*scope, *_LEADERBOARD_COLUMNS)


def get_podium(season_points: DataFrame, ranks: int = 3) -> DataFrame:
    """Return the top ``ranks`` ranks of each division's leaderboard, including ties."""
    scorers = season_points.filter("total_points > 0")
    ranked = filter_top_ranks(
        scorers, ["division_id"], _SCORE_COLUMNS, ranks, "division_rank"
    )
    return ranked.select(*_LEADERBOARD_COLUMNS)


def rank_coaches(scorecard: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rank all divisions by rounded points per swimmer, with gaps after ties and nulls last."""
    columns = [
        "coach_name",
        "division_id",
        "division_label",
        "swimmer_count",
        "total_points",
        "points_per_swimmer",
        "wins",
        "dnf_dsq_rate_pct",
    ]
    sort_key = F.expr("coalesce(-points_per_swimmer, double('Infinity'))")
    divisions = materialise(scorecard.select(*scope, *columns)).withColumn(
        "sort_value", sort_key
    )
    positions = value_positions(divisions, scope, "sort_value")
    ranked = lookup(divisions, positions, [*scope, "sort_value"])
    return ranked.select(*scope, F.col("first_position").alias("points_rank"), *columns)


def get_top_performers(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the swimmers with the most points per race division and week, including ties."""
    weekly_totals = results.groupBy(
        *scope, "division_id", "division_label", "week", "swimmer_id", "swimmer_name"
    ).agg(F.sum("points").alias("weekly_points"))
    partition_key = [*scope, "division_id", "week"]
    return filter_top_ranks(
        weekly_totals, partition_key, ["weekly_points"], 1, "rank"
    ).drop("rank")


def compute_weekly_standings(results: DataFrame, swimmers: DataFrame) -> DataFrame:
    """Compute each swimmer's points and rank in their own division per week, from their first."""
    weekly_totals = materialise(
        results.groupBy("swimmer_id", "week").agg(*sum_entry_metrics(*_SCORE_COLUMNS))
    )
    # Scalar subquery holding the season's week numbers (at most 52).
    season_weeks = weekly_totals.agg(F.collect_set("week")).scalar()
    zero_filled_weeks = (
        weekly_totals.groupBy("swimmer_id")
        .agg(F.min("week").alias("first_week"))
        .withColumn("season_weeks", season_weeks)
        .withColumn("week", F.explode("season_weeks"))
        .filter("week >= first_week")
        .selectExpr("swimmer_id", "week", "0L AS total_points", "0L AS wins")
    )
    swimmer_window = Window.partitionBy("swimmer_id").orderBy("week")
    running_totals = materialise(
        weekly_totals.unionByName(zero_filled_weeks)
        # Each swimmer now has at most two rows per week, so the aggregation, window and join can
        # share one shuffle.
        .repartition("swimmer_id")
        .groupBy("swimmer_id", "week")
        .agg(
            F.sum("total_points").alias("week_points"), F.sum("wins").alias("week_wins")
        )
        .withColumn("season_points", F.sum("week_points").over(swimmer_window))
        .withColumn("season_wins", F.sum("week_wins").over(swimmer_window))
        .join(swimmers.select("swimmer_id", "division_id"), "swimmer_id")
    )
    score_columns = ["season_points", "season_wins"]
    return with_dense_rank(
        running_totals, ["division_id", "week"], score_columns, "standing"
    ).select(
        "swimmer_id",
        "week",
        "division_id",
        "week_points",
        "season_points",
        "standing",
        (F.lag("standing").over(swimmer_window) - F.col("standing")).alias(
            "places_gained"
        ),
    )


def division_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every scoring swimmer within their division by season points, then wins."""
    return build_leaderboard(v_season_points(spark, tables_dir))


def division_top_n(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Return the swimmers in the top ``n`` ranks of each division."""
    return get_podium(v_season_points(spark, tables_dir), n)


def coach_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all coaches' divisions by points per swimmer."""
    return rank_coaches(v_coach_scorecard(spark, tables_dir))


def weekly_top_performer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest-scoring swimmers per division and week."""
    return get_top_performers(v_race_results(spark, tables_dir))


def weekly_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each division's standings after every week, with week-over-week rank changes."""
    season = Season.from_folder(spark, tables_dir)
    return compute_weekly_standings(
        build_race_results(season), build_swimmer_dim(season)
    )
