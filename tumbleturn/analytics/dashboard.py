"""Datasets used only by the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.analytics.standings import get_podium
from tumbleturn.functions.numbers import percentage
from tumbleturn.functions.outcomes import sum_entry_metrics
from tumbleturn.functions.text import collect_sorted_names
from tumbleturn.scratch import materialise
from tumbleturn.views.nominations import UNANNOUNCED, v_nomination_audit
from tumbleturn.views.results import v_race_results
from tumbleturn.views.totals import v_season_points


def summarise_divisions(season_points: DataFrame) -> DataFrame:
    """Aggregate swimmer counts, entries, points and winner names by registered division."""
    swimmer_points = materialise(season_points)
    totals = swimmer_points.groupBy("division_id", "division_label").agg(
        F.count("*").alias("swimmers"),
        F.sum("races_entered").alias("entries"),
        F.sum("total_points").alias("total_points"),
    )
    leaders = get_podium(swimmer_points, ranks=1).groupBy("division_id")
    winners = leaders.agg(collect_sorted_names("swimmer_name").alias("winners"))
    return totals.join(winners, "division_id", "left")


def compute_failure_rates(results: DataFrame) -> DataFrame:
    """Compute the percentage of entries ending in DNF or DSQ, by the race's coach and stroke."""
    return (
        results.groupBy("coach_id", "coach_name", "stroke_type")
        .agg(F.count("*").alias("entries"), *sum_entry_metrics("dnf_dsq"))
        .withColumn("dnf_dsq_rate_pct", percentage("dnf_dsq", "entries"))
    )


def count_by_status(audit: DataFrame) -> DataFrame:
    """Count nomination audit rows by status, omitting statuses with no rows."""
    return audit.groupBy("status").agg(F.count("*").alias("pairs"))


def filter_unnominated_entries(audit: DataFrame) -> DataFrame:
    """Return the audit rows for events raced without a nomination."""
    return audit.filter(F.col("status") == UNANNOUNCED).drop("status")


def season_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each division's swimmer count, entries, points and winners."""
    return summarise_divisions(v_season_points(spark, tables_dir))


def dnf_rate_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the DNF/DSQ rate for each coach's races, by stroke."""
    return compute_failure_rates(v_race_results(spark, tables_dir))


def nomination_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count swimmer-event pairs by nomination status."""
    return count_by_status(v_nomination_audit(spark, tables_dir))


def unnominated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the events each swimmer raced without a nomination."""
    return filter_unnominated_entries(v_nomination_audit(spark, tables_dir))
