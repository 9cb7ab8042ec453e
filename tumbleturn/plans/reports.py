"""Scheduled reporting jobs: league-wide reports, per-club reports and the dashboard refresh."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.analytics import (
    best_times,
    dashboard,
    participation,
    progress,
    standings,
)
from tumbleturn.entities import WORKBOOK_KEY
from tumbleturn.functions.numbers import percentage
from tumbleturn.functions.outcomes import is_failure
from tumbleturn.operators.frames import row_counts, union_all
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.plans.warehouse import Warehouse, add_sheet_rows
from tumbleturn.scratch import COMPACT_WRITE_OPTIONS, materialise, scratch_scope
from tumbleturn.sources.releases import (
    COMPRESSION_OPTIONS,
    Draft,
    Release,
    create_overwrite_draft,
)
from tumbleturn.sources.tables import Season, read_table
from tumbleturn.views.catalog import build_season_views
from tumbleturn.views.results import RESULT_COLUMNS, build_race_results

# Race result columns that no report reads, pruned before the results are materialised.
_UNUSED_COLUMNS = ("race_lane_id", "race_id", "pool_location", "meet_id")

# For each report, the columns that identify a row within a club, followed by the primary metric.
_REPORT_KEYS_AND_METRIC = {
    "weekly_improvement": ("source_row", "improvement_seconds"),
    "division_leaderboard": ("swimmer_id", "division_rank"),
    "season_best_times": ("stroke_type", "division_id", "fastest_time"),
    "running_average": ("source_row", "running_avg_seconds"),
    "coach_ranking": ("division_id", "points_rank"),
    "nomination_reliability": ("nomination_no_show_rate_pct",),
    "full_attendance": ("division_id", "fully_committed_swimmers"),
    "weekly_top_performer": ("division_id", "week", "swimmer_id", "weekly_points"),
    "dnf_anomalies": ("swimmer_id", "division_label", "season_avg_pct"),
    "lane_utilisation": ("event_description", "stroke_type", "utilisation_pct"),
    "personal_best_weeks": ("pb_week", "swimmers_with_pb_this_week"),
    "multi_stroke_tracker": ("source_row", "points"),
}


@dataclass(frozen=True)
class ReportParameters:
    """Filters and thresholds for the season reports."""

    stroke: str = "freestyle"
    improvements_listed: int = 15
    season_weeks: int = 4
    min_races: int = 3
    tracked_week: int = 2
    tracked_age: int = 13
    tracked_gender: str = "M"
    tracked_strokes: tuple[str, ...] = participation.TRACKED_STROKES


def write_season_reports(
    spark: SparkSession,
    season: Season,
    out_dir: str | None = None,
    parameters: ReportParameters | None = None,
) -> Release:
    """Export the twelve reports to subfolders named after them, computing race results once.

    In a multi-club season, each club is analysed independently within the same Spark jobs.
    """
    params = parameters or ReportParameters()
    scope = season.scope
    tracker_args = (
        params.tracked_week,
        params.tracked_age,
        params.tracked_gender,
        params.tracked_strokes,
    )
    draft = create_overwrite_draft(spark, out_dir)
    with scratch_scope(spark):
        views = _build_views_on_materialised_results(season)
        results_df = views["v_race_results"]
        audit_df = views["v_nomination_audit"]
        report_builders = {
            "weekly_improvement": lambda: progress.get_top_improvements(
                results_df, params.stroke, params.improvements_listed, scope
            ),
            "division_leaderboard": lambda: standings.build_leaderboard(
                views["v_season_points"], scope
            ),
            "season_best_times": lambda: best_times.get_fastest_swims(
                results_df, scope
            ),
            "running_average": lambda: progress.compute_running_averages(
                results_df, params.stroke, scope
            ),
            "coach_ranking": lambda: standings.rank_coaches(
                views["v_coach_scorecard"], scope
            ),
            "nomination_reliability": lambda: _reliability_by_club(season, audit_df),
            "full_attendance": lambda: participation.build_attendance_lists(
                results_df, params.season_weeks, scope
            ),
            "weekly_top_performer": lambda: standings.get_top_performers(
                results_df, scope
            ),
            "dnf_anomalies": lambda: participation.find_high_failure_swimmers(
                results_df, params.min_races, scope
            ),
            "lane_utilisation": lambda: participation.compute_lane_fill_rates(
                season, by_race=True
            ),
            "personal_best_weeks": lambda: best_times.count_personal_bests_by_week(
                results_df, params.stroke, scope
            ),
            "multi_stroke_tracker": lambda: participation.get_all_rounder_results(
                results_df, *tracker_args, scope
            ),
        }
        _build_and_write(draft, report_builders)
    return draft.export()


def season_report_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    parameters: ReportParameters | None = None,
) -> DataFrame:
    """Write the twelve season reports, and return their row counts."""
    season = Season.from_folder(spark, tables_dir)
    return _count_report_rows(write_season_reports(spark, season, out_dir, parameters))


def club_report_run(
    spark: SparkSession,
    warehouse_dir: str,
    club_id: int,
    out_dir: str | None = None,
    parameters: ReportParameters | None = None,
) -> DataFrame:
    """Write the twelve season reports for one club in a warehouse, and return their row counts."""
    season = Warehouse.open(spark, warehouse_dir).season(club_id)
    return _count_report_rows(write_season_reports(spark, season, out_dir, parameters))


def warehouse_reports(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    parameters: ReportParameters | None = None,
) -> DataFrame:
    """Write the twelve season reports for every club in a warehouse in a single run.

    Returns an index of the written reports with each row's club, key and primary metric.
    """
    season = Warehouse.open(spark, warehouse_dir).season()
    release = write_season_reports(spark, season, out_dir, parameters)
    return union_all(
        release.read(name).select(
            *WORKBOOK_KEY,
            F.lit(name).alias("report"),
            F.concat_ws("|", *keys).alias("row_key"),
            F.col(metric_col).cast("double").alias("figure"),
        )
        for name, (*keys, metric_col) in _REPORT_KEYS_AND_METRIC.items()
    )


def club_season_reports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    parameters: ReportParameters | None = None,
) -> DataFrame:
    """Write the twelve reports for each club's latest valid workbook revision in ``sheet_rows``."""
    warehouse = add_sheet_rows(read_table(spark, tables_dir, "sheet_rows"))
    return warehouse_reports(spark, warehouse.release.root, out_dir, parameters)


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, dashboard_dir: str | None = None
) -> DataFrame:
    """Atomically replace the data for all four dashboard pages, and return the summary metrics."""
    draft = create_overwrite_draft(spark, dashboard_dir)
    with scratch_scope(spark):
        views = _build_views_on_materialised_results(
            Season.from_folder(spark, tables_dir)
        )
        results_df = views["v_race_results"]
        points_df = views["v_season_points"]
        audit_df = materialise(views["v_nomination_audit"], **COMPACT_WRITE_OPTIONS)
        page_builders = {
            "overview/season_overview": lambda: dashboard.summarise_divisions(
                points_df
            ),
            "trending/v_weekly_trends": lambda: views["v_weekly_trends"],
            "coach/coach_ranking": lambda: standings.rank_coaches(
                views["v_coach_scorecard"]
            ),
            "coach/dnf_rate_heatmap": lambda: dashboard.compute_failure_rates(
                results_df
            ),
            "data_quality/nomination_status_counts": lambda: dashboard.count_by_status(
                audit_df
            ),
            "data_quality/unnominated_entries": lambda: dashboard.filter_unnominated_entries(
                audit_df
            ),
        }
        _build_and_write(draft, page_builders)
        draft.write(
            "overview/headline_figures", _compute_summary_metrics(draft, results_df)
        )
    return draft.publish().read("overview/headline_figures")


def _reliability_by_club(season: Season, audit_df: DataFrame) -> DataFrame:
    """Compute nomination reliability per club, or league-wide if the season has no scope.

    A club with no nominations or race entries still gets a row, as in the league-wide report.
    """
    metrics_df = participation.compute_nomination_reliability(audit_df, season.scope)
    return (
        season["workbooks"].join(metrics_df, season.key(), "left")
        if season.scope
        else metrics_df
    )


def _count_report_rows(release: Release) -> DataFrame:
    reports = {name: release.read(name) for name in sorted(release.data_sets)}
    return row_counts(reports, "report", "row_count")


def _build_views_on_materialised_results(season: Season) -> dict[str, DataFrame]:
    required_cols = [name for name in RESULT_COLUMNS if name not in _UNUSED_COLUMNS]
    results_df = build_race_results(season, required_cols, by_division=True)
    return build_season_views(
        season, results=materialise(results_df, **COMPACT_WRITE_OPTIONS)
    )


def _build_and_write(
    draft: Draft, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build and write the reports concurrently, since building one can also trigger Spark jobs."""

    def write_report(name: str) -> None:
        draft.write(name, builders[name](), **COMPRESSION_OPTIONS)

    run_concurrently(
        draft.spark, {name: partial(write_report, name) for name in builders}
    )


def _compute_summary_metrics(release: Release, results_df: DataFrame) -> DataFrame:
    """Compute summary metrics, reading page totals from the written data so that they match it."""

    def aggregate_page(page: str, agg_expr: str) -> Column:
        return release.read(page).selectExpr(agg_expr).scalar()

    totals_df = results_df.agg(
        F.count("*").alias("entries"),
        F.zeroifnull(F.sum("points")).alias("total_points"),
        percentage(F.count_if(is_failure()), F.count("*")).alias("dnf_dsq_rate_pct"),
    )
    return totals_df.select(
        aggregate_page("overview/season_overview", "zeroifnull(sum(swimmers))").alias(
            "swimmers"
        ),
        aggregate_page("overview/season_overview", "count(*)").alias("divisions"),
        "*",
        aggregate_page("trending/v_weekly_trends", "count(*)").alias("timed_swims"),
        aggregate_page("data_quality/unnominated_entries", "count(*)").alias(
            "unnominated"
        ),
    )
