"""Catalog of the six reporting views, keyed by the names used in SQL queries and dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tumbleturn.sources.tables import Season
from tumbleturn.views.dimensions import build_swimmer_dim
from tumbleturn.views.nominations import build_nomination_audit
from tumbleturn.views.results import (
    build_race_results,
    build_results_without_swimmer_details,
    build_weekly_trends,
)
from tumbleturn.views.totals import build_coach_scorecard, season_points


def build_season_views(
    season: Season, results: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all views for a season, reusing materialised race ``results`` if provided."""
    entries = (
        build_results_without_swimmer_details(season) if results is None else results
    )
    results = build_race_results(season) if results is None else results
    swimmers = build_swimmer_dim(season)
    return {
        "v_race_results": results,
        "v_swimmer_dim": swimmers,
        "v_season_points": season_points(entries, swimmers, season.scope),
        "v_weekly_trends": build_weekly_trends(results, season.scope),
        "v_coach_scorecard": build_coach_scorecard(results, season.scope),
        "v_nomination_audit": build_nomination_audit(season),
    }


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any view with the same name."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
