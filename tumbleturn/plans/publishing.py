"""Publish the six views for SQL users and external tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.operators.frames import union_all
from tumbleturn.plans.warehouse import WORKBOOK_VALIDATIONS, Warehouse
from tumbleturn.sources.releases import (
    COMPRESSION_OPTIONS,
    Release,
    get_current_release,
    create_overwrite_draft,
    publish,
)
from tumbleturn.sources.tables import Season
from tumbleturn.views.catalog import register_views, build_season_views
from tumbleturn.views.results import build_race_results

# Default ad hoc query: total entries, out-of-division entries and points by age group and stroke.
ENTRIES_BY_AGE_GROUP = """
    SELECT own.division_label, entry.stroke_type, count(*) AS entries,
           count_if(entry.division_id <> own.division_id) AS as_visitor, sum(entry.points) AS points
    FROM v_race_results entry
    JOIN v_swimmer_dim own USING (swimmer_id)
    GROUP BY ALL
"""


def export_views(
    spark: SparkSession, season: Season, views_dir: str | None = None
) -> Release:
    """Export each view as Parquet to a subfolder named after it, computing race results once."""
    draft = create_overwrite_draft(spark, views_dir)
    results_df = draft.write(
        "v_race_results",
        build_race_results(season, by_division=True),
        **COMPRESSION_OPTIONS,
    )
    views = build_season_views(season, results_df)
    draft.write_all(
        {name: view_df for name, view_df in views.items() if name not in draft},
        **COMPRESSION_OPTIONS,
    )
    return draft.export()


def attach_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the SQL views from exported views, a warehouse or a season's tables."""
    release = get_current_release(spark, folder)
    if "v_race_results" in release:
        views = {name: release.read(name) for name in release.data_sets}
    elif WORKBOOK_VALIDATIONS.name in release:
        views = build_season_views(Warehouse(release).season())
    else:
        views = build_season_views(Season.from_folder(spark, folder))
    register_views(views)
    return list(views)


def publish_views(
    spark: SparkSession, tables_dir: str, views_dir: str | None = None
) -> DataFrame:
    """Export and register the six views, and return control totals for the published data."""
    return _attach_and_summarise_views(
        export_views(spark, Season.from_folder(spark, tables_dir), views_dir)
    )


def export_warehouse(
    spark: SparkSession, warehouse_dir: str, export_dir: str
) -> DataFrame:
    """Refresh the six views for all clubs at ``EXPORT_DIR/VIEW``, and return their control totals.

    The paths are stable, so dashboard tools pick up each new load without reconfiguration.
    """
    season = Warehouse.open(spark, warehouse_dir).season()
    return _attach_and_summarise_views(
        export_views(spark, season, export_dir), season.scope
    )


def adhoc_view_sql(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    statement: str = ENTRIES_BY_AGE_GROUP,
) -> DataFrame:
    """Run an ad hoc query against the views in ``folder`` and publish the output as ``result``.

    The statement is wrapped in a subquery, so commands like ``DROP`` or ``INSERT`` fail to parse.
    """
    attach_views(spark, folder)
    result_df = spark.sql(f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)")
    return publish(spark, out_dir, {"result": result_df}).read("result")


def _attach_and_summarise_views(
    release: Release, scope: Sequence[str] = ()
) -> DataFrame:
    view_names = attach_views(release.spark, release.root)
    return union_all(
        _control_totals(name, release.spark.table(name), scope) for name in view_names
    )


def _control_totals(
    view_name: str, view_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    null_long = F.lit(None).cast("long")
    swimmer_count = (
        F.count_distinct(*scope, "swimmer_id")
        if "swimmer_id" in view_df.columns
        else null_long
    )
    points_cols = [
        column for column in ("points", "total_points") if column in view_df.columns
    ]
    total_points = F.zeroifnull(F.sum(points_cols[0])) if points_cols else null_long
    return view_df.agg(
        F.lit(view_name).alias("view_name"),
        F.count("*").alias("row_count"),
        swimmer_count.alias("swimmers"),
        total_points.alias("points"),
    )
