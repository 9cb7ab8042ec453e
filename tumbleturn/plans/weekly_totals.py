"""Incremental weekly aggregation of season totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.outcomes import entry_metrics
from tumbleturn.operators.grouping import sum_by_swimmer
from tumbleturn.scratch import materialise
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import (
    Release,
    get_current_release,
    create_update_draft,
)
from tumbleturn.views.results import v_race_results

SEASON_TOTALS = KeyedTable(
    "season_totals",
    key=("swimmer_id",),
    schema=(
        "swimmer_id string, races_entered bigint, races_completed bigint, total_points bigint, "
        "wins bigint, last_week int"
    ),
)

_SUM_COLUMNS = ("races_entered", "races_completed", "total_points", "wins")


def add_weeks(results: DataFrame, store_dir: str) -> Release:
    """Add the completed weeks in the race ``results`` to the stored totals, one commit per week.

    Each commit also records its week, so already processed weeks are skipped and an interrupted
    run resumes after the last committed week.
    """
    release = get_current_release(results.sparkSession, store_dir)
    processed_weeks = release.notes.get("weeks", [])
    new_results = results.filter(
        ~F.col("week").isin(processed_weeks)
    ).withColumnRenamed("week", "last_week")
    metrics = {
        name: metric for name, metric in entry_metrics().items() if name in _SUM_COLUMNS
    }
    weekly_totals = materialise(
        sum_by_swimmer(new_results, ["last_week"], metrics), partition_by=["last_week"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    for week in sorted(weekly_totals.agg(F.collect_set("last_week")).first()[0]):
        this_week = weekly_totals.filter(F.col("last_week") == week)
        totals = (
            SEASON_TOTALS.read(release, among=this_week.select("swimmer_id"))
            .unionByName(this_week)
            .groupBy("swimmer_id")
            .agg(*sum_exprs, F.max("last_week").alias("last_week"))
        )
        draft = create_update_draft(release)
        SEASON_TOTALS.upsert(draft, totals)
        processed_weeks = [*processed_weeks, week]
        release = draft.publish(weeks=processed_weeks)
    return release


def update_season_totals(
    spark: SparkSession, tables_dir: str, store_dir: str, through_week: int
) -> DataFrame:
    """Update the stored season totals up to and including ``through_week`` and return them."""
    results = v_race_results(spark, tables_dir).filter(F.col("week") <= through_week)
    return SEASON_TOTALS.read(add_weeks(results, store_dir))
