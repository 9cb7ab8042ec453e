"""Entry points for streaming jobs that read from inbox folders.

Each job processes all available data and returns its table. If ``every`` sets a trigger interval,
such as ``"1 minute"``, it runs continuously instead. ``tables_dir`` holds the reference tables,
which must not change during a season.
"""

from pyspark.sql import DataFrame, SparkSession

from tumbleturn.plans.warehouse import Warehouse
from tumbleturn.sources.releases import get_current_release
from tumbleturn.sources.tables import Season
from tumbleturn.streaming import intake, nominations, pools, results
from tumbleturn.streaming.feeds import read_table_stream


def live_workbook_intake(
    spark: SparkSession, xlsx_inbox: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest uploaded XLSX files and publish each club's latest valid workbook."""
    intake.start_inbox_stream(
        spark, xlsx_inbox, warehouse_dir, every
    ).awaitTermination()
    return intake.summarise_intake(Warehouse.open(spark, warehouse_dir))


def live_season_points(
    spark: SparkSession,
    lanes_inbox: str,
    tables_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update swimmers' season totals as lane results arrive."""
    lanes_df = read_table_stream(spark, lanes_inbox, "race_lanes")
    season = Season.from_folder(spark, tables_dir)
    results.start_season_points_stream(
        lanes_df, season, store_dir, every
    ).awaitTermination()
    return results.LIVE_TOTALS.read(get_current_release(spark, store_dir))


def live_personal_bests(
    spark: SparkSession,
    lanes_inbox: str,
    tables_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update each swimmer's best time per event type as lane results arrive."""
    lanes_df = read_table_stream(spark, lanes_inbox, "race_lanes")
    season = Season.from_folder(spark, tables_dir)
    results.start_personal_bests_stream(
        lanes_df, season, store_dir, every
    ).awaitTermination()
    return results.PERSONAL_BESTS.read(get_current_release(spark, store_dir))


def live_pool_utilisation(
    spark: SparkSession,
    lanes_inbox: str,
    tables_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update each pool's hourly lane utilisation as lane results arrive."""
    lanes_df = read_table_stream(spark, lanes_inbox, "race_lanes")
    season = Season.from_folder(spark, tables_dir)
    pools.start_pool_utilisation_stream(
        lanes_df, season, store_dir, every
    ).awaitTermination()
    return pools.POOL_HOURS.read(get_current_release(spark, store_dir))


def live_nominations(
    spark: SparkSession,
    nominations_inbox: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming nominations and deduplicate them by swimmer and event."""
    nominations_df = read_table_stream(spark, nominations_inbox, "nominations")
    nominations.start_nominations_stream(
        nominations_df, store_dir, every
    ).awaitTermination()
    return nominations.NOMINATIONS.read(get_current_release(spark, store_dir))


def live_nomination_audit(
    spark: SparkSession,
    nominations_inbox: str,
    lanes_inbox: str,
    tables_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Reconcile nominations with lanes to count no-shows and unnominated swimmers per event."""
    nominations_df = read_table_stream(spark, nominations_inbox, "nominations")
    lanes_df = read_table_stream(spark, lanes_inbox, "race_lanes")
    season = Season.from_folder(spark, tables_dir)
    query = nominations.start_nomination_audit_stream(
        nominations_df, lanes_df, season, store_dir, every
    )
    query.awaitTermination()
    return nominations.summarise_event_turnout(get_current_release(spark, store_dir))
