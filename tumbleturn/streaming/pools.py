"""Live lane utilisation per pool and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbleturn.functions.numbers import percentage
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import COMPACT_WRITE_OPTIONS, materialise
from tumbleturn.sources.keyed_tables import GroupedTable, KeyedTable
from tumbleturn.sources.releases import Draft
from tumbleturn.sources.tables import Season
from tumbleturn.streaming.feeds import start_release_stream

POOL_HOURS = KeyedTable(
    "pool_hours",
    key=("hour_start", "pool_location"),
    schema=(
        "pool_location string, hour_start timestamp, lane_slots bigint, lanes_used bigint, "
        "utilisation_pct double"
    ),
)
LANE_COUNTS = GroupedTable(
    "lane_tallies",
    key=(*POOL_HOURS.key, "race_id", "row_block"),
    schema=(
        "pool_location string, hour_start timestamp, race_id string, row_block bigint, "
        "slots int, used int"
    ),
    together=POOL_HOURS.key,
)


def start_pool_utilisation_stream(
    lanes: DataFrame, season: Season, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts lane utilisation per pool and UTC hour into ``POOL_HOURS``.

    There is no watermark, because rows can arrive weeks late and must still update their window.
    """
    pools = season["races"].select("race_id", "pool_location").hint("merge")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        enriched_counts = materialise(
            lookup(batch, pools, ["race_id"]), **COMPACT_WRITE_OPTIONS
        )
        hourly_utilisation = (
            LANE_COUNTS.revised(draft, enriched_counts, POOL_HOURS.key)
            .groupBy(*POOL_HOURS.key)
            .agg(F.sum("slots").alias("lane_slots"), F.sum("used").alias("lanes_used"))
            .withColumn(
                "utilisation_pct", percentage("lanes_used", "lane_slots", places=1)
            )
        )
        LANE_COUNTS.upsert(draft, enriched_counts)
        POOL_HOURS.upsert(draft, hourly_utilisation)

    return start_release_stream(
        _count_distinct_lanes(lanes), store_dir, process_batch, every
    )


def _count_distinct_lanes(lanes: DataFrame) -> DataFrame:
    """Count distinct lane rows per race, hour and block of 64 source rows.

    Each row sets one bit in a bitmap, so duplicates have no effect. Unlike streaming
    ``dropDuplicates``, this deduplicates before the shuffle and keeps one state row for a race's
    lanes instead of eight.
    """
    row_bitmask = "shiftleft(1L, int(source_row & 63))"
    return (
        lanes.filter("recorded_at IS NOT NULL AND race_id IS NOT NULL")
        .withColumn("row_block", F.shiftright("source_row", 6))
        .groupBy("race_id", "row_block", F.window("recorded_at", "1 hour"))
        .agg(
            F.expr(f"bit_count(bit_or({row_bitmask})) AS slots"),
            F.expr(
                f"bit_count(bit_or(if(swimmer_id IS NULL, 0L, {row_bitmask}))) AS used"
            ),
        )
        .selectExpr(
            "race_id", "row_block", "window.start AS hour_start", "slots", "used"
        )
    )
