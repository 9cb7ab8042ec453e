"""Live season totals and personal bests from the stream of lane results.

Only a swimmer's lowest ``source_row`` in a race counts, and it may arrive after another has been
counted. Spark's streaming aggregations do not support retractions, so the counted lanes are kept
in a state table, from which each micro-batch derives the entries to add and retract.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbleturn.cleaning.poolside import LANE_KEY
from tumbleturn.functions.outcomes import entry_metrics
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import semi_join, without_match
from tumbleturn.scratch import materialise
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import Draft
from tumbleturn.sources.tables import Season
from tumbleturn.streaming.feeds import start_release_stream
from tumbleturn.views.results import (
    Dimensions,
    filter_occupied_lanes,
    filter_valid_swims,
)

COUNTED_LANES = KeyedTable(
    "counted_lanes",
    key=LANE_KEY,
    schema=(
        "race_id string, swimmer_id string, source_row bigint, lane_number int, "
        "time_taken double, result_type_id string"
    ),
)
LIVE_TOTALS = KeyedTable(
    "season_totals",
    key=("swimmer_id",),
    schema=(
        "swimmer_id string, races_entered bigint, total_points bigint, wins bigint, dnf_dsq bigint"
    ),
)
PERSONAL_BESTS = KeyedTable(
    "personal_bests",
    key=("swimmer_id", "event_type_id"),
    schema=(
        "swimmer_id string, event_type_id string, best_time double, set_on date, source_row bigint"
    ),
)

_TOTAL_COLUMNS = ("races_entered", "total_points", "wins", "dnf_dsq")
_UNUSED_COLUMNS = ("race_lane_id", "recorded_at", "remark")


def start_season_points_stream(
    lanes: DataFrame, season: Season, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``LIVE_TOTALS`` for every swimmer with an entry."""
    dimensions = Dimensions.of(season).stored()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _update_totals(draft, _upsert_lanes_and_get_changes(draft, batch, dimensions))

    return start_release_stream(
        lanes.drop(*_UNUSED_COLUMNS), store_dir, process_batch, every
    )


def start_personal_bests_stream(
    lanes: DataFrame, season: Season, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Stream ``PERSONAL_BESTS`` updates per swimmer and event type; ties go to the earlier swim."""
    dimensions = Dimensions.of(season).stored()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _update_personal_bests(
            draft, _upsert_lanes_and_get_changes(draft, batch, dimensions), dimensions
        )

    return start_release_stream(
        lanes.drop(*_UNUSED_COLUMNS), store_dir, process_batch, every
    )


def _upsert_lanes_and_get_changes(
    draft: Draft, batch: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Upsert the counted lanes and return the added (``sign`` 1) and retracted (-1) entries.

    An existing row takes precedence over its duplicate, so replaying a batch is idempotent.
    """
    lanes = filter_occupied_lanes(batch)
    incoming = keep_first(lanes, LANE_KEY, ["source_row"]).withColumn("sign", F.lit(1))
    current = COUNTED_LANES.read(draft, among=lanes.select(*LANE_KEY)).withColumn(
        "sign", F.lit(-1)
    )
    dedupe_window = Window.partitionBy(*LANE_KEY).orderBy("source_row", "sign")
    changes = materialise(
        current.unionByName(incoming.select(current.columns))
        .withColumn("prevails", F.row_number().over(dedupe_window) == 1)
        .filter("prevails = (sign = 1)")
    )
    COUNTED_LANES.upsert(draft, changes.filter("prevails"))
    return dimensions.near(changes).describe(changes)


def _update_totals(draft: Draft, changes: DataFrame) -> None:
    metrics = entry_metrics()
    signed_sums = (
        F.sum(F.col("sign") * metrics[name]).alias(name) for name in _TOTAL_COLUMNS
    )
    deltas = materialise(changes.groupBy("swimmer_id").agg(*signed_sums))
    totals = (
        LIVE_TOTALS.read(draft, among=deltas.select("swimmer_id"))
        .unionByName(deltas)
        .groupBy("swimmer_id")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    LIVE_TOTALS.upsert(draft, totals, delete_when=F.col("races_entered") == 0)


def _update_personal_bests(
    draft: Draft, changes: DataFrame, dimensions: Dimensions
) -> None:
    key = PERSONAL_BESTS.key
    swims = materialise(_to_personal_best_candidates(changes, "sign"))
    current = PERSONAL_BESTS.read(draft, among=swims.select(*key)).withColumn(
        "sign", F.lit(0)
    )
    retracted = materialise(swims.filter("sign = -1"))
    candidates = [
        swims.filter("sign = 1"),
        without_match(current, retracted, ["source_row"]),
    ]

    # Re-read a swimmer's other lanes only if the personal best itself was retracted.
    # A key-only row acts as a tombstone: it sorts last, so it is selected only if no swim remains.
    affected = PERSONAL_BESTS.read(draft, among=retracted.select(*key))
    stale_keys = materialise(
        semi_join(affected, retracted, ["source_row"]).select(*key)
    )
    if not stale_keys.isEmpty():
        lanes = materialise(
            COUNTED_LANES.read(draft, among=stale_keys.select("swimmer_id"))
        )
        remaining = semi_join(
            _to_personal_best_candidates(dimensions.near(lanes).describe(lanes)),
            stale_keys,
            key,
        )
        candidates += [remaining, stale_keys]

    order_by = [F.asc_nulls_last("best_time"), "set_on", "source_row"]
    bests = keep_first(union_all(candidates, pad=True), key, order_by)
    updates = bests.filter("sign IS DISTINCT FROM 0")
    PERSONAL_BESTS.upsert(draft, updates, delete_when=F.isnull("best_time"))


def _to_personal_best_candidates(entries: DataFrame, *extra_columns: str) -> DataFrame:
    return filter_valid_swims(entries).selectExpr(
        *PERSONAL_BESTS.key,
        "time_seconds AS best_time",
        "meet_date AS set_on",
        "source_row",
        *extra_columns,
    )
