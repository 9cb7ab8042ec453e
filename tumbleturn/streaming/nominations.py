"""Streaming jobs that clean nominations and reconcile them with lane results.

Late data is never dropped, so each batch is merged into stored tables covering the whole season.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbleturn.cleaning.poolside import (
    filter_complete_nominations,
    is_complete_nomination,
)
from tumbleturn.operators.grouping import repartition_by_size
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import COMPACT_WRITE_OPTIONS, materialise
from tumbleturn.sources.keyed_tables import GroupedTable, KeyedTable
from tumbleturn.sources.releases import Draft, Release
from tumbleturn.sources.tables import SCHEMAS, Season
from tumbleturn.streaming.feeds import start_release_stream
from tumbleturn.views.dimensions import build_event_dim, build_swimmer_dim
from tumbleturn.views.nominations import (
    merge_pair_statuses,
    pair_statuses,
    build_status_count_exprs,
)

# Nominations arrive grouped by event, so the event is the leading key and the clustering column.
_EVENT_KEY = ("meet_event_id",)
_EVENT_SWIMMER_KEY = (*_EVENT_KEY, "swimmer_id")

NOMINATIONS = GroupedTable(
    "nominations",
    key=_EVENT_SWIMMER_KEY,
    schema=(
        "swimmer_id string, meet_event_id string, source_row bigint, nomination_id string, "
        "date_nominated date, times_sent bigint"
    ),
    together=_EVENT_KEY,
)
RECEIVED_NOMINATIONS = GroupedTable(
    "received",
    key=(*_EVENT_SWIMMER_KEY, "source_row"),
    schema=SCHEMAS["nominations"],
    together=_EVENT_KEY,
)
QUARANTINED_NOMINATIONS = KeyedTable(
    "set_aside", key=("source_row",), schema=SCHEMAS["nominations"]
)
PAIR_STATUSES = GroupedTable(
    "pair_statuses",
    key=_EVENT_SWIMMER_KEY,
    schema="swimmer_id string, meet_event_id string, status string",
    together=_EVENT_KEY,
)


def start_nominations_stream(
    nominations_df: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the first nomination per swimmer and event into ``NOMINATIONS``.

    The lowest ``source_row`` is kept, regardless of arrival order. Rows missing the swimmer or the
    event go to ``QUARANTINED_NOMINATIONS``.
    """
    return start_release_stream(nominations_df, store_dir, _upsert_nominations, every)


def start_nomination_audit_stream(
    nominations_df: DataFrame,
    lanes_df: DataFrame,
    season: Season,
    store_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``PAIR_STATUSES`` from nominations and lanes, which may arrive in either order."""
    # After the union, nominations are identified by a null race and lanes by a null event.
    combined_df = nominations_df.select(*_EVENT_SWIMMER_KEY).unionByName(
        lanes_df.select("swimmer_id", "race_id"), allowMissingColumns=True
    )
    events_df = materialise(build_event_dim(season).select("meet_event_id"))
    swimmers_df = materialise(build_swimmer_dim(season).select("swimmer_id")).hint(
        "merge"
    )

    def upsert_pair_statuses(draft: Draft, batch: DataFrame) -> None:
        incoming_df = pair_statuses(batch, batch, season).join(
            events_df, "meet_event_id"
        )
        incoming_df = materialise(
            lookup(incoming_df, swimmers_df, ["swimmer_id"]), **COMPACT_WRITE_OPTIONS
        )
        # A pair's nomination or lane is never removed, so superseded statuses are safe to merge.
        statuses_df = PAIR_STATUSES.history(draft, incoming_df, _EVENT_SWIMMER_KEY)
        PAIR_STATUSES.upsert(
            draft, merge_pair_statuses(statuses_df, _EVENT_SWIMMER_KEY)
        )

    return start_release_stream(combined_df, store_dir, upsert_pair_statuses, every)


def summarise_event_turnout(release: Release) -> DataFrame:
    """Count each event's honoured nominations, no-shows and unnominated swimmers in a release."""
    return (
        PAIR_STATUSES.read(release)
        .groupBy("meet_event_id")
        .agg(*build_status_count_exprs())
    )


def _upsert_nominations(draft: Draft, batch: DataFrame) -> None:
    QUARANTINED_NOMINATIONS.upsert(
        draft, batch.filter(~is_complete_nomination()).distinct()
    )
    valid_df = filter_complete_nominations(batch)
    received_df = RECEIVED_NOMINATIONS.revised(draft, valid_df, _EVENT_SWIMMER_KEY)
    RECEIVED_NOMINATIONS.upsert(
        draft, repartition_by_size(valid_df, *_EVENT_KEY).distinct()
    )
    deduplicated_df = received_df.groupBy(*_EVENT_SWIMMER_KEY).agg(
        F.min("source_row").alias("source_row"),
        F.min_by("nomination_id", "source_row").alias("nomination_id"),
        F.min_by("date_nominated", "source_row").alias("date_nominated"),
        F.count("*").alias("times_sent"),
    )
    NOMINATIONS.upsert(draft, deduplicated_df)
