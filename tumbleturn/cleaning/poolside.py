"""Clean the lanes, nominations and start times entered manually at the pools.

"First" always means the lowest ``source_row``. Rows that share a ``source_row`` are treated as
exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.entities import ENTITIES
from tumbleturn.functions.temporal import clock_time
from tumbleturn.functions.text import normalised_id
from tumbleturn.operators.dedupe import keep_first, mark_duplicates
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import lookup
from tumbleturn.sources.releases import create_overwrite_draft
from tumbleturn.sources.tables import Season, read_table

# Deduplication keys: a swimmer has at most one lane per race and one nomination per event.
LANE_KEY = ("race_id", "swimmer_id")
NOMINATION_KEY = ("meet_event_id", "swimmer_id")

# Fields set to null on a duplicate lane. The row and its time are kept, so it counts as unused.
BLANKED_FIELDS = ("swimmer_id", "result_type_id")


def with_normalised_ids(nominations: DataFrame) -> DataFrame:
    """Normalise each nomination's ``swimmer_id`` to the format used in the swimmers table."""
    return nominations.withColumn("swimmer_id", normalised_id("swimmer_id"))


def is_complete_nomination() -> Column:
    """Return a predicate for nominations with non-null swimmer and event IDs."""
    return F.expr("swimmer_id IS NOT NULL AND meet_event_id IS NOT NULL")


def filter_complete_nominations(nominations: DataFrame) -> DataFrame:
    """Keep nominations with a swimmer and an event and normalise IDs, without deduplicating."""
    return with_normalised_ids(nominations.filter(is_complete_nomination()))


def clean_nominations(nominations: DataFrame) -> DataFrame:
    """Keep the first nomination per swimmer and event, treating null keys as equal."""
    return keep_first(with_normalised_ids(nominations), NOMINATION_KEY, ["source_row"])


def clean_lanes(lanes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicates; null out a swimmer's later lanes in a race and flag them ``nulled``."""
    flagged_lanes = _flag_duplicate_lanes(lanes, scope)
    is_duplicate = F.col("repeat_of").isNotNull()
    masked_columns = {
        name: F.when(~is_duplicate, F.col(name)) for name in BLANKED_FIELDS
    }
    return flagged_lanes.withColumns({**masked_columns, "nulled": is_duplicate}).drop(
        "repeat_of", "copied"
    )


def audit_trail(lanes: DataFrame, nominations: DataFrame) -> DataFrame:
    """Return one audit row for each ``fix`` that cleaning applies to a source row."""
    raw_id_column = {"raw_id": F.col("swimmer_id")}
    flagged_lanes = _flag_duplicate_lanes(
        lanes.select("source_row", *LANE_KEY).withColumns(raw_id_column)
    )
    nomination_rows = nominations.select("source_row", *NOMINATION_KEY).withColumns(
        raw_id_column
    )
    nomination_rows = mark_duplicates(
        with_normalised_ids(nomination_rows), NOMINATION_KEY, "source_row"
    )

    copies_removed = _build_fix_struct("copies_removed", "copied")
    swimmer_nulled = _build_fix_struct(
        "swimmer_nulled", "repeat_of IS NOT NULL", kept_row="repeat_of"
    )
    id_normalised = _build_fix_struct("id_normalised", "swimmer_id <> raw_id")
    nomination_dropped = _build_fix_struct(
        "nomination_dropped", "repeat_of IS NOT NULL", kept_row="repeat_of"
    )
    return _explode_fixes(
        "race_lanes", flagged_lanes, [copies_removed, swimmer_nulled]
    ).unionByName(
        _explode_fixes(
            "nominations",
            nomination_rows,
            [copies_removed, id_normalised, nomination_dropped],
        )
    )


def normalise_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each nomination's raw and normalised swimmer ID; ``known`` flags registered IDs."""
    season = Season.from_folder(spark, tables_dir)
    nominations = with_normalised_ids(
        season["nominations"].withColumn("raw_id", F.col("swimmer_id"))
    )
    registered_ids = season["swimmers"].selectExpr("swimmer_id", "true AS registered")
    return lookup(nominations, registered_ids, ["swimmer_id"], "left").selectExpr(
        "source_row", "raw_id", "swimmer_id", "registered IS NOT NULL AS known"
    )


def normalise_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format meet, event and race start times as ``HH:mm:ss``; unparseable values pass through."""
    start_times = union_all(
        read_table(spark, tables_dir, name).select(
            F.lit(name).alias("table_name"),
            F.col(ENTITIES[name].key[0]).alias("record_id"),
            F.col("start_time").alias("raw_value"),
        )
        for name in ("meets", "meet_events", "races")
    )
    return with_clean_value(start_times, clock_time("raw_value"))


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate nominations, keeping the first per swimmer and event."""
    return clean_nominations(read_table(spark, tables_dir, "nominations"))


def null_out_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null out duplicate swimmers within each race, preserving every lane and time."""
    return clean_lanes(
        read_table(spark, tables_dir, "race_lanes").drop("recorded_at", "remark")
    )


def cleaning_audit(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``audit_trail`` and ``fix_counts`` for all automatic fixes, and return the trail."""
    season = Season.from_folder(spark, tables_dir)
    draft = create_overwrite_draft(spark, out_dir)
    audit = draft.write(
        "audit_trail", audit_trail(season["race_lanes"], season["nominations"])
    )
    draft.write(
        "fix_counts",
        audit.groupBy("table_name", "fix").agg(F.count("*").alias("fixes")),
    )
    draft.publish()
    return audit


def with_clean_value(cells: DataFrame, parsed_value: Column) -> DataFrame:
    """Add ``clean_value`` and ``recognised``, using ``raw_value`` if ``parsed_value`` is null."""
    columns = {
        "clean_value": F.coalesce("_reading", "raw_value"),
        "recognised": F.col("_reading").isNotNull(),
    }
    return (
        cells.withColumn("_reading", parsed_value).withColumns(columns).drop("_reading")
    )


def _flag_duplicate_lanes(lanes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return mark_duplicates(
        lanes, [*scope, *LANE_KEY], "source_row", only=F.isnotnull("swimmer_id")
    )


def _build_fix_struct(
    name: str, condition: str, kept_row: str = "bigint(NULL)"
) -> Column:
    fix_struct = F.struct(
        F.lit(name).alias("name"), F.expr(kept_row).alias("kept_source_row")
    )
    return F.when(F.expr(condition), fix_struct)


def _explode_fixes(table_name: str, df: DataFrame, fixes: list[Column]) -> DataFrame:
    applied_fixes = df.withColumn("made", F.explode(F.array(fixes))).filter(
        "made IS NOT NULL"
    )
    return applied_fixes.select(
        F.lit(table_name).alias("table_name"),
        "source_row",
        F.col("made.name").alias("fix"),
        F.col("raw_id").alias("raw_swimmer_id"),
        "made.kept_source_row",
    )
