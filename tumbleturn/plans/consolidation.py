"""Consolidate the clubs' seasons, which use club-local ids, into ten league-wide tables.

A league id combines the club id and the local id, as in ``1042/swmr07``. Event types and result
types mean the same in every club, so they are identified and deduplicated by their natural key.
Neither kind of id depends on which other clubs are present, so ids are stable across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tumbleturn.entities import Entity
from tumbleturn.operators.constraints import (
    find_foreign_key_violations,
    find_duplicate_keys,
)
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ordered import with_running_totals
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.operators.records import as_records
from tumbleturn.plans.loading import SEASON_ENTITIES
from tumbleturn.plans.warehouse import BrokenReferenceError, Warehouse, add_sheet_rows
from tumbleturn.scratch import materialise, scratch_scope
from tumbleturn.sources.releases import create_overwrite_draft
from tumbleturn.sources.tables import SEASON_SCHEMAS, Season, read_table

# Natural keys for deduplicating records across clubs. Only the last field may be free text.
_MERGE_KEYS = {
    "event_types": (
        "stroke_type",
        "distance_per_leg",
        "number_of_legs",
        "individual_or_medley",
    ),
    "result_types": ("points", "position_result"),
}
_ORDER_SENSITIVE_ENTITIES = ("race_lanes", "nominations")


def consolidate(
    spark: SparkSession, warehouse_dir: str, league_dir: str | None = None
) -> DataFrame:
    """Write a warehouse's club data as league tables that every league-wide job can read.

    Also writes and returns ``id_map``, which holds each record's local and league id, the number of
    records ``sharing`` that league id, and its number of ``referring_rows``. Existing output is
    left unchanged if the new tables have duplicate keys or foreign key violations.
    """
    club_season = Warehouse.open(spark, warehouse_dir).season()
    draft = create_overwrite_draft(spark, league_dir)
    with scratch_scope(spark):
        offsets_df = materialise(_compute_row_offsets(club_season))
        written_tables = draft.write_all(
            {
                f"{entity.name}.parquet": _build_league_table(
                    club_season, entity, offsets_df
                )
                for entity in SEASON_ENTITIES
            }
        )
    league_season = Season(lambda name: written_tables[f"{name}.parquet"])
    steps = {
        "check": lambda: _validate_keys(league_season),
        "map": lambda: draft.write("id_map", _build_id_map(club_season, league_season)),
    }
    run_concurrently(spark, steps)
    return draft.export().read("id_map")


def league_consolidation(
    spark: SparkSession, tables_dir: str, league_dir: str | None = None
) -> DataFrame:
    """Merge each club's latest valid workbook revision in ``sheet_rows`` into the league tables."""
    warehouse = add_sheet_rows(read_table(spark, tables_dir, "sheet_rows"))
    return consolidate(spark, warehouse.release.root, league_dir)


def _league_id(entity: str, local_id_col: str) -> Column:
    """Build a record's league id. Entities in ``_MERGE_KEYS`` require their natural key columns."""
    if entity in _MERGE_KEYS:
        return F.concat_ws("/", *_MERGE_KEYS[entity])
    return F.concat("club_id", F.lit("/"), local_id_col)


def _build_league_table(
    club_season: Season, entity: Entity, offsets_df: DataFrame
) -> DataFrame:
    (key,), df = entity.key, club_season[entity.name]
    id_exprs = {key: _league_id(entity.name, key)}
    for field in entity.fields:
        if field.parent in _MERGE_KEYS:
            join_keys = club_season.key(field.name)
            merged_id_col = f"_merged_{field.name}"
            parent_id = _league_id(field.parent, field.name).alias(merged_id_col)
            df = lookup(
                df,
                club_season[field.parent].select(*join_keys, parent_id),
                join_keys,
                "left",
            )
            id_exprs[field.name] = F.col(merged_id_col)
        elif field.parent:
            id_exprs[field.name] = _league_id(field.parent, field.name)
    df = df.withColumns(id_exprs)

    if entity.name in _MERGE_KEYS:
        df = keep_first(df, [key], entity.field_names)
    if entity.name in _ORDER_SENSITIVE_ENTITIES:
        df = lookup(df, offsets_df, ["club_id"])
        df = df.withColumn("source_row", F.expr("source_row + shift"))
    # Columns missing from the workbooks, such as the remark, are filled with nulls.
    return df.to(StructType.fromDDL(SEASON_SCHEMAS[entity.name]))


def _compute_row_offsets(club_season: Season) -> DataFrame:
    """Compute the ``source_row`` offset that orders each club's rows after the preceding clubs'."""
    source_rows_df = union_all(
        club_season[name].select("club_id", "source_row")
        for name in _ORDER_SENSITIVE_ENTITIES
    )
    bounds = F.min("source_row").alias("low"), F.max("source_row").alias("high")
    ranges_df = materialise(source_rows_df.groupBy("club_id").agg(*bounds))
    cumulative_df = with_running_totals(
        ranges_df, [], ["club_id"], {"last": F.expr("high - low + 1")}
    )
    return cumulative_df.selectExpr("club_id", "last - high AS shift")


def _build_id_map(club_season: Season, league_season: Season) -> DataFrame:
    ids_df = union_all(
        club_season[entity.name].select(
            "club_id",
            F.lit(entity.name).alias("entity"),
            F.col(*entity.key).alias("local_id"),
            _league_id(entity.name, *entity.key).alias("league_id"),
        )
        for entity in SEASON_ENTITIES
    )
    reference_dfs = (
        league_season[entity.name].selectExpr(
            f"'{field.parent}' AS entity", f"{field.name} AS league_id"
        )
        for entity in SEASON_ENTITIES
        for field in entity.fields
        if field.parent
    )
    grouped_by_id = union_all([ids_df, *reference_dfs], pad=True).groupBy(
        "entity", "league_id"
    )
    counts_df = grouped_by_id.agg(
        F.count("local_id").alias("sharing"),
        F.count_if(F.isnull("local_id")).alias("referring_rows"),
    )
    return lookup(ids_df, counts_df, ["entity", "league_id"])


def _validate_keys(league_season: Season) -> None:
    placeholder_cols = [F.lit(0).alias("source_row")]
    records_df = union_all(
        as_records(league_season[entity.name], entity, placeholder_cols)
        for entity in SEASON_ENTITIES
    )
    duplicates_df = find_duplicate_keys(records_df, SEASON_ENTITIES, ()).select(
        "entity", "rule", "key_value"
    )
    orphans_df = find_foreign_key_violations(records_df, SEASON_ENTITIES).select(
        "entity", "rule", "bad_value"
    )
    if violations := duplicates_df.union(orphans_df).take(5):
        raise BrokenReferenceError(
            f"The league tables have faults such as {violations}"
        )
