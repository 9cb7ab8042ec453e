"""Extract clean records from workbook sheet rows.

A *record* is a row of an entity's sheet, at or after its first data row, whose first cell is
neither blank nor ``0``. This excludes filler rows left by formulas copied past the end of the
data. Rows are never grouped by workbook, so one very large workbook does not cause skew.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import (
    BLANKED_FIELDS,
    LANE_KEY,
    NOMINATION_KEY,
    with_clean_value,
)
from tumbleturn.entities import (
    ALL_ENTITIES,
    ENTITIES,
    NUMERIC_KINDS,
    WORKBOOK_KEY,
    Entity,
    FieldKind,
)
from tumbleturn.functions.numbers import (
    parsed_integer,
    parsed_number,
    trimmed_if_number,
)
from tumbleturn.functions.temporal import clock_time, iso_date
from tumbleturn.functions.text import empty_to_null, normalised_id
from tumbleturn.operators.dedupe import mark_duplicates
from tumbleturn.operators.frames import literal_table, union_all
from tumbleturn.sources.tables import read_table

RECORD_ID = (*WORKBOOK_KEY, "entity", "source_row")

# Cleaning function for non-empty cells of each field kind. Unparseable values pass through.
_CLEANERS: dict[FieldKind, Callable[[Column], Column]] = {
    FieldKind.TEXT: lambda cell: cell,
    FieldKind.FLOAT: trimmed_if_number,
    FieldKind.INTEGER: lambda cell: F.coalesce(
        parsed_integer(cell).cast("string"), cell
    ),
    FieldKind.DATE: lambda cell: F.coalesce(iso_date(cell), cell),
    FieldKind.TIME: lambda cell: F.coalesce(clock_time(cell), cell),
    FieldKind.TYPED_ID: lambda cell: empty_to_null(normalised_id(cell)),
}

# Deduplication keys for the entities whose duplicates are fixed silently.
_DEDUP_KEYS = {"race_lanes": LANE_KEY, "nominations": NOMINATION_KEY}


def classify_rows(
    sheet_rows: DataFrame, entities: Sequence[Entity] = ALL_ENTITIES
) -> DataFrame:
    """Return the entities' sheet rows with ``entity`` and ``role`` (header, filler or record)."""
    layouts = literal_table(
        sheet_rows.sparkSession,
        [
            (entity.sheet, entity.name, entity.first_row, len(entity.fields))
            for entity in entities
        ],
        "sheet string, entity string, first_row int, width int",
    )
    role = F.expr("""CASE WHEN source_row < first_row THEN 'header'
                WHEN get(cells, 0) NOT IN ('', '0') THEN 'record'
                ELSE 'filler' END""")
    entity_rows = sheet_rows.filter(
        F.col("sheet").isin([entity.sheet for entity in entities])
    )
    return entity_rows.join(F.broadcast(layouts), "sheet").withColumn("role", role)


def extract_entity_table(sheet_rows: DataFrame, entity: Entity) -> DataFrame:
    """Extract an entity's raw records with one column per field, converting blank cells to null."""
    records = classify_rows(sheet_rows, [entity]).filter("role = 'record'")
    fields = (
        empty_to_null(_get_cell(entity, name)).alias(name)
        for name in entity.field_names
    )
    return records.select(*WORKBOOK_KEY, "source_row", *fields)


def select_cells_by_kind(
    sheet_rows: DataFrame, kinds: Collection[FieldKind]
) -> DataFrame:
    """Unpivot records to one row per field of the given kinds, with ``kind`` and ``raw_value``."""
    field_specs = [
        (entity.name, position, field.name, field.kind)
        for entity in ALL_ENTITIES
        for position, field in enumerate(entity.fields)
        if field.kind in kinds
    ]
    field_lookup = literal_table(
        sheet_rows.sparkSession,
        field_specs,
        "entity string, position int, field string, kind string",
    )
    entities = [
        ENTITIES[name] for name in dict.fromkeys(name for name, *_ in field_specs)
    ]
    return (
        classify_rows(sheet_rows, entities)
        .filter("role = 'record'")
        .join(F.broadcast(field_lookup), "entity")
        .withColumn("raw_value", empty_to_null(F.get("cells", "position")))
        .select(*RECORD_ID, "field", "raw_value", "kind")
    )


def parse_numeric_cells(sheet_rows: DataFrame) -> DataFrame:
    """Parse every integer and float cell into a value and a ``status`` (blank, ok or junk)."""
    cells = select_cells_by_kind(sheet_rows, NUMERIC_KINDS)
    kind, number = F.col("kind"), F.col("number")
    status = (
        F.when(F.isnull("raw_value"), "blank")
        .when(number.isNull(), "junk")
        .otherwise("ok")
    )
    return cells.withColumn("number", parsed_number("raw_value")).select(
        *RECORD_ID,
        "field",
        "raw_value",
        status.alias("status"),
        F.when(kind == FieldKind.INTEGER, number.cast("int")).alias("int_value"),
        F.when(kind == FieldKind.FLOAT, number).alias("float_value"),
    )


def build_flagged_records(
    sheet_rows: DataFrame, entities: Sequence[Entity] = ALL_ENTITIES
) -> DataFrame:
    """Return every record with its cleaned ``fields`` and deduplication flags.

    ``nulled`` flags a lane that duplicates a swimmer in a race; its swimmer and result are nulled.
    ``dropped`` flags a nomination that duplicates a swimmer in an event and should be excluded.
    """
    dedup_entities = [entity for entity in entities if entity.name in _DEDUP_KEYS]
    other_entities = [entity for entity in entities if entity not in dedup_entities]
    record_dfs = []
    if other_entities:
        record_dfs.append(
            _extract_raw_records(sheet_rows, other_entities).withColumn(
                "repeated", F.lit(False)
            )
        )
    if dedup_entities:
        record_dfs.append(
            _with_duplicate_flag(_extract_raw_records(sheet_rows, dedup_entities))
        )
    records = union_all(record_dfs)
    is_duplicate = F.col("repeated")

    is_duplicate_lane = is_duplicate & (F.col("entity") == "race_lanes")
    positions_to_null = [
        ENTITIES["race_lanes"].position(name) for name in BLANKED_FIELDS
    ]
    masked_fields = F.transform(
        "fields",
        lambda value, position: F.when(~position.isin(positions_to_null), value),
    )
    return _with_clean_fields(records).select(
        *RECORD_ID,
        F.when(is_duplicate_lane, masked_fields)
        .otherwise(F.col("fields"))
        .alias("fields"),
        is_duplicate_lane.alias("nulled"),
        (is_duplicate & (F.col("entity") == "nominations")).alias("dropped"),
    )


def filter_loadable_records(flagged_records: DataFrame) -> DataFrame:
    """Return the records to load: those :func:`build_flagged_records` did not flag ``dropped``."""
    return flagged_records.filter("NOT dropped").select(*RECORD_ID, "fields")


def clean_records(
    sheet_rows: DataFrame, entities: Sequence[Entity] = ALL_ENTITIES
) -> DataFrame:
    """Return the entities' cleaned records, keeping invalid values for validation to detect."""
    return filter_loadable_records(build_flagged_records(sheet_rows, entities))


def sheet_to_table(
    spark: SparkSession, tables_dir: str, entity: str = "race_lanes"
) -> DataFrame:
    """Read an entity's sheet into named columns, dropping headers, filler rows and helper cells."""
    return extract_entity_table(
        read_table(spark, tables_dir, "sheet_rows"), ENTITIES[entity]
    )


def drop_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the non-filler data rows of all 14 sheets, with their cells unchanged."""
    classified_rows = classify_rows(read_table(spark, tables_dir, "sheet_rows"))
    return classified_rows.filter("role = 'record'").select(*RECORD_ID, "cells")


def normalise_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format every workbook date cell as an ISO date; unparseable values pass through."""
    cells = select_cells_by_kind(
        read_table(spark, tables_dir, "sheet_rows"), [FieldKind.DATE]
    )
    return with_clean_value(cells.drop("kind"), iso_date("raw_value"))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every numeric cell, flagging invalid values that make a workbook fail validation."""
    return parse_numeric_cells(read_table(spark, tables_dir, "sheet_rows"))


def coerce_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every integer cell, truncating toward zero; blank and invalid cells become null."""
    cells = select_cells_by_kind(
        read_table(spark, tables_dir, "sheet_rows"), [FieldKind.INTEGER]
    )
    return cells.drop("kind").withColumn("int_value", parsed_integer("raw_value"))


def coerce_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every float cell; blank and invalid cells become null."""
    cells = select_cells_by_kind(
        read_table(spark, tables_dir, "sheet_rows"), [FieldKind.FLOAT]
    )
    return cells.drop("kind").withColumn("float_value", parsed_number("raw_value"))


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the cleaned records of all 14 entities from every workbook, ready for loading."""
    return clean_records(read_table(spark, tables_dir, "sheet_rows"))


def _get_cell(entity: Entity, field_name: str) -> Column:
    return F.get("cells", entity.position(field_name))


def _extract_raw_records(
    sheet_rows: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    records = classify_rows(sheet_rows, entities).filter("role = 'record'")
    return records.select(*RECORD_ID, F.slice("cells", 1, "width").alias("cells"))


def _with_duplicate_flag(records: DataFrame) -> DataFrame:
    """Flag duplicate lanes and nominations as ``repeated``. Only these sheets need a shuffle."""
    is_dedup_candidate = F.expr("entity = 'nominations' OR swimmer IS NOT NULL")
    dedup_key = [*WORKBOOK_KEY, "entity", "occasion", "swimmer"]
    flagged_records = mark_duplicates(
        records.select("*", *_dedup_key_columns()),
        dedup_key,
        "source_row",
        is_dedup_candidate,
    )
    return flagged_records.select(
        *records.columns, F.isnotnull("repeat_of").alias("repeated")
    )


def _with_clean_fields(records: DataFrame) -> DataFrame:
    def clean_cell(kind: Column, position: Column) -> Column:
        cell = F.get("cells", position)
        cleaned = F.when(cell == "", None)
        for field_kind, cleaner in _CLEANERS.items():
            cleaned = cleaned.when(kind == field_kind, cleaner(cell))
        return cleaned

    kinds_by_entity = literal_table(
        records.sparkSession,
        [
            (entity.name, [field.kind for field in entity.fields])
            for entity in ALL_ENTITIES
        ],
        "entity string, kinds array<string>",
    )
    fields = F.transform("kinds", clean_cell)
    return records.join(F.broadcast(kinds_by_entity), "entity").withColumn(
        "fields", fields
    )


def _dedup_key_columns() -> list[Column]:
    """Build the lane and nomination key columns: ``occasion`` (race or event ID) and ``swimmer``.

    These are cleaned first so that duplicate detection does not have to clean the other fields.
    """
    branches_by_column: dict[str, list[Column]] = {"occasion": [], "swimmer": []}
    for name, dedup_key in _DEDUP_KEYS.items():
        entity = ENTITIES[name]
        for branches, field_name in zip(
            branches_by_column.values(), dedup_key, strict=True
        ):
            cell = _get_cell(entity, field_name)
            cleaner = _CLEANERS[entity.fields[entity.position(field_name)].kind]
            branches.append(
                F.when((F.col("entity") == name) & (cell != ""), cleaner(cell))
            )
    return [
        F.coalesce(*branches).alias(column_name)
        for column_name, branches in branches_by_column.items()
    ]
