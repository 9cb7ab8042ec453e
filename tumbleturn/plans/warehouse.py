"""Load each club's latest valid workbook into a warehouse of 14 typed tables and six views.

A warehouse folder also holds ``workbooks``, the validation result of every submitted workbook, and
``violations``, the rule violations of the refused ones. IDs are scoped to their club.
"""

import logging
from collections.abc import Callable
from functools import cache, partial
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.analytics.standings import build_leaderboard
from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.entities import (
    ALL_ENTITIES,
    ENTITIES,
    WORKBOOK_KEY,
    Entity,
    FieldKind,
    group_by_dependency_level,
)
from tumbleturn.functions.numbers import parsed_integer, parsed_number
from tumbleturn.functions.temporal import parsed_date
from tumbleturn.operators.constraints import find_foreign_key_violations
from tumbleturn.operators.frames import literal_table, union_all
from tumbleturn.operators.joins import lookup, join_counts, semi_join, without_match
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.operators.records import as_records, as_table, store_by_entity
from tumbleturn.plans.extract import (
    LINEAGE_COLUMNS,
    Extract,
    extract_sheet_rows,
    workbook_extract,
)
from tumbleturn.quality.workbook_checks import (
    validate_workbooks,
    find_violations,
    build_inventory,
)
from tumbleturn.scratch import materialise, scratch_folder, scratch_scope
from tumbleturn.sources.club_csv import read_club_csv
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import (
    Draft,
    Release,
    get_current_release,
    create_overwrite_draft,
    create_update_draft,
    publish,
)
from tumbleturn.sources.tables import Season, read_table
from tumbleturn.views.catalog import register_views, build_season_views

log = logging.getLogger(__name__)

WORKBOOK_VALIDATIONS = KeyedTable(
    "workbooks",
    key=WORKBOOK_KEY,
    schema=(
        "club_id bigint, revision bigint, violations bigint, reason string, detail string, "
        "status string"
    ),
)
VIOLATIONS = "violations"

_PARSERS = {
    FieldKind.INTEGER: parsed_integer,
    FieldKind.FLOAT: parsed_number,
    FieldKind.DATE: parsed_date,
}


class BrokenReferenceError(RuntimeError):
    """Raised when newly written tables violate a foreign key constraint."""


class Warehouse:
    """A snapshot of a warehouse that stays readable while later versions are built."""

    def __init__(self, release: Release) -> None:
        self.release = release

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Self:
        """Open the version currently published in ``warehouse_dir``."""
        return cls(get_current_release(spark, warehouse_dir))

    def workbooks(self) -> DataFrame:
        """Return every submitted workbook with its ``status`` and, if refused, the ``reason``."""
        return WORKBOOK_VALIDATIONS.read(self.release)

    def unassessed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose workbook is not yet validated or was previously unreadable."""
        validations = WORKBOOK_VALIDATIONS.read(
            self.release, among=rows.select("club_id")
        )
        return without_match(
            rows, validations.filter("reason IS DISTINCT FROM 'damaged'"), WORKBOOK_KEY
        )

    def violations(self) -> DataFrame:
        """Return the rule violations of refused workbooks, by entity, sheet row and field."""
        return self.release.read(VIOLATIONS)

    def table(self, name: str) -> DataFrame:
        """Return an entity's published records for all clubs."""
        rows = self.release.read(name)
        # After an append, a table may contain revisions that have since been superseded.
        has_appends = len(self.release.folders(name)) > 1
        return only_published(rows, self.workbooks()) if has_appends else rows

    def season(self, club_id: int | None = None) -> Season:
        """Return all clubs' tables and the published ``workbooks``, or just one club's tables."""

        def open_table(name: str) -> DataFrame:
            if name == WORKBOOK_VALIDATIONS.name:
                return (
                    self.workbooks()
                    .filter("status = 'published'")
                    .select(*WORKBOOK_KEY)
                )
            rows = self.table(name)
            if club_id is not None:
                rows = rows.filter(F.col("club_id") == club_id)
            if name == "race_lanes":
                lane_types = self.table("lane_types").drop("source_row")
                rows = lookup(rows, lane_types, [*WORKBOOK_KEY, "lane_type_id"])
            elif name != "nominations":
                rows = rows.drop("source_row")
            return rows if club_id is None else rows.drop(*WORKBOOK_KEY)

        return Season(open_table, WORKBOOK_KEY if club_id is None else (), checked=True)

    def register_views(self) -> dict[str, DataFrame]:
        """Register the six SQL views in this session. Club and revision are the leading columns."""
        views = build_season_views(self.season())
        register_views(views)
        return views

    def record_counts(self) -> DataFrame:
        """Count the ``records`` per published workbook and table, omitting zero counts."""
        records = union_all(
            self.release.read(name).select(*WORKBOOK_KEY, F.lit(name).alias("entity"))
            for name in ENTITIES
        )
        counts = records.groupBy(*WORKBOOK_KEY, "entity").agg(
            F.count("*").alias("records")
        )
        return only_published(counts, self.workbooks())


def with_status(verdicts: DataFrame) -> DataFrame:
    """Add ``status``: published for a club's latest valid workbook, else superseded or refused."""
    is_valid = F.isnull("reason")
    latest_valid_revision = F.max(F.when(is_valid, F.col("revision"))).over(
        Window.partitionBy("club_id")
    )
    status = (
        F.when(~is_valid, "refused")
        .when(F.col("revision") == latest_valid_revision, "published")
        .otherwise("superseded")
    )
    return verdicts.withColumn("status", status)


def only_published(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows that belong to published workbooks."""
    return semi_join(rows, verdicts.filter("status = 'published'"), WORKBOOK_KEY)


def typed_table(
    text_table: DataFrame, entity: Entity, verdicts: DataFrame
) -> DataFrame:
    """Return published records with typed fields, keeping unparseable dates in ``FIELD_unread``."""
    columns: dict[str, Column] = {}
    for field in entity.fields:
        if field.kind in _PARSERS:
            columns[field.name] = _PARSERS[field.kind](field.name)
        if field.kind is FieldKind.DATE:
            is_unparsed = columns[field.name].isNull()
            columns[f"{field.name}_unread"] = F.when(is_unparsed, F.col(field.name))
    return only_published(text_table, verdicts).withColumns(columns)


def rebuild(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    on_table_finished: Callable[[str], None] | None = None,
    from_scratch: bool = False,
) -> Warehouse:
    """Build a new warehouse version from extracted CSV files and publish it atomically.

    Loading is all or nothing per workbook. An interrupted run resumes from its completed tables
    if the CSV files are unchanged, and files that are already published are not reloaded.
    ``from_scratch`` forces a full rebuild, which is required after a rule changes.
    ``on_table_finished`` is called with the name of each completed table, to report progress.
    """
    extract = Extract(spark, csv_dir)
    fingerprint = extract.fingerprint()
    current = Warehouse.open(spark, warehouse_dir)
    if current.release.notes.get("source") == fingerprint and not from_scratch:
        log.info("%s is built from these files already", warehouse_dir)
        return current

    draft = create_overwrite_draft(spark, warehouse_dir)
    write_once = partial(
        draft.write_once, run_key=draft.attempt if from_scratch else fingerprint
    )
    parse_once = cache(lambda: store_by_entity(extract.records()))
    parse_lock = Lock()

    def get_records() -> DataFrame:
        with parse_lock:
            return parse_once()

    def load_entity(entity: Entity, verdicts: DataFrame) -> None:
        def build_table() -> DataFrame:
            return typed_table(
                as_table(get_records(), entity, LINEAGE_COLUMNS), entity, verdicts
            )

        write_once(entity.name, build_table)
        if on_table_finished:
            on_table_finished(entity.name)

    def build_validations(violations: DataFrame) -> DataFrame:
        return WORKBOOK_VALIDATIONS.versions(
            draft,
            _build_validation_results(extract.inventory(), get_records(), violations),
        )

    with scratch_scope(spark):
        violations = write_once(VIOLATIONS, lambda: find_violations(get_records()))
        validations = write_once(
            WORKBOOK_VALIDATIONS.name, partial(build_validations, violations)
        )
        for level in group_by_dependency_level():
            run_concurrently(
                spark,
                {
                    entity.name: partial(load_entity, entity, validations)
                    for entity in level
                },
            )
    validate_foreign_keys(Warehouse(draft))
    return Warehouse(draft.publish(source=fingerprint))


def add_workbooks(draft: Draft, records: DataFrame, inventory: DataFrame) -> None:
    """Validate the new workbooks in ``inventory`` and append the records of those to be published.

    Validation results are updated and records are written only for the affected clubs.
    """
    # Appends are small and frequent, so rebalance by entity first to avoid many small files.
    records = store_by_entity(records.hint("rebalance", "entity"))
    violations = materialise(find_violations(records))
    new_validations = materialise(validate_workbooks(inventory, violations))
    existing_validations = WORKBOOK_VALIDATIONS.read(
        draft, among=new_validations.select("club_id")
    ).drop("status")
    retained_validations = without_match(
        existing_validations, new_validations, WORKBOOK_KEY
    )
    validations = materialise(
        with_status(new_validations.unionByName(retained_validations))
    )
    WORKBOOK_VALIDATIONS.upsert(draft, validations)
    filter_published = partial(
        only_published, verdicts=WORKBOOK_VALIDATIONS.read(draft)
    )

    def append_entity(entity: Entity) -> None:
        rows = typed_table(
            as_table(records, entity, LINEAGE_COLUMNS), entity, validations
        )
        draft.append(entity.name, rows, live=filter_published)

    writes = {entity.name: partial(append_entity, entity) for entity in ALL_ENTITIES}
    run_concurrently(
        draft.spark,
        {**writes, VIOLATIONS: partial(draft.append, VIOLATIONS, violations)},
    )


def add_sheet_rows(
    sheet_rows: DataFrame, warehouse_dir: str | None = None
) -> Warehouse:
    """Incrementally load new workbooks into a warehouse directly from their sheet rows."""
    spark = sheet_rows.sparkSession
    draft = create_update_draft(
        get_current_release(spark, warehouse_dir or scratch_folder(spark))
    )
    new_rows = Warehouse(draft).unassessed(sheet_rows)
    with scratch_scope(spark):
        add_workbooks(draft, clean_records(new_rows), build_inventory(new_rows))
    return Warehouse(draft.publish())


def validate_foreign_keys(
    warehouse: Warehouse, workbooks: DataFrame | None = None
) -> None:
    """Raise ``BrokenReferenceError`` on a foreign key violation in ``workbooks`` (default: all)."""
    records = union_all(
        as_records(warehouse.table(entity.name), entity, LINEAGE_COLUMNS)
        for entity in ALL_ENTITIES
    )
    if workbooks is not None:
        records = semi_join(records, workbooks, WORKBOOK_KEY)
    violations = find_foreign_key_violations(records, ALL_ENTITIES, WORKBOOK_KEY)
    if count := violations.count():
        raise BrokenReferenceError(
            f"{count} broken references, such as {violations.take(5)}"
        )


def summarise_load(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Return each workbook's status and counts of violations, loaded rows and race ``results``."""
    loaded_counts = (
        warehouse.record_counts()
        .groupBy(*WORKBOOK_KEY)
        .agg(F.sum("records").alias("rows_loaded"))
    )
    entry_counts = results.groupBy(*WORKBOOK_KEY).agg(F.count("*").alias("entries"))
    validations = warehouse.workbooks().select(*WORKBOOK_KEY, "status", "violations")
    return join_counts(
        join_counts(validations, loaded_counts, WORKBOOK_KEY),
        entry_counts,
        WORKBOOK_KEY,
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the records and clubs in each of the 14 published tables, including empty ones."""
    counts = warehouse.record_counts()
    table_counts = counts.groupBy("entity").agg(
        F.sum("records").alias("rows_loaded"),
        F.count_distinct("club_id").alias("clubs"),
    )
    entity_names = literal_table(
        counts.sparkSession, [(name,) for name in ENTITIES], "entity string"
    )
    return join_counts(entity_names, table_counts, ["entity"])


def rebuild_from_csv(
    spark: SparkSession, csv_dir: str, warehouse_dir: str, from_scratch: bool = False
) -> DataFrame:
    """Rebuild a warehouse from extracted CSV files and return a load summary per workbook."""
    report_progress = partial(log.info, "Table %s is finished")
    warehouse = rebuild(spark, csv_dir, warehouse_dir, report_progress, from_scratch)
    return summarise_load(warehouse, warehouse.register_views()["v_race_results"])


def warehouse_rebuild(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the ``sheet_rows`` table to ``csv`` and rebuild ``warehouse`` from those files."""
    return _extract_and_rebuild(read_table(spark, tables_dir, "sheet_rows"), out_dir)


def import_club_csv(
    spark: SparkSession, folder: str, out_dir: str, club_id: int = 1, revision: int = 1
) -> DataFrame:
    """Build a ``warehouse`` from one club's own CSV files, one per entity."""
    return _extract_and_rebuild(
        read_club_csv(spark, folder, club_id, revision), out_dir
    )


def workbooks_to_leaderboard(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Build every club's division leaderboards from XLSX files, via ``csv`` and ``warehouse``.

    The ``leaderboards`` and ``refused_workbooks`` tables are published to ``reports``.
    """
    out_dir = out_dir or scratch_folder(spark)
    workbook_extract(spark, source, f"{out_dir}/csv")
    warehouse = rebuild(spark, f"{out_dir}/csv", f"{out_dir}/warehouse")
    ranked = build_leaderboard(
        warehouse.register_views()["v_season_points"], WORKBOOK_KEY
    )
    columns = [
        "division_id",
        "swimmer_id",
        "swimmer_name",
        "total_points",
        "wins",
        "division_rank",
    ]
    reports = {
        "leaderboards": ranked.select(*WORKBOOK_KEY, *columns),
        "refused_workbooks": warehouse.workbooks().filter("status = 'refused'"),
    }
    return publish(spark, f"{out_dir}/reports", reports).read("leaderboards")


def _extract_and_rebuild(sheet_rows: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or scratch_folder(sheet_rows.sparkSession)
    extract_sheet_rows(sheet_rows, f"{out_dir}/csv")
    return rebuild_from_csv(
        sheet_rows.sparkSession, f"{out_dir}/csv", f"{out_dir}/warehouse"
    )


def _build_validation_results(
    inventory: DataFrame, records: DataFrame, violations: DataFrame
) -> DataFrame:
    """Validate all workbooks, refusing rather than skipping any missing from the inventory."""
    all_workbooks = inventory.join(
        records.select(*WORKBOOK_KEY).distinct(), list(WORKBOOK_KEY), "full"
    )
    return with_status(validate_workbooks(all_workbooks, violations))
