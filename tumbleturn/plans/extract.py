"""Extract the clubs' workbooks into one cleaned CSV data set per entity.

In addition to the 14 entity data sets, ``workbooks`` lists every workbook with its extraction
status, and ``skipped_files`` lists the skipped XLSX files with the reason. Every record includes
its club, revision and source row.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tumbleturn.cleaning.sheets import (
    clean_records,
    filter_loadable_records,
    build_flagged_records,
)
from tumbleturn.entities import ALL_ENTITIES, ENTITIES, WORKBOOK_KEY, Entity
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import without_match
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.operators.records import as_records, as_table, store_by_entity
from tumbleturn.quality.workbook_checks import fill_entity_counts, build_inventory
from tumbleturn.scratch import materialise
from tumbleturn.sources.csv_files import read_csv
from tumbleturn.sources.releases import (
    Draft,
    Release,
    get_current_release,
    create_overwrite_draft,
)
from tumbleturn.sources.workbooks import DecodedWorkbooks, read_workbook_files

INVENTORY = "workbooks"

# Columns that trace a record back to its source workbook and row.
LINEAGE_COLUMNS = (*WORKBOOK_KEY, "source_row")

# These sheets hold most of the rows, so each gets its own scan and is written directly to CSV.
_LARGE_SHEETS = (ENTITIES["race_lanes"], ENTITIES["nominations"])


class Extract:
    """Reader for a folder's current CSV data sets, in a published release or plain subfolders."""

    def __init__(self, spark: SparkSession, csv_dir: str) -> None:
        release = get_current_release(spark, csv_dir)
        self._spark = spark
        self._folders = {
            name: release.folders(name)[0] if release.number else f"{csv_dir}/{name}"
            for name in (INVENTORY, *ENTITIES)
        }

    def inventory(self) -> DataFrame:
        """Read the extraction ``status`` and ``detail`` of every workbook."""
        schema = "club_id bigint, revision bigint, status string, detail string"
        return read_csv(self._spark, [self._folders[INVENTORY]], schema)

    def table(self, entity: Entity) -> DataFrame:
        """Read an entity's records.

        Fields are read as strings, so that malformed values are reported without failing the read.
        """
        schema = StructType(
            [StructField(name, LongType()) for name in LINEAGE_COLUMNS]
            + [StructField(name, StringType()) for name in entity.field_names]
        )
        return read_csv(self._spark, [self._folders[entity.name]], schema)

    def records(self) -> DataFrame:
        """Read the records of all entities into one DataFrame."""
        readers = {entity.name: partial(self.table, entity) for entity in ALL_ENTITIES}
        tables = run_concurrently(self._spark, readers)
        return union_all(
            as_records(tables[entity.name], entity, LINEAGE_COLUMNS)
            for entity in ALL_ENTITIES
        )

    def fingerprint(self) -> str:
        """Hash the files' paths, sizes and modification times for change detection."""
        files_df = self._spark.read.format("binaryFile").load(
            list(self._folders.values())
        )
        digest_expr = (
            "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
        )
        return files_df.selectExpr(digest_expr).first()[0]


def extract_sheet_rows(sheet_rows_df: DataFrame, csv_dir: str | None = None) -> Release:
    """Publish cleaned records from all workbooks, even failed ones, for the loader to validate."""
    draft = create_overwrite_draft(sheet_rows_df.sparkSession, csv_dir)
    small_entities = [entity for entity in ALL_ENTITIES if entity not in _LARGE_SHEETS]

    def write_large_entity(entity: Entity) -> None:
        _write_entities(draft, clean_records(sheet_rows_df, [entity]), [entity])

    def write_small_entities() -> None:
        _write_entities(
            draft,
            store_by_entity(clean_records(sheet_rows_df, small_entities)),
            small_entities,
        )

    writers = {
        "small sheets": write_small_entities,
        **{
            entity.name: partial(write_large_entity, entity) for entity in _LARGE_SHEETS
        },
        INVENTORY: lambda: draft.write_csv(INVENTORY, build_inventory(sheet_rows_df)),
    }
    run_concurrently(draft.spark, writers)
    return draft.publish()


def workbook_extract(
    spark: SparkSession, source: str, csv_dir: str | None = None
) -> DataFrame:
    """Extract every XLSX workbook to CSV, and report the rows written and fixes applied.

    A workbook that is corrupt, lacks a sheet or has a malformed number is listed with that reason
    and produces no records; other workbooks are unaffected. The report is published as ``audit``.
    """
    workbooks = DecodedWorkbooks(read_workbook_files(spark, source))
    inventory_df = materialise(
        build_inventory(workbooks.sheet_rows, workbooks.outcomes)
    )
    valid_rows_df = without_match(
        workbooks.sheet_rows, inventory_df.filter("status <> 'ok'"), WORKBOOK_KEY
    )
    flagged_df = store_by_entity(build_flagged_records(valid_rows_df))

    counts_df = flagged_df.groupBy(*WORKBOOK_KEY, "entity").agg(
        F.count_if(~F.col("dropped")).alias("rows_written"),
        F.count_if("nulled").alias("duplicates_nulled"),
        F.count_if("dropped").alias("duplicates_dropped"),
    )
    audit_df = fill_entity_counts(inventory_df, counts_df).select(
        *WORKBOOK_KEY,
        "entity",
        "status",
        "rows_written",
        "duplicates_nulled",
        "duplicates_dropped",
    )
    skipped_df = workbooks.unreadable.union(workbooks.repeated)
    reports = {"audit": audit_df, INVENTORY: inventory_df, "skipped_files": skipped_df}
    draft = create_overwrite_draft(spark, csv_dir)
    _write_entities(draft, filter_loadable_records(flagged_df), ALL_ENTITIES, **reports)
    return draft.publish().read("audit")


def _write_entities(
    draft: Draft,
    records_df: DataFrame,
    entities: Iterable[Entity],
    **extra_data_sets: DataFrame,
) -> None:
    data_sets = extra_data_sets | {
        entity.name: as_table(records_df, entity, LINEAGE_COLUMNS)
        for entity in entities
    }
    writers = {
        name: partial(draft.write_csv, name, df) for name, df in data_sets.items()
    }
    run_concurrently(draft.spark, writers)
