"""Load season data that clubs deliver as CSV files into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.entities import ENTITIES, WORKBOOK_KEY
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.joins import lookup, semi_join, without_match
from tumbleturn.plans.warehouse import (
    WORKBOOK_VALIDATIONS,
    Warehouse,
    add_workbooks,
    validate_foreign_keys,
)
from tumbleturn.quality.workbook_checks import fill_entity_counts
from tumbleturn.scratch import materialise, scratch_scope
from tumbleturn.sources.deliveries import ParsedDeliveries, list_deliveries
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import create_update_draft

DELIVERED_FILES = KeyedTable(
    "delivered_files",
    key=(*WORKBOOK_KEY, "entity"),
    schema="club_id bigint, revision bigint, entity string, rows_read bigint, error string",
)

_REPORT_SCHEMA = (
    "club_id bigint, revision bigint, entity string, status string, rows_read bigint, "
    "rows_stored bigint"
)


def import_deliveries(
    spark: SparkSession, deliveries_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load club deliveries, each a folder of 14 CSV files, and report the status of every file.

    Each delivery loads atomically, and replaces its club's records only if it is valid and the
    club's latest revision; other clubs are unaffected. The warehouse records rejected deliveries
    with their reason and violations. Previously validated deliveries are skipped, whether accepted
    or rejected, so a correction needs a new revision.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    deliveries_df = list_deliveries(spark, deliveries_dir)
    with scratch_scope(spark):
        validations_df = WORKBOOK_VALIDATIONS.read(
            warehouse.release, among=deliveries_df.select("club_id")
        )
        new_deliveries_df = materialise(
            without_match(deliveries_df, validations_df, WORKBOOK_KEY)
        )
        if not new_deliveries_df.isEmpty():
            draft = create_update_draft(warehouse.release)
            parsed = ParsedDeliveries(
                deliveries_dir, new_deliveries_df.filter("club_id IS NOT NULL")
            )
            add_workbooks(
                draft,
                parsed.records,
                _build_delivery_inventory(new_deliveries_df, parsed.files),
            )
            DELIVERED_FILES.upsert(draft, parsed.files)
            validate_foreign_keys(Warehouse(draft), new_deliveries_df)
            warehouse = Warehouse(draft.publish())
    return _build_import_report(warehouse, deliveries_df)


def _build_delivery_inventory(
    deliveries_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    file_summary_df = files_df.groupBy(*WORKBOOK_KEY).agg(
        F.collect_set("entity").alias("entities"), F.min("error").alias("error")
    )
    missing_entities = F.array_except(
        F.lit(list(ENTITIES)), F.coalesce("entities", F.array())
    )
    return (
        lookup(deliveries_df, file_summary_df, WORKBOOK_KEY, "left")
        .withColumn(
            "misnamed", F.expr("if(club_id IS NULL, folder || ' is misnamed', NULL)")
        )
        .withColumn(
            "missing", F.nullif(F.array_join(missing_entities, ", "), F.lit(""))
        )
        .selectExpr(
            *WORKBOOK_KEY,
            """CASE WHEN misnamed IS NOT NULL THEN 'misnamed'
                    WHEN missing IS NOT NULL THEN 'missing_file'
                    WHEN error IS NOT NULL THEN 'damaged'
                    ELSE 'ok' END AS status""",
            "coalesce(misnamed, missing, error) AS detail",
        )
    )


def _build_import_report(warehouse: Warehouse, deliveries_df: DataFrame) -> DataFrame:
    if WORKBOOK_VALIDATIONS.name not in warehouse.release:
        return literal_table(deliveries_df.sparkSession, [], _REPORT_SCHEMA)
    statuses_df = semi_join(warehouse.workbooks(), deliveries_df, WORKBOOK_KEY)
    entity_counts_df = fill_entity_counts(statuses_df, warehouse.record_counts())
    files_df = DELIVERED_FILES.read(warehouse.release)
    return entity_counts_df.join(
        files_df, list(DELIVERED_FILES.key), "left"
    ).selectExpr(
        *DELIVERED_FILES.key,
        "if(reason = 'broken_rules', 'broken_rule', coalesce(reason, status)) AS status",
        "rows_read",
        "records AS rows_stored",
    )
