"""Validate workbooks against the rules of the 14 entities before loading."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.sheets import (
    RECORD_ID,
    classify_rows,
    clean_records,
    build_flagged_records,
    parse_numeric_cells,
)
from tumbleturn.entities import ALL_ENTITIES, ENTITIES, WORKBOOK_KEY, Entity
from tumbleturn.operators.constraints import (
    Rule,
    find_invalid_values,
    find_foreign_key_violations,
    find_duplicate_keys,
    get_value_rules,
)
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import join_counts
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import read_table


def build_inventory(
    sheet_rows: DataFrame, file_outcomes: DataFrame | None = None
) -> DataFrame:
    """Return one row per workbook with its extraction ``status`` and a ``detail`` on failure.

    The status is the first that applies of ``damaged``, ``missing_sheet``, ``junk_number`` and
    ``ok``. Files with no rows are included only if they appear in ``file_outcomes``.
    """
    expected_sheets = [entity.sheet for entity in ALL_ENTITIES]
    known_sheet = F.when(F.col("sheet").isin(expected_sheets), F.col("sheet"))
    sheets = sheet_rows.select(*WORKBOOK_KEY, known_sheet.alias("sheet")).distinct()
    cell_location = F.format_string("%s row %d: %s", "entity", "source_row", "field")
    status_inputs = [
        sheets.withColumn("error", F.lit(None).cast("string")),
        parse_numeric_cells(sheet_rows)
        .filter("status = 'junk'")
        .select(*WORKBOOK_KEY, cell_location.alias("junk")),
    ]
    if file_outcomes is not None:
        status_inputs.append(file_outcomes)
    by_workbook = union_all(status_inputs, pad=True).groupBy(*WORKBOOK_KEY)
    missing_sheets = F.array_join(
        F.array_except(F.lit(expected_sheets), F.collect_set("sheet")), ", "
    )
    return by_workbook.agg(
        F.min("error").alias("error"),
        F.nullif(missing_sheets, F.lit("")).alias("missing"),
        F.min("junk").alias("junk"),
    ).selectExpr(
        *WORKBOOK_KEY,
        """CASE WHEN error IS NOT NULL THEN 'damaged'
                WHEN missing IS NOT NULL THEN 'missing_sheet'
                WHEN junk IS NOT NULL THEN 'junk_number'
                ELSE 'ok' END AS status""",
        "coalesce(error, missing, junk) AS detail",
    )


def find_violations(records: DataFrame) -> DataFrame:
    """Return all rule violations; a duplicate key is reported once, at its first record.

    ``records`` is scanned four times, so it should be materialised first.
    """
    duplicate_keys = find_duplicate_keys(
        records, ALL_ENTITIES, WORKBOOK_KEY
    ).withColumnsRenamed(
        {"first_row": "source_row", "rule_name": "field", "key_value": "bad_value"}
    )
    check_results = [
        find_invalid_values(records, ALL_ENTITIES),
        duplicate_keys,
        find_foreign_key_violations(records, ALL_ENTITIES, WORKBOOK_KEY),
    ]
    return union_all(
        df.select(*RECORD_ID, "rule", "field", "bad_value") for df in check_results
    )


def validate_workbooks(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Return one row per workbook with its ``violations`` count and any ``reason`` to refuse it.

    A workbook with a null reason is valid: it has no extraction errors and no rule violations.
    """
    is_invalid_number = F.col("rule") == Rule.NUMBER
    counts = violations.groupBy(*WORKBOOK_KEY).agg(
        F.count_if(~is_invalid_number).alias("violations"),
        F.count_if(is_invalid_number).alias("junk_numbers"),
    )
    return inventory.join(counts, list(WORKBOOK_KEY), "left").selectExpr(
        *WORKBOOK_KEY,
        "zeroifnull(violations) AS violations",
        """CASE WHEN status IS DISTINCT FROM 'ok' THEN coalesce(status, 'unlisted')
                WHEN junk_numbers > 0 THEN 'junk_number'
                WHEN violations > 0 THEN 'broken_rules' END AS reason""",
        "detail",
    )


def fill_entity_counts(workbooks: DataFrame, *entity_counts: DataFrame) -> DataFrame:
    """Expand each workbook to 14 entity rows and join ``entity_counts``, defaulting to zero."""
    rows = workbooks.withColumn("entity", F.explode(F.lit(list(ENTITIES))))
    for counts in entity_counts:
        rows = join_counts(rows, counts, [*WORKBOOK_KEY, "entity"])
    return rows


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the required fields that are empty in workbook records."""
    return _run_value_check(spark, tables_dir, Rule.NOT_NULL).drop("bad_value")


def check_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return values outside their field's allowed set (case- and whitespace-sensitive)."""
    return _run_value_check(spark, tables_dir, Rule.ENUM)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the integers in workbook records that are outside their field's bounds."""
    violations = _run_value_check(spark, tables_dir, Rule.RANGE)
    return violations.withColumn("bad_value", F.col("bad_value").cast("int"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the duplicate primary keys of each entity within a workbook."""
    records, entities = _load_records_for_check(spark, tables_dir, lambda entity: True)
    return find_duplicate_keys(
        records, entities, WORKBOOK_KEY, [Rule.PRIMARY_KEY]
    ).drop("rule", "rule_name")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a workbook's duplicate lane numbers, lanes or swimmers in a race, and nominations."""
    records, entities = _load_records_for_check(
        spark, tables_dir, lambda entity: bool(entity.unique)
    )
    violations = find_duplicate_keys(records, entities, WORKBOOK_KEY, [Rule.UNIQUE])
    return violations.drop("entity", "rule", "last_row")


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the foreign key values with no parent record in the same workbook."""
    records = materialise(clean_records(read_table(spark, tables_dir, "sheet_rows")))
    violations = find_foreign_key_violations(records, ALL_ENTITIES, WORKBOOK_KEY)
    return violations.select(*RECORD_ID, "field", "parent", "bad_value")


def row_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the row counts of each workbook's 14 sheets: header, filler, dropped or clean."""
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    role = F.col("role")
    classified_rows = classify_rows(sheet_rows)
    flagged_records = build_flagged_records(sheet_rows)
    role_counts = classified_rows.groupBy(*WORKBOOK_KEY, "entity").agg(
        F.count("*").alias("source_rows"),
        F.count_if(role == "header").alias("header_rows"),
        F.count_if(role == "filler").alias("filler_rows"),
    )
    dedupe_counts = flagged_records.groupBy(*WORKBOOK_KEY, "entity").agg(
        F.count_if("dropped").alias("duplicates_dropped"),
        F.count_if(~F.col("dropped")).alias("clean_rows"),
    )
    return fill_entity_counts(
        sheet_rows.select(*WORKBOOK_KEY).distinct(), role_counts, dedupe_counts
    )


def _load_records_for_check(
    spark: SparkSession, tables_dir: str, predicate: Callable[[Entity], bool]
) -> tuple[DataFrame, list[Entity]]:
    """Return the cleaned records of the entities matching ``predicate``, and those entities."""
    entities = [entity for entity in ALL_ENTITIES if predicate(entity)]
    return (
        clean_records(read_table(spark, tables_dir, "sheet_rows"), entities),
        entities,
    )


def _run_value_check(spark: SparkSession, tables_dir: str, rule: Rule) -> DataFrame:
    records, entities = _load_records_for_check(
        spark,
        tables_dir,
        lambda entity: any(rule in get_value_rules(field) for field in entity.fields),
    )
    return find_invalid_values(records, entities, [rule]).select(
        *RECORD_ID, "field", "bad_value"
    )
