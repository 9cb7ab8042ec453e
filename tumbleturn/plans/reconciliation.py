"""Reconcile loaded data against the clubs' expected counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.entities import ALL_ENTITIES, ENTITIES
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import join_counts, without_match
from tumbleturn.operators.records import as_records, as_table
from tumbleturn.plans.warehouse import Warehouse
from tumbleturn.sources.csv_files import read_csv
from tumbleturn.sources.releases import create_overwrite_draft

CHECKS = (
    *(f"rows:{name}" for name in ENTITIES),
    "empty_lanes",
    "raced_without_nominating",
)

_CHECK_KEYS = ["club_id", "check_name"]


def compute_check_counts(records_df: DataFrame) -> DataFrame:
    """Return the non-zero ``count`` per club and check. Expects one workbook's records per club.

    The checks count the records of each entity, the lanes without a swimmer, and the distinct
    swimmers who have a lane but no nomination.
    """
    lanes_df = as_table(records_df, ENTITIES["race_lanes"], ["club_id"]).select(
        "club_id", "swimmer_id"
    )
    nominations_df = as_table(records_df, ENTITIES["nominations"], ["club_id"]).select(
        lanes_df.columns
    )
    participants_df = lanes_df.filter("swimmer_id IS NOT NULL").distinct()
    check_inputs = {
        "'rows:' || entity": records_df,
        "'empty_lanes'": lanes_df.filter("swimmer_id IS NULL"),
        "'raced_without_nominating'": without_match(
            participants_df, nominations_df.distinct(), lanes_df.columns
        ),
    }
    labelled_dfs = (
        df.selectExpr("club_id", f"{name_expr} AS check_name")
        for name_expr, df in check_inputs.items()
    )
    return union_all(labelled_dfs).groupBy(_CHECK_KEYS).count()


def compare_counts(
    warehouse: Warehouse, expected_df: DataFrame, report_dir: str | None = None
) -> DataFrame:
    """Export and return ``expected_counts``, which compares each club's actual and expected counts.

    Every club in the warehouse or ``expected_df`` gets all 16 checks; ``passed`` is null for checks
    with no expected count. An unknown check name has a null ``actual`` and fails. A check with
    conflicting expected counts gets one row per count.
    """
    expected_df = expected_df.select(
        *_CHECK_KEYS, F.col("expected").cast("long")
    ).distinct()
    records_df = union_all(
        as_records(warehouse.table(entity.name), entity, ["club_id"])
        for entity in ALL_ENTITIES
    )
    clubs_df = (
        warehouse.workbooks()
        .filter("club_id IS NOT NULL")
        .unionByName(expected_df.select("club_id"), allowMissingColumns=True)
        .groupBy("club_id")
        .agg(
            F.expr(
                "max(revision) FILTER (WHERE status = 'published') AS published_revision"
            )
        )
    )
    checks_df = clubs_df.withColumn("check_name", F.explode(F.lit(list(CHECKS))))
    report_df = (
        join_counts(checks_df, compute_check_counts(records_df), _CHECK_KEYS)
        .join(expected_df, _CHECK_KEYS, "full")
        .selectExpr(
            *_CHECK_KEYS,
            "published_revision",
            "count AS actual",
            "expected",
            "count - expected AS difference",
            "if(expected IS NULL, NULL, count <=> expected) AS passed",
        )
    )
    draft = create_overwrite_draft(expected_df.sparkSession, report_dir)
    draft.write("expected_counts", report_df)
    return draft.export().read("expected_counts")


def reconcile_counts(
    spark: SparkSession,
    warehouse_dir: str,
    expected_csv: str,
    report_dir: str | None = None,
) -> DataFrame:
    """Reconcile a warehouse against a CSV file of club_id, check_name and expected count."""
    expected_df = read_csv(
        spark, [expected_csv], "club_id bigint, check_name string, expected bigint"
    )
    return compare_counts(Warehouse.open(spark, warehouse_dir), expected_df, report_dir)
