"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import with_normalised_ids
from tumbleturn.operators.frames import union_all
from tumbleturn.sources.releases import publish
from tumbleturn.sources.tables import Season
from tumbleturn.views.results import v_race_results, filter_valid_swims

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_LOG2_REGISTERS = 14

# Frequent-items sketches are first merged into this many groups, so no task receives them all.
_MERGE_GROUPS = 256


def estimate_time_percentiles(results: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile times per event type and age group."""
    quantiles = F.percentile_approx("time_seconds", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        filter_valid_swims(results)
        .groupBy("event_type_id", "division_label")
        .agg(F.count("*").alias("swims"), quantiles.alias("times"))
        .selectExpr(
            "* EXCEPT (times)", "times[0] AS p10", "times[1] AS p50", "times[2] AS p90"
        )
    )


def build_weekly_swimmer_sketches(results: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of entered swimmers per age group and week."""
    return results.groupBy("division_label", "week").agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("swimmer_id", _LOG2_REGISTERS).alias("sketch"),
    )


def estimate_swimmers_per_span(sketches: DataFrame) -> DataFrame:
    """Count entries and estimate distinct swimmers for every week range in each age group."""
    weeks = F.collect_list("week").over(Window.partitionBy("division_label"))
    week = F.col("week")
    return (
        sketches.withColumn("weeks", weeks)
        .withColumn(
            "first_week", F.explode(F.filter("weeks", lambda start: start <= week))
        )
        .withColumn("last_week", F.explode(F.filter("weeks", lambda end: end >= week)))
        .groupBy("division_label", "first_week", "last_week")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("swimmers_estimate"),
        )
    )


def find_frequent_ids(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find every ``swimmer_id`` that appears in at least a ``min_support`` fraction of the rows.

    Each partition emits one frequent-items sketch instead of a count per ID. The frequency error
    is below ``min_support / 5`` and the reporting threshold is ``0.75 * min_support``, so IDs
    below ``min_support / 2`` are never returned.
    """
    k = round(2 / min_support)
    max_items_tracked = round(20 / min_support)
    partial_sketches = (
        df.filter("swimmer_id IS NOT NULL")
        .groupBy(F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(swimmer_id, {max_items_tracked}) AS sketch"
            ),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        # Group by a constant so empty input yields no rows, as there would be no sketch to read.
        partial_sketches.groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(F.inline("top").alias("swimmer_id", "rows_estimate"), "total_rows")
        .filter(F.col("rows_estimate") >= F.col("total_rows") * (0.75 * min_support))
    )


def approx_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate league-wide time percentiles per event type and age group."""
    return estimate_time_percentiles(v_race_results(spark, tables_dir))


def approx_distinct_swimmers(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``weekly_sketches`` and use them to estimate distinct swimmers per week range."""
    sketches = build_weekly_swimmer_sketches(v_race_results(spark, tables_dir))
    release = publish(spark, out_dir, {"weekly_sketches": sketches})
    return estimate_swimmers_per_span(release.read("weekly_sketches"))


def approx_overused_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find placeholder swimmer IDs with implausibly many lanes or nominations for one person."""
    season = Season.from_folder(spark, tables_dir)
    tables = {
        "race_lanes": season["race_lanes"],
        "nominations": with_normalised_ids(season["nominations"]),
    }
    return union_all(
        find_frequent_ids(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
