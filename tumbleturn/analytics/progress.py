"""Improvements, running averages and trends in swimmers' times over the season.

Each swimmer's swims are ordered by week, then ``source_row``. The shared guest ID is a skewed key
that can have billions of swims, which ``operators.ordered`` distributes across many tasks. This
reads the race results twice, so they should be materialised first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.functions.numbers import (
    OVERFLOW_SCALE_FACTOR,
    mean_time,
    to_milliseconds,
    split_time_for_sum,
    time_difference,
)
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.grouping import repartition_by_size, stretch
from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ordered import with_previous_value, with_running_totals
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.results import (
    filter_by_stroke,
    build_race_results,
    timed_swims,
    v_race_results,
    filter_valid_swims,
)

# Skew threshold: a swimmer with more swims than this is split across multiple tasks.
TASK_SWIMS = 100_000

_SEASON_ORDER = ("week", "source_row")
_SWIM_COLUMNS = ("source_row", "swimmer_id", "swimmer_name", "week", "time_seconds")


def compute_improvements(
    results: DataFrame, stroke: str = "freestyle", scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the seconds gained over the previous swim, omitting each swimmer's first swim."""
    swims = _filter_swims_by_stroke(results, stroke)
    swimmer_key = [*scope, "swimmer_id"]
    swims, block_key = _split_into_blocks(swims, swimmer_key)
    lagged_swims = with_previous_value(
        swims, swimmer_key, _SEASON_ORDER, "time_seconds", "previous", block_key
    )
    return lagged_swims.filter("previous IS NOT NULL").select(
        *scope,
        "source_row",
        "swimmer_id",
        "swimmer_name",
        "division_label",
        "week",
        F.col("time_seconds").alias("time_this_week"),
        F.col("previous").alias("prev_week_time"),
        time_difference("previous", "time_seconds").alias("improvement_seconds"),
    )


def get_top_improvements(
    results: DataFrame,
    stroke: str = "freestyle",
    limit: int = 15,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the ``limit`` largest improvements from :func:`compute_improvements` per ``scope``."""
    sort_order = [F.desc("improvement_seconds"), "swimmer_id", "week", "source_row"]
    return keep_first(
        compute_improvements(results, stroke, scope), scope, sort_order, limit
    )


def compute_running_averages(
    results: DataFrame, stroke: str = "freestyle", scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each swimmer's running swim count and mean time, including the current swim."""
    swims = _filter_swims_by_stroke(results, stroke)
    swimmer_key = [*scope, "swimmer_id"]
    measures = {"races_so_far": F.lit(1), **split_time_for_sum("time_seconds")}
    swims, block_key = _split_into_blocks(swims, swimmer_key)
    return with_running_totals(
        swims, swimmer_key, _SEASON_ORDER, measures, block_key
    ).select(
        *scope,
        *_SWIM_COLUMNS,
        mean_time("races_so_far").alias("running_avg_seconds"),
        "races_so_far",
    )


def get_swimmer_history(
    results: DataFrame, name: str | None, stroke: str = "freestyle"
) -> DataFrame:
    """Return the swims of all swimmers named ``name``, with a running mean per swimmer.

    If ``name`` is ``None``, the name with the most swims is used. ``races_so_far`` accumulates by
    week, so a swimmer's swims in the same week share the same count.
    """
    swims = _filter_swims_by_stroke(results, stroke)
    name_counts = (
        swims.groupBy("swimmer_name").count().orderBy(F.desc("count"), "swimmer_name")
    )
    target_name = name_counts.limit(1).drop("count").scalar() if name is None else name
    swims = materialise(swims.filter(F.col("swimmer_name") == target_name))

    running_count = F.sum("count").over(
        Window.partitionBy("swimmer_id").orderBy("week")
    )
    weekly_counts = swims.groupBy("swimmer_id", "week").count()
    weekly_counts = weekly_counts.select(
        "swimmer_id", "week", running_count.alias("races_so_far")
    )
    running_averages = compute_running_averages(swims, stroke).selectExpr(
        *_SWIM_COLUMNS, "running_avg_seconds AS running_avg"
    )
    return lookup(running_averages, weekly_counts, ["swimmer_id", "week"])


def compute_stroke_trends(
    results: DataFrame, plateau_ms_per_week: int = 100
) -> DataFrame:
    """Compute the mean, standard deviation and least-squares trend of times per swimmer and stroke.

    Groups with fewer than two distinct weeks are omitted. Sums use exact integer arithmetic, so
    constant times give a slope of exactly 0 and slopes at the plateau threshold are classified
    correctly. A statistic falls back to floating point only when an extreme time overflows the
    38-digit decimal precision.
    """
    swims = filter_valid_swims(results).select(
        "swimmer_id",
        "stroke_type",
        F.col("week").cast("decimal(10, 0)").alias("w"),
        to_milliseconds("time_seconds").cast("decimal(18, 0)").alias("t"),
        (F.col("time_seconds") * OVERFLOW_SCALE_FACTOR).alias("shrunk"),
        stretch().alias("stretch"),
    )
    swims = repartition_by_size(swims, "swimmer_id", "stroke_type", "stretch")
    terms = {"t": "t", "tt": "t * t", "wt": "w * t"}
    moments = swims.groupBy("swimmer_id", "stroke_type").agg(
        *map(F.expr, ("count(*) AS swims", "sum(w) AS w", "sum(w * w) AS ww")),
        *(
            F.expr(f"if(count(t) = count(*), try_sum({term}), NULL) AS {name}")
            for name, term in terms.items()
        ),
        (F.avg("shrunk") / OVERFLOW_SCALE_FACTOR).alias("rough_mean"),
        (F.stddev("shrunk") / OVERFLOW_SCALE_FACTOR).alias("rough_stddev"),
        (F.regr_slope("shrunk", "w") / OVERFLOW_SCALE_FACTOR).alias("rough_slope"),
    )
    scaled_week_variance = F.expr("swims * ww - w * w")
    scaled_time_variance = F.expr(
        "double(try_multiply(swims, tt) - try_multiply(t, t))"
    )
    scaled_covariance = F.expr(
        "try_subtract(try_multiply(swims, wt), try_multiply(w, t))"
    )

    def exceeds_plateau_threshold(direction: int) -> Column:
        exact_comparison = (
            scaled_covariance * direction > scaled_week_variance * plateau_ms_per_week
        )
        return F.coalesce(
            exact_comparison,
            F.col("rough_slope") * direction > plateau_ms_per_week / 1000,
        )

    trend = (
        F.when(exceeds_plateau_threshold(-1), "improving")
        .when(exceeds_plateau_threshold(1), "slowing")
        .otherwise("plateauing")
    )
    swim_count = F.col("swims")
    mean = F.col("t").cast("double") / swim_count / 1000
    stddev = F.sqrt(scaled_time_variance / swim_count / (swim_count - 1)) / 1000
    slope = scaled_covariance.cast("double") / (scaled_week_variance * 1000)
    return moments.filter(scaled_week_variance > 0).select(
        "swimmer_id",
        "stroke_type",
        "swims",
        F.coalesce(mean, "rough_mean").alias("mean_seconds"),
        F.coalesce(stddev, "rough_stddev").alias("stddev_seconds"),
        F.coalesce(slope, "rough_slope").alias("seconds_per_week"),
        trend.alias("trend"),
    )


def weekly_improvement(
    spark: SparkSession, tables_dir: str, stroke: str = "freestyle", limit: int = 15
) -> DataFrame:
    """Return the largest improvements between consecutive swims in a stroke."""
    return get_top_improvements(
        _materialise_swims(spark, tables_dir, stroke), stroke, limit
    )


def running_average(
    spark: SparkSession, tables_dir: str, stroke: str = "freestyle"
) -> DataFrame:
    """Return each swimmer's running mean time in a stroke over the season."""
    return compute_running_averages(
        _materialise_swims(spark, tables_dir, stroke), stroke
    )


def swimmer_running_average(
    spark: SparkSession,
    tables_dir: str,
    name: str | None = None,
    stroke: str = "freestyle",
) -> DataFrame:
    """Return swims with a running mean for ``name``, defaulting to the name with the most swims."""
    return get_swimmer_history(
        _materialise_swims(spark, tables_dir, stroke), name, stroke
    )


def swimmer_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each swimmer's trend (improving, plateauing or slowing) and variability per stroke."""
    return compute_stroke_trends(v_race_results(spark, tables_dir))


def _filter_swims_by_stroke(results: DataFrame, stroke: str) -> DataFrame:
    return timed_swims(results).filter(F.col("stroke_type") == stroke)


def _materialise_swims(spark: SparkSession, tables_dir: str, stroke: str) -> DataFrame:
    swims = timed_swims(
        build_race_results(
            filter_by_stroke(Season.from_folder(spark, tables_dir), stroke)
        )
    )
    return materialise(
        swims.select(*_SWIM_COLUMNS, "division_label", "stroke_type", "completed_flag")
    )


def _split_into_blocks(
    swims: DataFrame, swimmer: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the swims and a key that splits a swimmer's rows into blocks of at most one million.

    Each additional block needs a row summarising the preceding blocks, so only skewed keys are
    split and most swimmers get a single block.
    """
    swim_counts = swims.groupBy(*swimmer).agg(F.count("*").alias("_swims"))
    skewed_keys = materialise(swim_counts.filter(F.col("_swims") > TASK_SWIMS))
    block_key = F.when(
        F.isnotnull("_swims"), F.struct("week", stretch().alias("stretch"))
    )
    return lookup(swims, skewed_keys, swimmer, "left"), block_key
