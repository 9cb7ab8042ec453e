"""Estimate pool speed factors, controlling for swimmer ability.

A swim's deviation is its log time minus the mean for its event type and age group. Ridge regression
models it as a swimmer effect plus a pool effect. Both sets of effects grow with the league, so they
stay in DataFrames. The swimmer effects are eliminated from the normal equations, and the reduced
system for the pool effects x,

    (diag(own_weight) - L'L) x = target,

is solved by the conjugate gradient method. L has one row per swimmer who swam in multiple pools.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import IterationCheckpointer, materialise
from tumbleturn.views.results import v_race_results, filter_valid_swims

_MAX_ITERATIONS = 500


def fit_pool_effects(
    results: DataFrame, reg_param: float = 5.0, tolerance: float = 2e-4
) -> DataFrame:
    """Fit each pool's ``time_factor`` (above 1 is slow) to within ``tolerance`` in log space."""
    swimmer_pools = _aggregate_swimmer_pools(results, reg_param)
    # Single-pool swimmers add no off-diagonal terms, so they are accounted for before iterating.
    links = materialise(
        swimmer_pools.filter("swims < swimmer_swims").selectExpr(
            "swimmer_id", "pool_location", "swims / sqrt(swimmer_weight) AS link"
        )
    )
    swim_share = F.expr("swims / swimmer_weight")
    absorbed_weight = F.col("swims") * swim_share
    pool_weight = F.sum("swims") + reg_param
    pools = swimmer_pools.groupBy("pool_location").agg(
        F.sum("swims").alias("swims"),
        (
            pool_weight - F.sum(absorbed_weight * F.expr("int(swims = swimmer_swims)"))
        ).alias("own_weight"),
        (pool_weight - F.sum(absorbed_weight)).alias("diagonal"),
        (reg_param * (1 + F.sum(swim_share))).alias("row_sum"),
        F.sum(F.col("deviation") - swim_share * F.col("swimmer_deviation")).alias(
            "target"
        ),
    )
    pool_effects = _solve_conjugate_gradient(materialise(pools), links, tolerance)
    return pool_effects.select(
        "pool_location", "swims", F.exp("effect").alias("time_factor")
    )


def pool_speed_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a speed factor per pool for normalising times across pools."""
    return fit_pool_effects(v_race_results(spark, tables_dir))


def _aggregate_swimmer_pools(results: DataFrame, reg_param: float) -> DataFrame:
    """Aggregate swim count and deviation per swimmer and pool, and join per-swimmer totals."""
    group_keys = ["event_type_id", "division_label"]
    swim_totals = materialise(
        filter_valid_swims(results)
        .groupBy("swimmer_id", "pool_location", *group_keys)
        .agg(
            F.count("*").alias("swims"), F.sum(F.log("time_seconds")).alias("log_time")
        )
    )
    group_means = swim_totals.groupBy(group_keys).agg(
        F.expr("sum(log_time) / sum(swims) AS mean")
    )
    swimmer_pools = materialise(
        lookup(swim_totals, group_means, group_keys)
        .groupBy("swimmer_id", "pool_location")
        .agg(
            F.sum("swims").alias("swims"),
            F.expr("sum(log_time - swims * mean) AS deviation"),
        )
    )
    swimmer_totals = swimmer_pools.groupBy("swimmer_id").agg(
        F.sum("swims").alias("swimmer_swims"),
        (F.sum("swims") + reg_param).alias("swimmer_weight"),
        F.sum("deviation").alias("swimmer_deviation"),
    )
    return lookup(swimmer_pools, swimmer_totals, ["swimmer_id"])


def _solve_conjugate_gradient(
    pools: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each pool's ``effect``, collecting only three scalars to the driver per iteration.

    The matrix has positive row sums and non-positive off-diagonal entries, so each effect's error
    is bounded by ``max(abs(residual) / row_sum)``. This bound is the convergence criterion.
    """
    scaled_residual = F.expr("residual / diagonal")
    state = pools.selectExpr(
        "*", "0D AS effect", "target AS residual", "0D AS direction"
    )
    checkpointer = IterationCheckpointer()
    previous_norm = float("inf")
    for _ in range(_MAX_ITERATIONS):
        norm, error_bound = state.agg(
            F.sum(F.col("residual") * scaled_residual),
            F.expr("max(abs(residual) / row_sum)"),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        direction = scaled_residual + F.col("direction") * (norm / previous_norm)
        state = checkpointer.store(
            _with_matrix_product(state.withColumn("direction", direction), links)
        )
        step_size = norm / state.selectExpr("sum(direction * product)").first()[0]
        updates = {
            "effect": F.col("effect") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("product"),
        }
        state = state.withColumns(updates)
        previous_norm = norm
    raise RuntimeError(
        f"Pool effects did not settle within {_MAX_ITERATIONS} iterations"
    )


def _with_matrix_product(state: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``product`` to the system matrix multiplied by the ``direction`` vector."""
    per_swimmer = (
        lookup(links, state.select("pool_location", "direction"), ["pool_location"])
        .groupBy("swimmer_id")
        .agg(F.expr("sum(link * direction) AS pull"))
    )
    per_pool = (
        lookup(links, per_swimmer, ["swimmer_id"])
        .groupBy("pool_location")
        .agg(F.expr("sum(link * pull) AS pull"))
    )
    product = F.expr("own_weight * direction - zeroifnull(pull)")
    return (
        state.join(per_pool, "pool_location", "left")
        .withColumn("product", product)
        .drop("pull")
    )
