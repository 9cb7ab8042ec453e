"""Exact ranks and medians in groups of any size.

Each group is first reduced to its distinct scores, so only those need to be sorted together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ordered import with_running_totals

# Cumulative counts are computed in blocks a tenth of a unit wide, such as a tenth of a second.
_BLOCKS_PER_UNIT = 10


def _dense_rank(keys: Sequence[str], score_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(c) for c in score_cols)
    )
    return F.dense_rank().over(window)


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the dense rank within each group by ``score_cols`` in descending order.

    Intended for low-cardinality scores such as points and wins. The input is scanned more than
    once, so it should be materialised.
    """
    rank = _dense_rank(keys, score_cols).cast("long")
    distinct_scores_df = df.select(*keys, *score_cols).distinct()
    return lookup(
        df, distinct_scores_df.withColumn(rank_col, rank), [*keys, *score_cols]
    )


def filter_top_ranks(
    df: DataFrame,
    keys: Sequence[str],
    score_cols: Sequence[str],
    max_rank: int,
    rank_col: str,
) -> DataFrame:
    """Return the rows of :func:`with_dense_rank` ranked up to ``max_rank``, in a single pass.

    Spark limits each input partition to its own top ranks before the shuffle.
    """
    ranked_df = df.withColumn(rank_col, _dense_rank(keys, score_cols)).filter(
        F.col(rank_col) <= max_rank
    )
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the position range of each distinct number in its group, sorted in ascending order.

    There is one row per group and non-null ``value_col``, with the 1-based ``first_position`` and
    ``last_position`` of the rows with that value. ``first_position`` is equivalent to ``rank()``.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    block = F.rint(F.col(value_col) * _BLOCKS_PER_UNIT)
    positions_df = with_running_totals(
        counts_df, keys, [value_col], {"last_position": F.col("_ties")}, block
    )
    first_position = F.expr("last_position - _ties + 1").alias("first_position")
    return positions_df.select(*keys, value_col, first_position, "last_position")


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` n and lower ``median``, the value at position ceil(n / 2)."""
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("size"))
    return (
        lookup(value_positions(df, keys, value_col), sizes_df, keys)
        .filter("(size + 1) div 2 BETWEEN first_position AND last_position")
        .select(*keys, F.col(value_col).alias("median"), "size")
    )
