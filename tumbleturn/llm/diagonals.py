"""Group the matches between a document and a template by offset.

A match at word d of a document and word t of a template lies on the diagonal d - t. All matches of
one copy share a diagonal, and each inserted or deleted word shifts later matches to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_diagonals(
    diagonals: DataFrame, pair_cols: Sequence[str], max_gap: Column | int
) -> DataFrame:
    """Assign the same ``occurrence`` id to a pair's consecutive diagonals at most ``max_gap`` apart.

    The input has one row per diagonal, so a pair has no more rows than its two texts have words.
    """
    window_spec = Window.partitionBy(*pair_cols).orderBy("diagonal")
    starts_occurrence = (
        F.col("diagonal") - F.lag("diagonal").over(window_spec) > max_gap
    )
    return diagonals.withColumn(
        "occurrence", F.count_if(starts_occurrence).over(window_spec)
    )
