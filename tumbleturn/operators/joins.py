"""Skew-tolerant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleturn.operators.grouping import PARTITION_COLUMN
from tumbleturn.scratch import materialise


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``keys``, using null-safe equality.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions at run
    time. It skips this when a join shares its shuffle with an aggregation or another join on the
    same keys; null-safe equality gives this join its own shuffle, so it can always be split. If
    ``keys`` includes ``PARTITION_COLUMN``, co-partitioned inputs are joined without a shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = (
        f"`{key}` {'=' if key == PARTITION_COLUMN else '<=>'} `{alias}`"
        for key, alias in aliases.items()
    )
    join_condition = F.expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a match in ``table``, which must be unique on ``keys``."""
    return lookup(rows, table.select(*keys), keys, "left_semi")


def without_match(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no match in ``table`` (anti join), which must be unique on ``keys``."""
    return lookup(rows, table.select(*keys), keys, "left_anti")


def join_counts(rows: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``counts``, filling missing counts with 0. Both inputs must have unique keys."""
    count_cols = [name for name in counts.columns if name not in keys]
    return rows.join(counts, list(keys), "left").fillna(0, count_cols)


def with_group_aggregate(
    rows: DataFrame, keys: Sequence[str], output_col: str, agg_expr: Column
) -> DataFrame:
    """Add a per-group aggregate, or a global one if ``keys`` is empty. Scans ``rows`` twice."""
    agg_df = rows.groupBy(*keys).agg(agg_expr.alias(output_col))
    return (
        lookup(rows, agg_df, keys)
        if keys
        else rows.withColumn(output_col, agg_df.scalar())
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    tile_rows: int = 64,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    Small inputs can produce a huge output, which Spark's skew handling does not detect. Keys with
    more than ``tile_rows`` left rows are therefore split into tiles by hashing ``left_id``, and
    their right rows are replicated to every tile. Other keys are not replicated. Scans ``left``
    twice.
    """
    tile_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    hot_keys = materialise(tile_counts.filter("_tiles > 1"))
    num_tiles = F.coalesce("_tiles", F.lit(1))
    left_salt = F.pmod(F.xxhash64(left_id), num_tiles)
    right_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = (
        lookup(left, hot_keys, keys, "left")
        .withColumn("_tile", left_salt)
        .drop("_tiles")
    )
    right = (
        lookup(right, hot_keys, keys, "left")
        .withColumn("_tile", right_salts)
        .drop("_tiles")
    )
    # Force a sort-merge join: a broadcast join would keep the input splits and defeat the salting.
    return left.hint("merge").join(right, [*keys, "_tile"]).drop("_tile")
