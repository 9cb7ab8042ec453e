"""Running totals and lag values over groups that may be too large for one task.

A window function processes each group in a single task. These operators split the rows into blocks,
add a carry row to each block that summarises the preceding blocks, and apply the window per block.
They scan their input more than once, so it should be materialised.

``block`` is an expression that is non-decreasing in the group's sort order, with a bounded number
of rows per value. If it is omitted, the rows are range-partitioned and materialised again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tumbleturn.scratch import materialise

_BLOCK, _CARRY = "_block", "_carry"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``."""
    df = _assign_blocks(df, keys, order_by, block).withColumns(dict(amounts))
    preceding_window = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = _within_block_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_carry_df = _add_carry_rows(
        df,
        keys,
        [F.sum(name).alias(name) for name in amounts],
        {name: F.sum(name).over(preceding_window) for name in amounts},
    )
    totals = {name: F.zeroifnull(F.sum(name).over(running_window)) for name in amounts}
    return _drop_carry_rows(with_carry_df.withColumns(totals))


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``, null for each group's first row."""
    with_carry_df = _add_carry_rows(
        _assign_blocks(df, keys, order_by, block),
        keys,
        [F.max_by(value_col, F.struct(*order_by)).alias(value_col)],
        {value_col: F.lag(value_col).over(_cross_block_window(keys))},
    )
    return _drop_carry_rows(
        with_carry_df.withColumn(
            output_col, F.lag(value_col).over(_within_block_window(keys, order_by))
        )
    )


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_BLOCK)


def _within_block_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys, _BLOCK).orderBy(
        F.asc_nulls_last(_CARRY), *order_by
    )


def _assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
) -> DataFrame:
    if block is not None:
        return df.withColumn(_BLOCK, block)
    # Spark resamples the range boundaries for every plan, so materialise to keep block ids stable.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialise(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))


def _add_carry_rows(
    df: DataFrame,
    keys: Sequence[str],
    block_aggs: Sequence[Column],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a carry row, built from earlier blocks' aggregates, to all but a group's first block."""
    has_previous_block = F.row_number().over(_cross_block_window(keys)) > 1
    blocks_df = df.groupBy(*keys, _BLOCK).agg(*block_aggs)
    carry_df = blocks_df.withColumns(
        {**carry_exprs, _CARRY: has_previous_block}
    ).filter(_CARRY)
    return df.unionByName(carry_df, allowMissingColumns=True)


def _drop_carry_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull(_CARRY)).drop(_BLOCK, _CARRY)
