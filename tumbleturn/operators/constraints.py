"""Find records that violate their entity's constraints.

Parquet does not enforce constraints, so each rule is checked with a query. The roughly one hundred
rules are defined in code and broadcast-joined to the records (see ``operators.records``). Columns
that identify a record are passed through to its violations.
"""

from collections.abc import Collection, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleturn.entities import NUMERIC_KINDS, Entity, Field, UniqueConstraint
from tumbleturn.functions.numbers import parsed_integer, parsed_number
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.grouping import (
    PARTITION_COLUMN,
    repartition_by_id,
    repartition_by_size,
    task_count,
    partition_id_for,
)
from tumbleturn.operators.joins import lookup


class Rule(StrEnum):
    """Constraint types that a record can violate."""

    NOT_NULL = "not_null"
    ENUM = "enum"
    RANGE = "range"
    NUMBER = "number"
    PRIMARY_KEY = "primary_key"
    UNIQUE = "unique"
    FOREIGN_KEY = "foreign_key"


VALUE_RULES = (Rule.NOT_NULL, Rule.ENUM, Rule.RANGE, Rule.NUMBER)
KEY_RULES = (Rule.PRIMARY_KEY, Rule.UNIQUE)

# Memory multiplier: a record takes a few bytes on disk but expands to several wide keys in memory.
_KEY_WEIGHT = 8


def get_value_rules(field: Field) -> list[Rule]:
    """Return the value-level rules that apply to ``field``."""
    is_applicable = {
        Rule.NOT_NULL: field.required,
        Rule.ENUM: bool(field.allowed),
        Rule.RANGE: field.low is not None or field.high is not None,
        Rule.NUMBER: field.kind in NUMERIC_KINDS,
    }
    return [rule for rule in VALUE_RULES if is_applicable[rule]]


def find_invalid_values(
    records: DataFrame,
    entities: Sequence[Entity],
    rules: Collection[Rule] = VALUE_RULES,
) -> DataFrame:
    """Return one row per value rule violation, with ``rule``, ``field`` and ``bad_value``.

    Nulls violate only ``NOT_NULL``, and unparseable numbers only ``NUMBER``. Requires no shuffle.
    """
    checks = [
        (
            entity.name,
            position,
            rule.value,
            field.name,
            field.allowed,
            field.low,
            field.high,
        )
        for entity in entities
        for position, field in enumerate(entity.fields)
        for rule in get_value_rules(field)
        if rule in rules
    ]
    schema = "position int, rule string, field string, allowed array<string>, low int, high int"
    rule = F.col("rule")
    value = F.col("bad_value")
    int_value = parsed_integer("bad_value")
    is_violation = (
        F.when(value.isNull(), rule == Rule.NOT_NULL)
        .when(rule == Rule.ENUM, ~F.array_contains("allowed", value))
        .when(
            rule == Rule.RANGE, (int_value < F.col("low")) | (int_value > F.col("high"))
        )
        .when(rule == Rule.NUMBER, parsed_number(value).isNull())
    )
    return (
        _join_rules(records, checks, schema)
        .withColumn("bad_value", F.get("fields", "position"))
        .filter(is_violation)
        .drop("fields", "position", "allowed", "low", "high")
    )


def find_duplicate_keys(
    records: DataFrame,
    entities: Sequence[Entity],
    scope: Sequence[str],
    rules: Collection[Rule] = KEY_RULES,
) -> DataFrame:
    """Return one row per primary or unique key value that is duplicated within ``scope``.

    The output has ``rule``, ``rule_name``, ``key_value``, the ``records`` count, and the min and
    max ``source_row`` as ``first_row`` and ``last_row``. Keys containing a null are ignored.
    """
    keyed_df, key_cols = _extract_keys(records, entities, rules)
    # Nearly every key is unique, so partial aggregation before the shuffle would only waste memory.
    group_keys = [*scope, "entity", "rule", "rule_name", *key_cols]
    return (
        repartition_by_size(
            keyed_df.select(*group_keys, "source_row"), *group_keys, weight=_KEY_WEIGHT
        )
        .groupBy(group_keys)
        .agg(
            F.concat_ws("|", *key_cols).alias("key_value"),
            F.count("*").alias("records"),
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
        )
        .filter("records > 1")
        .drop(*key_cols)
    )


def find_foreign_key_violations(
    records: DataFrame, entities: Sequence[Entity], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null foreign key with no matching ``parent`` key within ``scope``."""
    foreign_keys = [
        (entity.name, position, field.name, field.parent)
        for entity in entities
        for position, field in enumerate(entity.fields)
        if field.parent
    ]
    references = (
        _join_rules(records, foreign_keys, "position int, field string, parent string")
        .withColumn("bad_value", F.get("fields", "position"))
        .filter("bad_value IS NOT NULL")
        .drop("fields", "position")
    )
    parents = sorted({parent for *_, parent in foreign_keys})
    parent_keys = records.filter(F.col("entity").isin(parents)).selectExpr(
        *scope, "entity AS parent", "fields[0] AS bad_value"
    )
    join_keys = [*scope, "parent", "bad_value"]
    # Only league-wide IDs can be hot keys, so only unscoped joins need Spark's skew handling.
    if scope:
        num_partitions = task_count(records, _KEY_WEIGHT)
        references, parent_keys = (
            repartition_by_id(
                df.withColumn(
                    PARTITION_COLUMN, partition_id_for(num_partitions, *join_keys)
                ),
                num_partitions,
            )
            for df in (references, parent_keys)
        )
        join_keys = ["bad_value", *scope, "parent", PARTITION_COLUMN]
    # Avoid a broadcast: parent keys grow with the data and are far larger in memory than on disk.
    known_keys = parent_keys.distinct().withColumn("_known", F.lit(True)).hint("merge")
    orphans = (
        lookup(references, known_keys, join_keys, "left")
        .filter("_known IS NULL")
        .drop("_known", PARTITION_COLUMN)
    )
    return orphans.withColumn("rule", F.lit(Rule.FOREIGN_KEY))


def _join_rules(records: DataFrame, rules: list[tuple], schema: str) -> DataFrame:
    """Broadcast-join rules to records on entity name, the first element of each rule tuple."""
    rules_df = literal_table(records.sparkSession, rules, f"entity string, {schema}")
    return records.join(F.broadcast(rules_df), "entity")


def _extract_keys(
    records: DataFrame, entities: Sequence[Entity], rules: Collection[Rule]
) -> tuple[DataFrame, list[str]]:
    """Return one row per record and fully non-null key, along with the key column names."""
    key_rules = [
        (
            entity.name,
            rule.value,
            key.name,
            [entity.position(name) for name in key.fields],
        )
        for entity in entities
        for rule in rules
        for key in (
            entity.unique
            if rule == Rule.UNIQUE
            else [UniqueConstraint("key", entity.key)]
        )
    ]
    max_width = max(len(positions) for *_, positions in key_rules)
    key_cols = {
        f"_part_{index}": F.get("fields", F.get("positions", index))
        for index in range(max_width)
    }
    non_null_count_sql = " + ".join(f"int({column} IS NOT NULL)" for column in key_cols)
    keyed_df = (
        _join_rules(
            records, key_rules, "rule string, rule_name string, positions array<int>"
        )
        .withColumns(key_cols)
        .filter(f"{non_null_count_sql} = size(positions)")
        .drop("fields", "positions")
    )
    return keyed_df, list(key_cols)
