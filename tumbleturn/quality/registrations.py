"""Detect duplicate registrations, as opposed to different people with the same name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.text import trimmed
from tumbleturn.operators.joins import tiled_join, semi_join
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import read_table

# Columns that must match exactly for two registrations to be duplicate candidates.
_BLOCKING_KEYS = ("dob", "gender")


def find_likely_duplicates(swimmers: DataFrame) -> DataFrame:
    """Return swimmer pairs with the same birth date and gender and names at most one edit apart.

    Names are trimmed and lowercased before comparison. Swimmers who share a birth date are never
    cross joined, so the cost scales with the number of matching pairs even if a third of the
    registrations use a placeholder date.
    """
    name = F.lower(F.concat_ws(" ", trimmed("first_name"), trimmed("last_name")))
    registrations = swimmers.select(
        *_BLOCKING_KEYS, name.alias("name"), "swimmer_id", "division_id"
    )
    name_counts = materialise(registrations.groupBy(*_BLOCKING_KEYS, "name").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *_BLOCKING_KEYS, "name", "name AS other_name"
    )
    name_pairs = exact_matches.unionByName(
        _find_single_edit_pairs(name_counts.drop("count"))
    )

    left = materialise(registrations.join(name_pairs, [*_BLOCKING_KEYS, "name"]))
    right = registrations.toDF(
        *_BLOCKING_KEYS, "other_name", "other_id", "other_division"
    )
    return (
        tiled_join(left, right, [*_BLOCKING_KEYS, "other_name"], left_id="swimmer_id")
        .filter("name <> other_name OR swimmer_id < other_id")
        .selectExpr(
            "least(swimmer_id, other_id) AS swimmer_a",
            "greatest(swimmer_id, other_id) AS swimmer_b",
            "int(name <> other_name) AS name_edits",
            "division_id = other_division AS same_division",
        )
    )


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of likely duplicate registrations across all clubs."""
    return find_likely_duplicates(read_table(spark, tables_dir, "swimmers"))


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return pairs of names with the same birth date and gender and an edit distance of 1.

    Two distinct names are one edit apart if and only if deleting a character from one gives the
    other, or deleting the same position from both gives the same string. Each name therefore gets
    one hash signature per deletion position (0 for none), and names are joined on that signature.
    """
    deletions = names.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("name")))
    )
    signatures = deletions.withColumn(
        "signature", F.xxhash64(*_BLOCKING_KEYS, _delete_character("name", "cut"))
    )
    # Nearly all signatures are unique. Counting them shuffles only the 8-byte hash, not the name.
    shared_signatures = materialise(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    candidates = materialise(semi_join(signatures, shared_signatures, ["signature"]))
    other_candidates = candidates.withColumnsRenamed(
        {"name": "other_name", "cut": "other_cut"}
    )
    return (
        tiled_join(
            candidates, other_candidates, [*_BLOCKING_KEYS, "signature"], left_id="name"
        )
        .filter("name < other_name AND (cut = other_cut OR cut = 0 OR other_cut = 0)")
        .filter(F.levenshtein("name", "other_name", 1) == 1)
        .select(*_BLOCKING_KEYS, "name", "other_name")
        .distinct()
    )


def _delete_character(text_col: str, position_col: str) -> Column:
    return F.concat(
        F.left(text_col, F.col(position_col) - 1),
        F.substr(text_col, F.col(position_col) + 1),
    )
