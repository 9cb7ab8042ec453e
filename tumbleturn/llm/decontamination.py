"""Detect benchmark items in training documents, even with different numbers, names and units.

Both sides are canonicalised to templates and joined on their window hashes. Matches on neighbouring
diagonals form an occurrence, whose slots are then compared: in a reparameterised question, a
recurring value has the same replacement each time. Everything uses the DataFrame API, so no Python
runs on the executors.

Boilerplate, such as "which of the following is the best answer", would pair every document that
contains it with every item that contains it. If an item's boilerplate windows are insufficient
evidence on their own, they are compared only with documents that match another of its windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleturn.llm.canonical import canonicalise_token, is_slot, tokens, value
from tumbleturn.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    select_texts,
    semi_join_ids,
    anti_join_ids,
)
from tumbleturn.llm.diagonals import merge_diagonals
from tumbleturn.llm.tasks import stored_result
from tumbleturn.operators.joins import lookup, semi_join, without_match
from tumbleturn.scratch import materialise

# Windows occurring more often than this in the benchmark are boilerplate. Does not affect results.
BOILERPLATE_WINDOWS = 16

_COVERED_POSITIONS_EXPR = "explode(sequence(first, first + width - 1))"
_OCCURRENCE_KEY = ["doc_id", "item", "occurrence"]
# As a template, a window that is nearly all slots would match every table of numbers or list of
# names. Windows with fewer literal tokens than this must match by value.
_WINDOW_LITERALS = 2


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for a document span to count as a match for a benchmark item.

    Matching windows of ``window`` tokens, offset from each other by at most ``drift``, must cover
    ``tokens`` item tokens or a ``coverage`` fraction of the item, whichever is less. An item
    shorter than a window forms a single window; items under ``shortest_item`` tokens are skipped
    as too common. If slots differ, ``consistency`` is the minimum fraction of the item's recurring
    values that must be replaced consistently.
    """

    window: int = 8
    tokens: int = 13
    coverage: float = 0.8
    drift: int = 3
    shortest_item: int = 5
    consistency: float = 0.75

    def needed(self, length_col: str) -> Column:
        """Return the number of tokens that must match, given the item length in ``length_col``."""
        return F.least(F.lit(self.tokens), F.col(length_col) * self.coverage)


@stored_result
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per document span, from token ``start`` to ``end``, matching an item template.

    ``benchmark`` has item_id and text columns; items are deduplicated, and those without text are
    ignored. ``verdict`` is 'verbatim' if every slot has the item's original value, 'reparameterised'
    if the replacements are consistent, and 'inconsistent' otherwise. The first two set ``leak``.
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    items = materialise(
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
        .select("item_id", "item", tokens("text").alias("words"))
        .withColumn("item_tokens", F.size("words"))
        .filter(F.col("item_tokens") >= evidence.shortest_item)
    )
    aligned = materialise(_align_tokens(docs, items, evidence))
    occurrences = aligned.groupBy(_OCCURRENCE_KEY).agg(
        F.min("position").cast("long").alias("start"),
        (F.max("position") + 1).cast("long").alias("end"),
        (F.count("*") / F.max("item_tokens")).alias("coverage"),
    )
    verdict = (
        F.when(F.col("n_changed") == 0, "verbatim")
        .when(F.col("consistency") >= evidence.consistency, "reparameterised")
        .otherwise("inconsistent")
    )
    scored = occurrences.join(
        _compare_slots(aligned, docs, items), _OCCURRENCE_KEY, "left"
    )
    return (
        lookup(scored, items.select("item", "item_id"), ["item"])
        .select(
            "doc_id", "item_id", "start", "end", "coverage", "n_changed", "consistency"
        )
        .fillna({"n_changed": 0, "consistency": 1.0})
        .withColumns({"verdict": verdict, "leak": verdict != "inconsistent"})
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return anti_join_ids(
        docs, benchmark_matches(docs, benchmark, evidence).filter("leak")
    )


def _align_tokens(
    docs: DataFrame, items: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """Map ``item_position`` to document ``position`` for each occurrence with enough matches."""
    diagonals = (
        _matching_windows(docs, items, evidence)
        .withColumn("diagonal", F.expr("position - first"))
        .withColumn("item_position", F.expr(_COVERED_POSITIONS_EXPR))
        .groupBy("doc_id", "item", "item_tokens", "diagonal")
        .agg(F.collect_set("item_position").alias("covered"))
    )
    # A template such as "1 plus 2 plus 3" also matches itself at an offset, with lower coverage.
    best_position_expr = (
        "min_by(item_position + diagonal, struct(-size(covered), diagonal))"
    )
    return (
        merge_diagonals(diagonals, ["doc_id", "item"], evidence.drift)
        .withColumn("item_position", F.explode("covered"))
        .groupBy(*_OCCURRENCE_KEY, "item_tokens", "item_position")
        .agg(F.expr(best_position_expr).alias("position"))
        .withColumn("matched", F.count("*").over(Window.partitionBy(_OCCURRENCE_KEY)))
        .filter(F.col("matched") >= evidence.needed("item_tokens"))
    )


def _matching_windows(
    docs: DataFrame, items: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """Return the matching windows of document-item pairs that could meet the match threshold."""
    item_windows = materialise(_build_item_windows(items, evidence.window))
    hits = materialise(_find_matching_windows(docs, item_windows, evidence.window))
    boilerplate = materialise(_find_boilerplate_windows(item_windows, evidence))
    selective_hits = hits.join(
        without_match(item_windows, boilerplate, ["item", "hash", "first"]), "hash"
    )
    candidates = selective_hits.select("doc_id", "item").distinct()
    return selective_hits.unionByName(
        candidates.join(boilerplate, "item").join(hits, ["doc_id", "hash"])
    )


def _find_matching_windows(
    docs: DataFrame, item_windows: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``position`` and ``hash`` of each document window that also occurs in an item."""
    widths = [
        row.width for row in item_windows.select("width").distinct().take(window_size)
    ]
    forms = F.array(
        F.transform("words", lambda token: F.xxhash64(canonicalise_token(token))),
        _hash_token_values("words"),
    )
    windows = F.array(
        *(_hash_windows("form", F.lit(n)) for n in widths or [window_size])
    )
    return (
        docs.select("doc_id", tokens("text").alias("words"))
        .select("doc_id", F.explode(forms).alias("form"))
        .select("doc_id", F.explode(windows).alias("hashes"))
        .selectExpr("doc_id", "posexplode(hashes) AS (position, hash)")
        .join(broadcast_if_small(item_windows.select("hash")), "hash", "left_semi")
        .distinct()
    )


def _find_boilerplate_windows(
    item_windows: DataFrame, evidence: ContaminationCriteria
) -> DataFrame:
    """Return each item's frequent windows if their combined coverage is below the match threshold."""
    frequent_hashes = (
        item_windows.groupBy("hash")
        .count()
        .filter(F.col("count") > BOILERPLATE_WINDOWS)
    )
    frequent_windows = semi_join(item_windows, frequent_hashes, ["hash"])
    low_coverage_items = (
        frequent_windows.withColumn("item_position", F.expr(_COVERED_POSITIONS_EXPR))
        .groupBy("item", "item_tokens")
        .agg(F.size(F.collect_set("item_position")).alias("covered"))
        .filter(F.col("covered") < evidence.needed("item_tokens"))
    )
    return semi_join(frequent_windows, low_coverage_items, ["item"])


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Hash the windows of each item's template and of its variant for single-case text.

    Windows that are nearly all slots are hashed by their values instead.
    """
    templates = F.array(
        F.transform("words", lambda token: canonicalise_token(token)),
        F.transform("words", lambda token: canonicalise_token(token, names=False)),
    )
    window_tokens = F.slice("template", F.col("first") + 1, F.col("width"))
    n_literals = F.size(F.filter(window_tokens, lambda token: ~is_slot(token)))
    value_hash = F.xxhash64(F.slice("values", F.col("first") + 1, F.col("width")))
    return (
        items.withColumn("values", _hash_token_values("words"))
        .select("item", "item_tokens", "values", F.explode(templates).alias("template"))
        .withColumn("width", F.least("item_tokens", F.lit(window_size)))
        .withColumn("form", F.transform("template", lambda token: F.xxhash64(token)))
        .select(
            "*",
            F.posexplode(_hash_windows("form", F.col("width"))).alias("first", "hash"),
        )
        .withColumn(
            "hash",
            F.when(n_literals < _WINDOW_LITERALS, value_hash).otherwise(F.col("hash")),
        )
        .select("hash", "item", "item_tokens", "first", "width")
        .distinct()
    )


def _hash_token_values(words: str) -> Column:
    return F.transform(words, lambda token: F.xxhash64(value(token)))


def _hash_windows(hashes_col: str, width: Column) -> Column:
    starts = F.when(
        F.size(hashes_col) >= width,
        F.sequence(F.lit(1), F.size(hashes_col) - width + 1),
    )
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes_col, start, width))
    )


def _compare_slots(aligned: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count each occurrence's changed slots and score how consistently recurring values changed."""
    candidate_docs = semi_join_ids(
        docs, materialise(aligned.select("doc_id").distinct())
    )
    doc_slots = _extract_slots(candidate_docs, "doc_id", tokens("text")).toDF(
        "doc_id", "position", "found"
    )
    item_slots = _extract_slots(items, "item", F.col("words")).toDF(
        "item", "item_position", "original"
    )
    return (
        lookup(aligned, item_slots, ["item", "item_position"])
        .join(doc_slots, ["doc_id", "position"], "left")
        # A name cased differently in the document is not a slot there; it matched as a literal.
        .withColumn("found", F.coalesce("found", "original"))
        .groupBy(*_OCCURRENCE_KEY, "original", "found")
        .count()
        .groupBy(*_OCCURRENCE_KEY, "original")
        .agg(
            F.expr("sum(if(found = original, 0, count))").alias("changed"),
            F.expr("max(count) - 1").alias("alike"),
            F.expr("sum(count) - 1").alias("recurring"),
        )
        .groupBy(_OCCURRENCE_KEY)
        .agg(
            F.sum("changed").alias("n_changed"),
            F.try_divide(F.sum("alike"), F.sum("recurring")).alias("consistency"),
        )
    )


def _extract_slots(df: DataFrame, key: str, words: Column) -> DataFrame:
    """Return the key, position and value of every slot."""
    exploded = df.select(key, F.posexplode(words).alias("position", "token"))
    return exploded.filter(is_slot(canonicalise_token(exploded.token))).select(
        key, "position", value(exploded.token)
    )
