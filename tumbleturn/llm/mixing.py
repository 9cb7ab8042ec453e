"""Temperature-based source mixing, which upsamples small sources and downsamples large ones.

A source's weight is its token share raised to an exponent: 1 preserves the original distribution
and 0 makes it uniform. A token budget is allocated according to these weights. Each source's
documents are grouped into blocks, which are reshuffled every epoch and read until the quota is met.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleturn.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    select_texts,
    word_count,
)
from tumbleturn.llm.tasks import stored_result
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import materialise

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, token budget and epoch limit for a mix.

    ``evenness`` interpolates the target entropy between the original source distribution (0) and a
    uniform one (1). The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the
    corpus tokens. If any source would exceed ``max_epochs``, the exponent is increased until none
    does, so a very small source reduces evenness but never the budget.

    With ``thin_only``, the budget is instead the minimum number of tokens to keep. Nothing is
    repeated, and sources are downsampled only as much as the weights require. If that would leave
    too few tokens, the smallest sources are kept in full and the remaining budget is allocated to
    the others by weight.
    """

    evenness: float = 0.8
    max_epochs: float = 4.0
    budget_share: float = 1.0
    budget_tokens: int | None = None
    seed: int = 0
    thin_only: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or min(self.max_epochs, self.budget(1)) <= 0:
            raise ValueError(
                "Evenness lies from 0 to 1, and epochs and budget are positive"
            )
        if self.thin_only and self.max_epochs != 1:
            raise ValueError("A mix that only thins has max_epochs=1")

    def budget(self, corpus_tokens: float) -> float:
        """Return the token budget for a corpus of the given size."""
        if self.budget_tokens is None:
            return self.budget_share * corpus_tokens
        return self.budget_tokens


class Temperature(NamedTuple):
    """Sampling parameters: a source of n tokens gets n ^ ``exponent`` / ``scale`` of ``budget``."""

    exponent: float
    scale: float
    budget: float


def solve_temperature(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> Temperature:
    """Solve for the exponent by bisection, given distinct source sizes and their frequencies."""
    if not len(sizes):
        return Temperature(1.0, 1.0, 0.0)
    sizes = sizes.astype(float)
    budget = target.budget(sizes @ source_counts)
    if budget > target.max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} epochs of the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ source_counts

    def max_source_epochs(exponent: float) -> float:
        return (budget * weights(exponent) / sizes).max()

    target_entropy = (1 - target.evenness) * entropy(1) + target.evenness * entropy(0)
    if target.thin_only:
        exponent = _find_min_exponent(lambda x: entropy(x) <= target_entropy)
        return _downsample_sources(sizes, source_counts, exponent, budget)
    exponent = _find_min_exponent(
        lambda x: entropy(x) <= target_entropy
        and max_source_epochs(x) <= target.max_epochs
    )
    return Temperature(exponent, float(sizes**exponent @ source_counts), float(budget))


def source_quotas(doc_sizes: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Compute the size, ``weight`` and token ``quota`` of each ``source`` from ``n_tokens``."""
    totals = materialise(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
        )
    )
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, for any number of sources.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    params = solve_temperature(
        *(column.to_numpy() for column in histogram.columns), target
    )
    weight = F.pow("tokens", params.exponent) / params.scale
    if target.thin_only:
        weight = F.least(weight, F.col("tokens") / params.budget)
    quota = F.least(
        F.round(weight * params.budget), F.floor(F.col("tokens") * target.max_epochs)
    )
    return totals.withColumns(
        {
            "exponent": F.lit(params.exponent),
            "weight": weight,
            "quota": quota.cast("long"),
        }
    )


@stored_result
def mixing_plan(
    docs: DataFrame, target: MixTarget = MixTarget(), n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per document and ``epoch`` in the mix, with its source's ``weight``.

    Ordering by ``progress`` (0 to 1) interleaves the sources in proportion to their weights. Each
    source ends within half a document of its quota, and no document repeats until its source has
    completed an epoch. Null is treated as a separate source. ``n_tokens`` defaults to the word
    count plus one end token, and is at least 1. Rows are deduplicated by id, keeping the longest.
    """
    default_size = word_count(F.coalesce("text", F.lit(""))) + 1
    size = F.greatest(
        default_size if n_tokens is None else n_tokens.cast("long"), F.lit(1)
    )
    rows = select_texts(docs, F.struct(size.alias("n_tokens"), "source").alias("sized"))
    doc_sizes = materialise(
        rows.groupBy("doc_id")
        .agg(F.max("sized").alias("sized"))
        .select("doc_id", "sized.*")
    )
    quotas = source_quotas(doc_sizes, target)

    # Use sqrt(n) blocks for n documents, so both windows have about sqrt(n) rows per partition.
    block = F.pmod(F.xxhash64("doc_id", F.lit(target.seed)), F.ceil(F.sqrt("docs")))
    doc_offsets = materialise(
        lookup(doc_sizes, quotas.select("source", "docs"), ["source"])
        .withColumn("block", block)
        .withColumn(
            "offset",
            _shuffled_offset("n_tokens", ["source", "block"], "doc_id", target),
        )
    )
    blocks = doc_offsets.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    block_offset = _shuffled_offset("size", ["source", "epoch"], "block", target)
    block_schedule = (
        lookup(blocks, quotas, ["source"])
        .withColumn("epoch", F.expr("explode(sequence(0, quota div tokens))"))
        .withColumn("base", F.expr("epoch * tokens") + block_offset)
        .filter("base < quota")
        .select("source", "block", "epoch", "base", "quota", "weight", "exponent")
    )
    return (
        lookup(doc_offsets, block_schedule, ["source", "block"])
        .withColumn("progress", F.expr("(base + offset + n_tokens / 2) / quota"))
        .filter("progress <= 1")
        .select(
            "doc_id", "source", "epoch", "n_tokens", "progress", "weight", "exponent"
        )
    )


def mix_sources(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Resample documents according to :func:`mixing_plan`, keeping all columns."""
    plan = broadcast_if_small(mixing_plan(docs, target).select("doc_id")).alias("plan")
    unique_docs = deduplicate_by_doc_id(docs).alias("docs")
    return unique_docs.join(plan, F.col("docs.doc_id") == F.col("plan.doc_id")).select(
        "docs.*"
    )


def _shuffled_offset(
    size_col: str, partition_cols: list[str], id_col: str, target: MixTarget
) -> Column:
    """Return the exclusive prefix sum of ``size_col`` per partition, in seeded random order."""
    sort_key = F.xxhash64(F.lit(target.seed), *partition_cols, id_col)
    return F.sum(size_col).over(
        Window.partitionBy(partition_cols).orderBy(sort_key, id_col)
    ) - F.col(size_col)


def _downsample_sources(
    sizes: np.ndarray, source_counts: np.ndarray, exponent: float, min_tokens: float
) -> Temperature:
    """Allocate at least ``min_tokens`` tokens by weight, capping each source at its size."""
    order = np.argsort(sizes)
    sizes = sizes[order]
    source_counts = source_counts[order]
    # For each size, compute the multiplier required if all smaller sources are kept in full.
    capped_tokens = np.cumsum(sizes * source_counts) - sizes * source_counts
    remaining_weights = np.cumsum((sizes**exponent * source_counts)[::-1])[::-1]
    multiplier = max(
        sizes[0] ** (1 - exponent),
        ((min_tokens - capped_tokens) / remaining_weights).max(),
    )
    budget = np.minimum(sizes, multiplier * sizes**exponent) @ source_counts
    return Temperature(exponent, float(budget / multiplier), float(budget))


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies a monotonic predicate, by bisection."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
