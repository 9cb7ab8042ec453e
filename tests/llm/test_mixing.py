"""Test temperature-based source mixing: solving for the exponent and sampling by weight."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text, make_dirty_docs
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm.mixing import MixTarget, mix_sources, mixing_plan, solve_temperature

SIZES = np.array([100, 1000, 50_000])
SOURCES = np.array([3, 2, 1])
DOCS_BY_SOURCE = {"hot": 900, "mid": 150, None: 90}
ROWS = [
    (
        1000 * source_index + n,
        None if n % 50 == 0 else generate_text(n, n % 19),
        None,
        source,
    )
    for source_index, (source, n_docs) in enumerate(DOCS_BY_SOURCE.items())
    for n in range(n_docs)
]


def entropy(exponent):
    weights = np.repeat(SIZES, SOURCES) ** exponent
    return -(weights / weights.sum()) @ np.log(weights / weights.sum())


@pytest.mark.parametrize("evenness", [0, 0.3, 0.8, 1])
def test_exponent_achieves_target_entropy(evenness):
    solution = solve_temperature(SIZES, SOURCES, MixTarget(evenness, max_epochs=100))
    target_entropy = entropy(1) + evenness * (np.log(6) - entropy(1))
    assert entropy(solution.exponent) == pytest.approx(target_entropy)
    assert solution.budget == SIZES @ SOURCES


def test_tiny_source_reduces_evenness_but_not_token_budget():
    target = MixTarget(max_epochs=1, budget_share=0.8)
    solution = solve_temperature(np.array([1, 10**9 - 1]), np.array([1, 1]), target)
    assert solution.budget == 0.8 * 10**9
    assert solution.budget / solution.scale == pytest.approx(1)


def test_fixed_budget_increases_exponent_to_respect_max_epochs():
    solution = solve_temperature(
        SIZES, SOURCES, MixTarget(1, max_epochs=3, budget_tokens=60_000)
    )
    assert solution.budget == 60_000
    assert 100**solution.exponent / solution.scale * 60_000 == pytest.approx(300)
    with pytest.raises(ValueError, match="epochs"):
        solve_temperature(SIZES, SOURCES, MixTarget(max_epochs=1, budget_tokens=60_000))


@pytest.fixture(scope="module")
def plan(spark):
    return mixing_plan(make_dirty_docs(documents(spark, ROWS), repeat=[1, 2001]))


def test_source_token_shares_match_weights_throughout_mix(plan):
    budget = sum(len((text or "").split()) + 1 for _, text, _, _ in ROWS)
    for progress in (0.4, 1):
        cumulative_df = (
            plan.filter(plan.progress <= progress)
            .groupBy("source", "weight")
            .sum("n_tokens")
        )
        source_totals = collect_sorted_rows(cumulative_df)
        assert sum(weight for _, weight, _ in source_totals) == pytest.approx(1)
        assert all(
            abs(tokens - progress * weight * budget) <= 10
            for _, weight, tokens in source_totals
        )


def test_documents_repeat_only_after_full_source_epoch(plan):
    epoch_counts = Counter(
        doc_id for doc_id, _ in set(collect_sorted_rows(plan, "doc_id", "epoch"))
    )
    assert epoch_counts.total() == plan.count()
    counts_by_source = {
        source: {epoch_counts[row[0]] for row in ROWS if row[3] == source}
        for source in DOCS_BY_SOURCE
    }
    assert counts_by_source == {"hot": {0, 1}, "mid": {1, 2}, None: {2, 3}}


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, plan):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    assert collect_sorted_rows(mixing_plan(docs)) == collect_sorted_rows(plan)
    assert collect_sorted_rows(
        mixing_plan(docs, MixTarget(seed=1)), "doc_id"
    ) != collect_sorted_rows(plan, "doc_id")


def test_mix_returns_one_full_row_per_plan_entry(spark, plan):
    docs = make_dirty_docs(documents(spark, ROWS), repeat=[1, 2001])
    rows_by_id = {row[0]: row for row in collect_sorted_rows(docs)}
    assert collect_sorted_rows(mix_sources(docs)) == [
        rows_by_id[doc_id] for (doc_id,) in collect_sorted_rows(plan, "doc_id")
    ]
