"""Test ``find_enclosing_gates`` against alignments of synthetic word id sequences.

Gates are n-gram positions chosen so that any aligned passage through an enclosed seed must match
at least one of them.
"""

import numpy as np

from tumbleturn.llm.chaining import Match, align_chain
from tumbleturn.llm.crowds import ChainingParams, find_enclosing_gates

REACH = ChainingParams(min_words=50, seed_words=5, jump=64)


def get_gate_indices(frequent_positions, seeds, position):
    counts = np.ones(300, np.int64)
    counts[list(frequent_positions)] = 1000
    enclosed, gates = find_enclosing_gates(
        REACH, *map(np.array, (range(300), counts, seeds, [position], [1000]))
    )
    return np.flatnonzero(gates).tolist() if enclosed[0] else None


def test_only_spans_below_min_passage_length_are_enclosed():
    assert get_gate_indices(range(100, 147), [110], 110) == [
        *range(93, 100),
        *range(147, 154),
    ]
    assert get_gate_indices(range(100, 148), [110], 110) is None


def test_gates_account_for_chain_jumps_between_seeds():
    assert get_gate_indices(range(3), [0, 69], 0) == [*range(3, 10), 69]
    assert get_gate_indices([*range(3), *range(69, 72)], [0, 69], 0) is None
    assert get_gate_indices([*range(3), *range(70, 73)], [0, 70], 0) == [*range(3, 10)]


def test_every_alignment_through_enclosed_seed_contains_gate():
    rng = np.random.default_rng(0)
    text = list(range(160))
    n_checked = 0

    def find_shared_ngrams(source, size):
        positions = {tuple(source[i : i + size]): i for i in range(len(source))}
        return {
            x: positions[ngram]
            for x in text
            if (ngram := tuple(range(x, x + size))) in positions
        }

    for _ in range(500):
        source = text.copy()
        for i in sorted(rng.integers(160, size=rng.integers(3, 12)), reverse=True):
            edit_size_limit = rng.choice([3, 3, 5, 15])
            source[i : i + rng.integers(edit_size_limit)] = [-1] * rng.integers(
                edit_size_limit
            )
        counts = (1 << rng.integers(11, size=16)).repeat(10)[:158]
        seeds = np.flatnonzero(rng.random(26) < 0.2) * 6
        seed_counts = np.full(len(seeds), 4096)
        enclosed, gates = find_enclosing_gates(
            REACH, np.arange(158), counts, seeds, seeds, seed_counts
        )
        chain = [
            Match(x, y, 5)
            for x, y in find_shared_ngrams(source, 5).items()
            if x in seeds
        ]
        if (
            not chain
            or np.diff([match.x for match in chain]).max(initial=0) > 5 + REACH.jump
        ):
            continue
        for start, end, *_ in align_chain(text, source, chain, 50, 0.8, 20):
            if any(start <= x <= end - 5 and x in seeds[enclosed] for x, _, _ in chain):
                assert any(
                    gates[x]
                    for x in find_shared_ngrams(source, 3)
                    if start <= x <= end - 3
                )
                n_checked += 1
    assert n_checked > 50
