"""Test the NumPy and pure Python kernels against reference implementations on generated input."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import get_shingles, split_words
from tumbleturn.llm import arrays
from tumbleturn.llm.chaining import (
    Match,
    align_chain,
    chain_matches,
    longest_common_subsequence,
)
from tumbleturn.llm.language_id import viterbi
from tumbleturn.llm.licenses import min_edit_distance
from tumbleturn.llm.overlap import IncidenceMatrix, count_intersections
from tumbleturn.llm.suffix_arrays import SuffixArrayFamily
from tumbleturn.llm.words import HashedWords, iter_chunk_slices

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
TEXTS = st.lists(st.text("aAbé \n\x00", max_size=40), min_size=1, max_size=6)
SEQUENCES = st.lists(st.integers(0, 3), max_size=9)
HASHES = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9))


@deterministic_settings
@given(HASHES, st.booleans())
def test_pack_unpack_round_trip(values, ascending):
    values = np.array(sorted(values) if ascending else values, np.uint64)
    assert (
        arrays.unpack(arrays.pack(values)).view(np.uint64).tolist() == values.tolist()
    )


@deterministic_settings
@given(HASHES)
def test_distinct_separates_hashes_differing_only_in_low_bits(values):
    unique, inverse = arrays.distinct(np.array(values, np.uint64))
    assert unique.tolist() == sorted(set(values))
    assert unique[inverse].tolist() == values


@deterministic_settings
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 7))
def test_minimiser_is_leftmost_minimum_in_window(values, width):
    window_starts = range(len(values) - width + 1)
    expected = [min(range(i, i + width), key=values.__getitem__) for i in window_starts]
    assert (
        arrays.find_minimisers(np.array(values, np.uint64) << 40, width).tolist()
        == expected
    )


@deterministic_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = HashedWords.of(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashed.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashed.hashes, strict=True))) == len(set(words))
    assert len(set(hashed.hashes)) == len(set(words))
    shingles = set().union(*(get_shingles(text, 3) for text in texts))
    assert len(set(hashed.shingles(3).hashes)) == len(shingles)


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", "cd", "e" * 20, "", "f"])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 4)] == [
        ["ab", "cd"],
        ["e" * 20],
        ["", "f"],
    ]


@pytest.mark.parametrize("density", [0.01, 0.1, 0.9])
def test_sparse_product_matches_dense_product(density):
    left, right = (
        np.random.default_rng(n_rows).random((n_rows, 9000)) < density
        for n_rows in (40, 55)
    )
    actual = count_intersections(
        *(
            IncidenceMatrix(*np.nonzero(matrix), len(matrix))
            for matrix in (left, right)
        ),
        9000
    )
    assert (actual == left.astype(int) @ right.T).all()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 6, 1, 6])
    priors = rng.normal(size=3)
    scores = rng.normal(size=(3, lengths.sum())) * 2
    labels = viterbi(scores, lengths, priors, 1.5)

    def score_path(start, path):
        switches = sum(a != b for a, b in pairwise(path))
        emission_score = scores[path, range(start, start + len(path))].sum()
        return priors[path[0]] + emission_score - 1.5 * switches

    for start, end in pairwise(np.unique(arrays.lengths_to_offsets(lengths))):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_suffix_array_levels_of_equal_rank_merge_and_stay_sorted():
    data = bytes(np.random.default_rng(1).integers(0, 3, 75, dtype=np.uint8))
    family, ranks = SuffixArrayFamily(data, 5), []
    for batch in np.split(np.arange(70), 7):
        family.add(batch)
        ranks.append(sorted(family.levels))
    assert ranks == [[0], [1], [0, 1], [2], [0, 2], [1, 2], [0, 1, 2]]

    windows = [data[i : i + 5] for i in range(70)]
    assert family.matched[:70].tolist() == [
        windows.count(window) > 1 for window in windows
    ]
    for level in family.levels.values():
        assert [windows[i] for i in level] == sorted(windows[i] for i in level)


@deterministic_settings
@given(
    st.sets(
        st.tuples(st.integers(0, 30), st.integers(0, 30), st.integers(1, 6)), min_size=1
    )
)
def test_first_chain_has_optimal_score(triples):
    matches = sorted(Match(*triple) for triple in triples)

    def get_gap_penalty(a, b):
        gaps = b.x - a.x - a.size, b.y - a.y - a.size
        return sum(gaps) / 4 if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in matches:
        best_scores[match] = match.size + max(
            [
                0,
                *(
                    best_scores[prev] - get_gap_penalty(prev, match)
                    for prev in best_scores
                ),
            ]
        )
    chains = chain_matches(matches, gap_cost=0.25, overlap=0)
    total_penalty = sum(get_gap_penalty(*pair) for pair in pairwise(chains[0]))
    assert sum(match.size for match in chains[0]) - total_penalty == max(
        best_scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == matches


def test_alignment_extends_past_edits_and_splits_at_long_insertions():
    source = list(range(100))
    text = [*source[:10], -1, *source[11:60], *range(-40, -10), *source[60:]]
    alignments = align_chain(
        text, source, [Match(30, 30, 5), Match(100, 70, 5)], 35, 0.8, max_gap=20
    )
    assert sorted(alignments) == [(0, 60, 0, 60, 59 / 60), (90, 130, 60, 100, 1.0)]


@deterministic_settings
@given(SEQUENCES, SEQUENCES)
def test_lcs_and_edit_distance_match_dynamic_programming(first, second):
    lcs, edits = np.zeros((2, len(first) + 1, len(second) + 1), int)
    edits[:, 0] = range(len(first) + 1)
    for (i, a), (j, b) in product(enumerate(first), enumerate(second)):
        lcs[i + 1, j + 1] = max(lcs[i, j] + (a == b), lcs[i, j + 1], lcs[i + 1, j])
        edits[i + 1, j + 1] = min(
            edits[i, j] + (a != b), edits[i, j + 1] + 1, edits[i + 1, j] + 1
        )
    assert longest_common_subsequence(first, second) == lcs[-1, -1]
    assert min_edit_distance(np.array(first), np.array(second)) == edits[-1].min()
