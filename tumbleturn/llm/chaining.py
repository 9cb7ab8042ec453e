"""Collinear chaining of seed matches between two texts, and alignment along a chain."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

# An alignment extends past an edit of up to LONGEST_SKIP words if the next RESUMING_WORDS match.
LONGEST_SKIP, RESUMING_WORDS = 4, 3
_SKIPS = sorted(
    product(range(LONGEST_SKIP + 1), repeat=2), key=lambda skip: (max(skip), sum(skip))
)
# Number of words compared at a time when scanning a common prefix.
_STRIDE = 16


class Match(NamedTuple):
    """An exact match of ``size`` words at offset ``x`` in a text and ``y`` in its source."""

    x: int
    y: int
    size: int


class Alignment(NamedTuple):
    """Aligned half-open word spans in a text and its source.

    ``identity`` is the number of matching words divided by the length of the longer span.
    """

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, item) entries."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the maximum at ``index`` with ``entry``."""
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def up_to(self, index: int) -> tuple[float, int]:
        """Return the maximum entry at or before ``index``."""
        node, best = index + 1, self.NOTHING
        while node:
            best = max(best, self._tree[node])
            node -= node & -node
        return best


def chain_matches(
    matches: Sequence[Match], gap_cost: float, overlap: int
) -> list[list[Match]]:
    """Group matches into collinear chains, with the highest-scoring chain first.

    A chain's score is the sum of its match sizes, minus ``gap_cost`` per word skipped in either
    text. The last ``overlap`` words of a match count as skipped because the next match may start
    within them. The gap cost separates into one term for each of the two adjacent matches, so a
    sweep over the text finds the best predecessor with a prefix-maximum query on source offsets.
    """
    ends = [(x + size - overlap, y + size - overlap) for x, y, size in matches]
    y_coords = sorted({y for _, y in ends} | {match.y for match in matches})
    y_ranks = {y: index for index, y in enumerate(y_coords)}
    tree = PrefixMaxTree(len(y_coords))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)

    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    for index in sorted(range(len(matches)), key=matches.__getitem__):
        x, y, size = matches[index]
        while ends[pending[-1]][0] <= x:
            prev = pending.pop()
            tree.offer(
                y_ranks[ends[prev][1]],
                (scores[prev] + gap_cost * sum(ends[prev]), prev),
            )
        best_score, predecessor = tree.up_to(y_ranks[y])
        gain = best_score - gap_cost * (x + y)
        scores[index], predecessors[index] = (
            (size + gain, predecessor) if gain > 0 else (size, -1)
        )

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
    max_gap: int,
    least_lead: float = float("-inf"),
) -> Iterator[Alignment]:
    """Align two word sequences along a chain, extend both ends, and yield the aligned passages.

    An alignment below ``min_identity``, or with more than ``max_gap`` unmatched words between two
    matches, is split at its worst gap so that a weak region cannot mask a strong one. When a text
    is aligned against itself, it must stay ahead of the source: ``least_lead`` is the minimum
    diagonal offset, x - y.
    """
    (x, y, _), last = chain[0], chain[-1]
    reverse_matches = _extend_alignment(
        text[:x][::-1],
        source[:y][::-1],
        0,
        0,
        lambda shift: x - y - shift >= least_lead,
    )
    head = [
        Match(x - dx - size, y - dy - size, size) for dx, dy, size in reverse_matches
    ]
    tail = _extend_alignment(
        text, source, last.x, last.y, lambda diagonal: diagonal >= least_lead
    )
    matches = _to_maximal_matches(text, source, [*reversed(head), *chain[:-1], *tail])

    lcs_lengths, unmatched_counts = [], []
    for left, right in pairwise(matches):
        gaps = text[left.x + left.size : right.x], source[left.y + left.size : right.y]
        lcs_lengths.append(longest_common_subsequence(*gaps))
        unmatched_counts.append(max(map(len, gaps)) - lcs_lengths[-1])

    pending = [(0, len(matches) - 1)] if matches else []
    while pending:
        low, high = pending.pop()
        first, last = matches[low], matches[high]
        end = last.x + last.size
        source_end = last.y + last.size
        if end - first.x < min_words:
            continue
        n_matched = sum(match.size for match in matches[low : high + 1]) + sum(
            lcs_lengths[low:high]
        )
        identity = n_matched / max(end - first.x, source_end - first.y)
        if (
            identity >= min_identity
            and max(unmatched_counts[low:high], default=0) <= max_gap
        ):
            yield Alignment(first.x, end, first.y, source_end, identity)
        else:
            split_index = max(range(low, high), key=unmatched_counts.__getitem__)
            pending += [(low, split_index), (split_index + 1, high)]


def max_extension_lengths(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return an upper bound on the words :func:`align_chain` can add at one end of each chain.

    Each row holds one byte per word beyond that end, nearest first. An alignment can extend only
    while both sides share n-grams of ``RESUMING_WORDS`` words. The bound is infinite if the
    extension could run past the supplied words.
    """
    width = texts.shape[1]
    n_ngrams = width - RESUMING_WORDS + 1

    def encode_ngrams(rows: np.ndarray) -> np.ndarray:
        words = np.ascontiguousarray(rows.T, np.int32)
        return sum(
            words[pos : pos + n_ngrams] << 8 * pos for pos in range(RESUMING_WORDS)
        )

    def compute_bounds(ngrams: np.ndarray, other_ngrams: np.ndarray) -> np.ndarray:
        bounds = np.full(len(texts), RESUMING_WORDS - 1)
        for pos, ngram in enumerate(ngrams):
            can_resume = (other_ngrams == ngram).any(axis=0) & (
                pos <= bounds + LONGEST_SKIP
            )
            bounds[can_resume] = pos + RESUMING_WORDS
        return bounds

    text_ngrams = encode_ngrams(texts)
    source_ngrams = encode_ngrams(sources)
    text_bounds = compute_bounds(text_ngrams, source_ngrams)
    min_width = (
        np.maximum(text_bounds, compute_bounds(source_ngrams, text_ngrams))
        + LONGEST_SKIP
        + RESUMING_WORDS
    )
    return np.where(min_width > width, np.inf, text_bounds)


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = defaultdict(int)
    for pos, word in enumerate(first):
        position_masks[word] |= 1 << pos
    dp_column = full_mask = (1 << len(first)) - 1
    for word in second:
        match_bits = dp_column & position_masks.get(word, 0)
        dp_column = ((dp_column + match_bits) | (dp_column - match_bits)) & full_mask
    return len(first) - dp_column.bit_count()


def _extend_alignment(
    text: list[int],
    source: list[int],
    x: int,
    y: int,
    allows_diagonal: Callable[[int], bool],
) -> Iterator[Match]:
    """Yield matches from ``(x, y)`` onward, skipping short edits until the texts diverge."""
    while True:
        size = _common_prefix_length(
            text, source, x, y, min(len(text) - x, len(source) - y)
        )
        if size:
            yield Match(x, y, size)
        window_end = size + LONGEST_SKIP + RESUMING_WORDS
        if set(text[x + size : x + window_end]).isdisjoint(
            source[y + size : y + window_end]
        ):
            return
        for text_skip, source_skip in _SKIPS:
            next_x = x + size + text_skip
            next_y = y + size + source_skip
            lookahead = text[next_x : next_x + RESUMING_WORDS]
            is_match = lookahead == source[next_y : next_y + RESUMING_WORDS]
            if (
                is_match
                and len(lookahead) == RESUMING_WORDS
                and allows_diagonal(next_x - next_y)
            ):
                x, y = next_x, next_y
                break
        else:
            return


def _to_maximal_matches(
    text: list[int], source: list[int], matches: list[Match]
) -> list[Match]:
    """Extend or trim each match to a maximal exact match that does not overlap its neighbours."""
    maximal_matches, prev_end_x, prev_end_y = [], 0, 0
    for (x, y, _), limit in pairwise([*matches, Match(len(text), len(source), 0)]):
        while x > prev_end_x and y > prev_end_y and text[x - 1] == source[y - 1]:
            x, y = x - 1, y - 1
        if size := _common_prefix_length(
            text, source, x, y, min(limit.x - x, limit.y - y)
        ):
            maximal_matches.append(Match(x, y, size))
            prev_end_x, prev_end_y = x + size, y + size
    return maximal_matches


def _common_prefix_length(
    text: list[int], source: list[int], x: int, y: int, max_len: int
) -> int:
    pos, end, shift = x, x + max_len, y - x
    while (stop := pos + _STRIDE) <= end and text[pos:stop] == source[
        pos + shift : stop + shift
    ]:
        pos = stop
    while pos < end and text[pos] == source[pos + shift]:
        pos += 1
    return min(pos - x, max_len)
