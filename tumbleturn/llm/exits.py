"""Build blocking keys to select candidate pairs among texts sharing repeated words or boilerplate.

Many unrelated texts contain the same footer or a run of the same word. A passage containing such a
region usually has to extend beyond it, so the text and its source share an exit key: a hash of an
n-gram inside the region combined with a neighbouring one.
"""

from typing import NamedTuple

import numpy as np

from tumbleturn.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from tumbleturn.llm.chaining import LONGEST_SKIP, RESUMING_WORDS
from tumbleturn.llm.words import HashedWords


class RegionExits(NamedTuple):
    """Exit keys, with each ``key`` paired with ``member``, the index of an input seed in its region.

    A text's ``sought`` exits are matched against those ``offered`` by sources. Exits with the same
    key and the same nonzero ``shape`` cover identical words, so only the first is needed.
    """

    key: np.ndarray
    member: np.ndarray
    sought: np.ndarray
    offered: np.ndarray
    shape: np.ndarray


def find_repeated_word_exits(
    words: HashedWords,
    rows: np.ndarray,
    positions: np.ndarray,
    seed_words: int,
    min_words: int,
) -> tuple[np.ndarray, RegionExits]:
    """Return the region id of each seed made of one repeated word, and those regions' exit keys.

    A region extends across edits as long as the repetition resumes. Any other n-gram at which an
    alignment could resume after an edit is an exit. One extra exit key represents a passage that
    lies entirely within the region.
    """
    ngram_size = min(seed_words, RESUMING_WORDS)
    ngrams = words.ngrams(ngram_size)
    max_gap = RESUMING_WORDS + LONGEST_SKIP
    ngram_rows = lengths_to_parent_indices(ngrams.lengths)
    offsets = lengths_to_offsets(ngrams.lengths)
    word_indices = ranges(lengths_to_offsets(words.lengths)[:-1], ngrams.lengths)
    repeat_masks = [
        words.hashes[word_indices + shift] == words.hashes[word_indices]
        for shift in range(ngram_size)
    ]
    repeats = np.flatnonzero(np.all(repeat_masks, axis=0))
    repeats = repeats[np.argsort(ngrams.hashes[repeats], kind="stable")]
    starts, lengths = runs(
        ngrams.hashes[repeats],
        ngram_rows[repeats],
        np.cumsum(np.diff(repeats, prepend=0) > max_gap),
    )
    ngram_regions = np.zeros(len(ngram_rows), np.int64)
    ngram_regions[repeats] = lengths_to_parent_indices(lengths)
    regions = ngram_regions[offsets[rows] + positions]

    region_ids, members = np.unique(regions, return_index=True)
    first = repeats[starts[region_ids]]
    last = repeats[(starts + lengths - 1)[region_ids]]
    window_starts = np.maximum(first - max_gap, offsets[ngram_rows[first]])
    window_sizes = (
        np.minimum(last + max_gap + 1, offsets[ngram_rows[first] + 1]) - window_starts
    )
    nearby = ranges(window_starts, window_sizes)
    parents = lengths_to_parent_indices(window_sizes)
    region_hash = ngrams.hashes[first[parents]]
    nearby_hash = ngrams.hashes[nearby]
    is_internal = nearby == first[parents]
    span_words = (last - first + ngram_size)[parents]
    is_contiguous = (last - first + 1 == lengths[region_ids])[parents]
    sought = ~is_internal | (span_words >= min_words)
    shape = span_words * (is_internal & is_contiguous)
    fields = (
        mix64(region_hash * GOLDEN_GAMMA + nearby_hash),
        members[parents],
        sought,
        np.ones_like(sought),
        shape,
    )
    return regions, RegionExits(
        *(field[is_internal | (nearby_hash != region_hash)] for field in fields)
    )


def find_phrase_exits(
    seeds: np.ndarray,
    positions: np.ndarray,
    levels: np.ndarray,
    is_boilerplate: np.ndarray,
    max_gap: int,
) -> tuple[np.ndarray, RegionExits]:
    """Return the region id of each boilerplate seed, and those regions' exit keys.

    ``positions`` must be ascending. A passage steps from a boilerplate seed to another kind of seed
    within ``max_gap``, which always has a lower level. The seed itself is also looked up, to find
    sources in which it is not boilerplate.
    """
    members = np.flatnonzero(is_boilerplate)
    regions = np.cumsum(np.diff(positions[members], prepend=0) > max_gap)
    exits = [(seeds[members], members, np.ones(len(members), bool))]
    for direction in (-1, 1):
        for shift in range(direction, direction * (max_gap + 1), direction):
            neighbours = np.clip(members + shift, 0, len(seeds) - 1)
            is_exit = (abs(positions[neighbours] - positions[members]) <= max_gap) & (
                levels[neighbours] < levels[members]
            )
            origins = members[is_exit]
            neighbours = neighbours[is_exit]
            is_new = seeds[neighbours] != seeds[neighbours - direction]
            left, right = (seeds[origins[is_new]], seeds[neighbours[is_new]])[
                ::direction
            ]
            exits.append(
                (
                    mix64(left * GOLDEN_GAMMA + right),
                    origins[is_new],
                    ~is_boilerplate[neighbours[is_new]],
                )
            )
    keys, origins, sought = map(np.concatenate, zip(*exits, strict=True))
    offered = np.arange(len(keys)) >= len(members)
    return regions, RegionExits(
        keys, origins, sought, offered, np.zeros(len(keys), np.int32)
    )
