"""Prune the candidate sources of hot keys, which many texts look up and many sources contain.

An alignment advances through short n-grams (pieces) shared by both texts, with a bounded gap
between consecutive ones. If the frequent n-grams around a key span too few words to form a passage,
every passage there must include a gate: a rarer n-gram within the maximum gap. Such a position is
called enclosed, and needs only the sources containing one of its gates, rather than all sources of
the key (its crowd).
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tumbleturn.llm.arrays import (
    dense_ranks,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    runs,
)
from tumbleturn.llm.chaining import LONGEST_SKIP, RESUMING_WORDS
from tumbleturn.llm.counting import Block, CountedBlocks, KeyCounts, KeyOccurrences
from tumbleturn.llm.tasks import stored_result
from tumbleturn.llm.words import HashedWords

_GATES_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(["enclosed", "sought", "offered"], pa.list_(pa.int64()))
)
_LIST_COLUMNS = "seeds", "requests", "spots", "crowds"


class ChainingParams(NamedTuple):
    """Minimum passage length, seed length and maximum gap between chained seeds, in words."""

    min_words: int
    seed_words: int
    jump: int

    @property
    def piece_words(self) -> int:
        """The n-gram size: every match in an alignment lies in a shared run of this many words."""
        return min(self.seed_words, RESUMING_WORDS)


@stored_result
def find_gates(members: DataFrame, reach: ChainingParams) -> DataFrame:
    """Return each text's ``enclosed`` requests, their ``sought`` gates, and its ``offered`` gates.

    ``members`` has one ``text`` per ``doc_id`` and ``kind`` of hot key; gates only match within a
    kind. ``requests`` holds the ids of its key lookups, ``spots`` their positions in the text (one
    or more each), and ``crowds`` their source counts. ``seeds`` holds the positions of seeds
    eligible for chaining. ``offers`` is the highest source count among the keys for which the text
    is a source, or 0.
    """
    blocks = CountedBlocks(
        members, partial(_summarise_batch, reach), _piece_keys_by_role
    )
    return blocks.map(
        partial(_compute_block_gates, reach), from_arrow_schema(_GATES_SCHEMA)
    )


def find_enclosing_gates(
    reach: ChainingParams,
    ngrams: np.ndarray,
    counts: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
    candidate_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of a text's enclosed ``positions`` and of the ``ngrams`` that are their gates.

    ``counts`` is the number of sources containing each n-gram. The rarest gates enclosing a
    position are selected, provided none has more than half its candidate count and together they
    have fewer sources than the candidates they replace.
    """
    size = reach.piece_words
    indices = np.arange(len(counts))
    max_step = size + LONGEST_SKIP
    max_jump = size + max(reach.jump, LONGEST_SKIP)
    in_seed, is_gate = np.zeros((2, len(counts)), bool)
    in_seed[seeds[:, None] + np.arange(reach.seed_words - size + 1)] = True
    enclosed = np.zeros(len(positions), bool)
    threshold = 1
    while (
        pending := ~enclosed
        & (2 * threshold <= candidate_counts)
        & (counts[positions] > threshold)
    ).any():
        frequent = indices[counts > threshold]
        reach_ends = frequent + max_step
        seed_indices = np.flatnonzero(in_seed[frequent])
        gaps = np.diff(frequent[seed_indices])
        reach_ends[seed_indices[:-1]] += np.where(
            gaps <= max_jump, np.maximum(gaps - max_step, 0), 0
        )
        run_starts, run_lengths = runs(
            np.cumsum(frequent > np.roll(np.maximum.accumulate(reach_ends), 1))
        )
        starts = frequent[run_starts]
        ends = frequent[run_starts + run_lengths - 1]
        span_ids = np.searchsorted(starts, positions, "right") - 1
        pending &= (ends + size - starts < reach.min_words)[span_ids]
        for span_id in np.unique(span_ids[pending]):
            start = starts[span_id]
            end = ends[span_id]
            in_span = pending & (span_ids == span_id)
            nearby = indices[max(start - max_jump, 0) : end + max_jump + 1]
            distance = np.maximum(start - nearby, nearby - end)
            gates = nearby[
                (counts[nearby] <= threshold)
                & (in_seed[nearby] | (distance > 0) & (distance <= max_step))
            ]
            distinct_gates = gates[np.unique(ngrams[gates], return_index=True)[1]]
            if counts[distinct_gates].sum() < candidate_counts[in_span].sum():
                enclosed[in_span] = is_gate[gates] = True
        threshold *= 2
    return enclosed, is_gate


def _summarise_batch(reach: ChainingParams, batch: pa.RecordBatch) -> Block:
    ngrams = HashedWords.of(batch["text"]).ngrams(reach.piece_words)
    block = {name: batch[name].to_numpy() for name in ("kind", "offers")}
    for name in _LIST_COLUMNS:
        block[name] = batch[name].flatten().to_numpy()
        block[f"n_{name}"] = batch[name].value_lengths().to_numpy()
    rows = lengths_to_parent_indices(ngrams.lengths)
    is_first = np.zeros(len(ngrams.hashes), bool)
    is_first[
        np.unique(rows << 32 | dense_ranks(ngrams.hashes), return_index=True)[1]
    ] = True
    keys = mix64(ngrams.hashes + block["kind"].astype(np.uint64)[rows])
    return block | {"pieces": keys, "n_pieces": ngrams.lengths, "new": is_first}


def _piece_keys_by_role(block: Block) -> Iterator[KeyOccurrences]:
    """Yield n-gram keys that count once per text, first for sources and then for query texts."""
    for role in ("offers", "n_spots"):
        weights = block["new"] * (block[role] > 0).repeat(block["n_pieces"])
        yield KeyOccurrences(block["pieces"].view(np.uint64), weights)


def _compute_block_gates(
    reach: ChainingParams, block: Block, counts: list[KeyCounts]
) -> pa.Table:
    def split_by_text(values: np.ndarray, name: str) -> Iterator[np.ndarray]:
        return (
            values[start:end]
            for start, end in pairwise(lengths_to_offsets(block[f"n_{name}"]))
        )

    def compute_text_gates(
        max_sources: int, ngrams: np.ndarray, *arrays: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        source_counts, query_counts, seeds, requests, positions, candidate_counts = (
            arrays
        )
        enclosed, is_gate = find_enclosing_gates(
            reach, ngrams, source_counts, seeds, positions, candidate_counts
        )
        sought = is_gate & (source_counts > (max_sources > 0))
        offered = (
            (2 * source_counts <= max_sources)
            & (max_sources > 0)
            & (query_counts > (len(positions) > 0))
        )
        enclosed_requests = np.setdiff1d(requests, requests[~enclosed])
        return enclosed_requests, np.unique(ngrams[sought]), np.unique(ngrams[offered])

    ngram_arrays = block["pieces"], *(totals[index] for totals, index in counts)
    columns = [split_by_text(values, "pieces") for values in ngram_arrays]
    columns += [split_by_text(block[name], name) for name in _LIST_COLUMNS]
    results = zip(*map(compute_text_gates, block["offers"], *columns), strict=True)
    return pa.table([block["doc_id"], *map(list, results)], _GATES_SCHEMA.names).cast(
        _GATES_SCHEMA
    )
