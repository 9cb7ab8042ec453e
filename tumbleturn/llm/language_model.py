"""Document scoring with an n-gram language model, represented as a weighted backoff automaton.

The model contains every n-gram in the training data, so it grows with the corpus and does not fit
on one machine. Each block of documents receives only the counts of its own n-grams, then compiles
and traverses that part of the automaton. The scores are identical to those of the full automaton.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from tumbleturn.llm.corpus import select_texts
from tumbleturn.llm.counting import Block, CountedBlocks, KeyCounts, KeyOccurrences
from tumbleturn.llm.tasks import stored_result
from tumbleturn.llm.words import HashedWords

# Reserved hashes for the start and end tokens of a text. The start token sorts before all others.
_START, _END = 0, 1
_ROOT_STATE = 0
_LANE_TOKENS = 128
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class DirichletSmoothing:
    """Dirichlet smoothing, where each n-gram order is the prior for the next.

    The unigram probability is (c + ``added``) / (N + ``added`` * (V + 1)), which reserves one
    vocabulary entry for unknown words. Given a context seen n times, a token's probability is
    (c + m * p) / (n + m), where p is its probability at the next lower order. The prior mass m is
    ``strength`` * n ^ ``growth``, since the number of distinct continuations also grows as a power
    of n.
    """

    added: float = 0.1
    strength: float = 12.0
    growth: float = 0.8

    def prior_mass(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order distribution for the given context counts."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with contexts as states and observed n-grams as log10-probability arcs.

    If a state has no arc for a token, it follows its failure arc to the context that is one token
    shorter and adds the backoff weight. The root has an arc for every token. ``arc_keys`` is
    sorted, with each key encoded as state * ``n_labels`` + token.
    """

    order: int
    n_labels: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls,
        ngrams: list[KeyCounts],
        unigram_probs: np.ndarray,
        smoothing: DirichletSmoothing,
    ) -> Self:
        """Build the automaton from the n-grams of each order ending at each token position."""
        order, tokens = len(ngrams), ngrams[0].index
        state_offsets = 1 + lengths_to_offsets(
            np.array([len(level.totals) for level in ngrams])
        )
        labels = np.arange(len(unigram_probs))
        root_targets = state_offsets[0] + labels
        root_targets[_START] = state_offsets[order - 2]
        arcs = [(labels, root_targets, unigram_probs)]
        failure_targets = [np.full(1 + len(labels), _ROOT_STATE)]
        backoff_weights = [np.ones(1)]

        probs = unigram_probs
        for n in range(1, order):
            level, lower_level = ngrams[n], ngrams[n - 1]
            positions = np.empty(len(level.totals), np.int64)
            positions[level.index] = np.arange(len(tokens))
            context = lower_level.index[positions - 1]
            suffix = lower_level.index[positions]

            prior = smoothing.prior_mass(lower_level.totals)
            backoff_weights.append(prior / (lower_level.totals + prior))
            context_counts = lower_level.totals[context]
            prior = prior[context]
            counts = np.minimum(level.totals, context_counts)
            counts[_START] = 0
            probs = (counts + prior * probs[suffix]) / (context_counts + prior)

            targets = state_offsets[n - 1] + suffix
            if n < order - 1:
                failure_targets.append(targets)
                targets = state_offsets[n] + np.arange(len(positions))
            keys = (state_offsets[n - 1] + context) * len(labels) + tokens[positions]
            arcs.append((keys[counts > 0], targets[counts > 0], probs[counts > 0]))

        keys, targets, arc_probs = map(np.concatenate, zip(*arcs, strict=True))
        sort_indices = np.argsort(keys)
        return cls(
            order,
            len(labels),
            keys[sort_indices],
            targets[sort_indices],
            np.log10(arc_probs[sort_indices]),
            np.concatenate(failure_targets),
            np.log10(np.concatenate(backoff_weights)),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The sequence is split into lanes for vectorised traversal. A state depends only on the last
        ``order - 1`` tokens, so that many warm-up tokens bring each lane to the correct state.
        """
        n_warmup = self.order - 1
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.full(n_warmup + n_lanes * _LANE_TOKENS, _START)
        padded[n_warmup : n_warmup + len(tokens)] = tokens
        states = np.full(n_lanes, _ROOT_STATE)
        weights = [
            self._advance(states, padded[step::_LANE_TOKENS][:n_lanes])
            for step in range(n_warmup + _LANE_TOKENS)
        ]
        return np.stack(weights[n_warmup:], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token in place and return the summed arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            search_keys = current * self.n_labels + tokens[pending]
            arc = np.searchsorted(self.arc_keys, search_keys, "right") - 1
            found = self.arc_keys[arc] == search_keys
            weights[pending] += np.where(
                found, self.arc_weights[arc], self.failure_weights[current]
            )
            states[pending] = np.where(
                found, self.arc_targets[arc], self.failure_targets[current]
            )
            pending = pending[~found]
        return weights


@stored_result
def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
) -> DataFrame:
    """Score every row with a model trained on the rows where ``learn_from`` is true.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Null or empty
    texts contain only the end token. ``score`` is the text's log10 probability, ``base_score`` is
    its unigram log10 probability, and ``n_known`` counts the tokens seen in training. Duplicate
    rows are kept for both training and scoring. If there are no training rows, every score is 0.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more")
    rows = select_texts(
        docs, F.coalesce(learn_from, F.lit(False)).cast("int").alias("learn")
    )
    blocks = CountedBlocks(
        rows, _summarise_batch, partial(_ngram_keys, order), passes=order
    )
    scores = blocks.map(
        partial(_score_block, smoothing, *blocks.census()), _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _summarise_batch(batch: pa.RecordBatch) -> Block:
    return {
        "learn": batch["learn"].to_numpy(),
        **HashedWords.of(batch["text"]).to_block(),
    }


def _ngram_keys(order: int, block: Block) -> list[KeyOccurrences]:
    """Hash the n-gram of each order ending at each position, left-padding with start tokens."""
    words = HashedWords.from_block(block)
    offsets = lengths_to_offsets(words.lengths + 2)
    starts = offsets[:-1]
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[starts] = _START
    tokens[ranges(starts + 1, words.lengths)] = words.hashes

    weights = np.repeat(block["learn"].astype(float), words.lengths + 2)
    levels = [KeyOccurrences(tokens, weights, abridged=False)]
    while len(levels) < order:
        ngram_hashes = mix64(np.roll(levels[-1].hashes, 1) * GOLDEN_GAMMA + tokens)
        ngram_hashes[starts] = _START
        levels.append(KeyOccurrences(ngram_hashes, weights, abridged=False))
    return levels


def _score_block(
    smoothing: DirichletSmoothing,
    counted: int,
    different: int,
    block: Block,
    ngrams: list[KeyCounts],
) -> pa.Table:
    counts, tokens = ngrams[0]
    train_tokens = counted - counts[_START]
    vocab_size = max(different - 1, 0)
    unigram_probs = (counts + smoothing.added) / (
        train_tokens + smoothing.added * (vocab_size + 1)
    )
    log_probs = BackoffAutomaton.compile(ngrams, unigram_probs, smoothing).traverse(
        tokens
    )
    doc_indices = lengths_to_parent_indices(block["lengths"] + 2)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.where(tokens == _START, 0.0, values))

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["learn"] == 0,
            "n_tokens": block["lengths"] + 1,
            "n_known": sum_by_document(counts[tokens] > 0).astype(np.int64),
            "train_tokens": np.full(len(block["doc_id"]), train_tokens),
            "base_score": sum_by_document(np.log10(unigram_probs)[tokens]),
            "score": sum_by_document(log_probs),
        }
    )
