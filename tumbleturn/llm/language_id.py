"""Document-level and span-level language identification.

A word's script determines its candidate languages, which are scored with Naive Bayes over character
unigram, character trigram and whole-word features. Viterbi decoding then labels all words of a text
jointly, penalising each language switch so that a single loanword does not start a new span.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from tumbleturn.llm.corpus import select_texts, anti_join_ids
from tumbleturn.llm.scripts import SCRIPT_RANGES, ScriptWords
from tumbleturn.llm.tasks import MEGABYTE, map_texts
from tumbleturn.operators.frames import literal_table
from tumbleturn.scratch import materialise

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# The model is broadcast. These two limits cap it at 64 MB regardless of the training data.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing mass spread uniformly over a language's buckets to account for unseen features.
_UNSEEN_SHARE = 0.02
# A language is a candidate for a script if at least this fraction of its letters use that script.
_SCRIPT_SHARE = 0.02
# Each letter appears in four features, which would otherwise count as independent evidence.
_OVERLAP = 4
# Maximum log-likelihood penalty per word for a spelling mismatch and for a script mismatch.
_SPELLING_EVIDENCE, _SCRIPT_EVIDENCE = 8.0, 1e4


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language model parameters: log prior, feature log probabilities and scripts."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return log likelihoods by (language, word), relative to each word's best language."""
        unigrams, trigrams, word_buckets = _extract_features(words)
        word_starts = lengths_to_offsets(words.sizes)[:-1]
        candidates = self.written_in[:, words.scripts]
        scores = np.full(candidates.shape, np.finfo(np.float32).min)
        for language in np.flatnonzero(candidates.any(axis=1)):
            weights = self.weights[language]
            char_scores = np.add.reduceat(
                weights.take(unigrams) + weights.take(trigrams), word_starts
            )
            total = char_scores / _OVERLAP + weights.take(word_buckets)
            np.copyto(scores[language], total, where=candidates[language])
        floor = np.where(
            candidates, np.float32(-_SPELLING_EVIDENCE), np.float32(-_SCRIPT_EVIDENCE)
        )
        return np.maximum(scores - scores.max(axis=0), floor)


class _Spans(NamedTuple):
    """Single-language spans. ``sure`` is the letter count weighted by the label's probability."""

    row: np.ndarray
    language: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    sure: np.ndarray


def fit_language_profiles(
    labelled_docs: DataFrame, sample_per_language: int = 5000
) -> LanguageProfiles:
    """Fit language profiles on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``sample_per_language`` rows are downsampled to about that many by
    hashing the document id. Languages whose rows contain no letters are omitted.
    """
    rows = _select_utf8_texts(labelled_docs, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = sorted(
        map(tuple, rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    lang_rows = [
        (name, lang_id, size) for lang_id, (name, size) in enumerate(lang_counts)
    ]
    lang_df = literal_table(
        rows.sparkSession, lang_rows, "lang string, language long, size long"
    )
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("size")) < sample_per_language
    sample = (
        rows.join(F.broadcast(lang_df), "lang")
        .filter(is_sampled)
        .select("text", "language")
    )
    cells = (
        map_texts(sample, _count_features, "cell long, n long").groupBy("cell").sum("n")
    )
    cell_indices, cell_counts = (
        column.to_numpy() for column in cells.toArrow().columns
    )
    counts = np.zeros((len(lang_counts), _BUCKETS + len(SCRIPT_RANGES)))
    counts.ravel()[cell_indices] = cell_counts

    fitted_ids = np.flatnonzero(counts.any(axis=1))
    feature_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[fitted_ids], [_BUCKETS])
    )
    return LanguageProfiles(
        tuple(lang_counts[lang_id][0] for lang_id in fitted_ids),
        np.log(
            np.array([lang_counts[lang_id][1] for lang_id in fitted_ids], np.float32)
        ),
        np.log(feature_freqs + _UNSEEN_SHARE / _BUCKETS).astype(np.float32),
        script_freqs >= _SCRIPT_SHARE,
    )


def detect_language_spans(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return one row per single-language span, with code point offsets [``start``, ``end``).

    Texts without letters produce no spans. Duplicate rows each produce their own spans.
    """

    def build_columns(
        batch: pa.RecordBatch, spans: _Spans, lang_names: pa.Array
    ) -> dict:
        return {
            "doc_id": batch["doc_id"].take(spans.row),
            "lang": lang_names.take(spans.language),
            "start": spans.start,
            "end": spans.end,
            "score": spans.sure / spans.letters,
        }

    schema = "doc_id long, lang string, start long, end long, score double"
    return _label(docs, profiles, switch_penalty, build_columns, schema)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the language that covers the most letters of each row, including duplicate rows.

    ``score`` is the fraction of letters covered, with each span weighted by its label probability.
    Letters in a script that no fitted language uses have zero weight. Ties are broken by language
    name, ascending. Null texts and texts without letters are labelled ``und`` with score 0, as is
    every text if the profiles are empty.
    """

    def build_columns(
        batch: pa.RecordBatch, spans: _Spans, lang_names: pa.Array
    ) -> dict:
        letter_counts, weighted_counts = np.zeros((2, len(batch), len(lang_names)))
        np.add.at(letter_counts, (spans.row, spans.language), spans.letters)
        np.add.at(weighted_counts, (spans.row, spans.language), spans.sure)
        total = letter_counts.sum(axis=1)
        best_lang = np.where(
            total > 0, letter_counts.argmax(axis=1), len(lang_names) - 1
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": lang_names.take(best_lang),
            "score": weighted_counts[np.arange(len(batch)), best_lang]
            / np.maximum(total, 1),
            "n_spans": np.bincount(spans.row, minlength=len(batch)),
        }

    schema = "doc_id long, lang_pred string, score double, n_spans long"
    return _label(docs, profiles, switch_penalty, build_columns, schema)


def filter_identified_docs(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that are undetermined or score below ``min_score``, keeping all columns."""
    predictions = identify_languages(docs, profiles)
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    return anti_join_ids(
        docs, materialise(predictions.filter(is_rejected).select("doc_id"))
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode the most likely label sequence for each text from scores indexed by (label, word).

    Words are reordered into a time-major packed layout, longest text first, so that each time step
    across all texts is one contiguous slice.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    position = ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(position))
    packed_indices = step_offsets[position] + np.repeat(rank, lengths)
    trellis = np.empty_like(scores)
    trellis[:, packed_indices] = scores
    step_bounds = list(
        zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True)
    )

    prev_scores = priors[:, None]
    for start, end in step_bounds:
        step_scores = trellis[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    labels = trellis.argmax(axis=0)
    next_labels = np.zeros(0, np.int64)
    keeps_label = trellis >= -penalty
    indices = np.arange(len(packed_indices))
    for start, end in reversed(step_bounds):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active], next_labels, where=keeps_label[next_labels, indices[active]]
        )
        next_labels = labels[start:end]
    return labels[packed_indices]


def _select_utf8_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_texts(docs, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def _label(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float,
    build_columns: Callable[[pa.RecordBatch, _Spans, pa.Array], dict],
    schema: str,
) -> DataFrame:
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    lang_names = pa.array([*profiles.languages, UNDETERMINED])

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = _find_spans(
            profiles_bc.value, ScriptWords.of(batch["text"].to_pylist()), penalty
        )
        return pa.record_batch(build_columns(batch, spans, lang_names))

    return map_texts(
        _select_utf8_texts(docs),
        label_batch,
        schema,
        32 * MEGABYTE // max(len(lang_names), 24),
    )


def _find_spans(
    profiles: LanguageProfiles, words: ScriptWords, penalty: float
) -> _Spans:
    if not profiles.languages or not len(words.sizes):
        return _Spans(*np.zeros((len(_Spans._fields), 0), np.int64))
    scores = profiles.word_scores(words)
    labels = viterbi(scores, words.per_text, profiles.priors, penalty)
    row_indices = lengths_to_parent_indices(words.per_text)
    span_starts, n_words = runs(row_indices, labels)

    logits = (
        np.add.reduceat(scores, span_starts, axis=1, dtype=float)
        + profiles.priors[:, None]
    )
    odds = np.exp(logits - logits.max(axis=0))
    probability = odds[labels[span_starts], np.arange(len(span_starts))] / odds.sum(
        axis=0
    )
    known_script_letters = words.sizes * profiles.written_in.any(axis=0)[words.scripts]
    return _Spans(
        row_indices[span_starts],
        labels[span_starts],
        words.starts[span_starts],
        words.ends[span_starts + n_words - 1],
        np.add.reduceat(words.sizes, span_starts),
        np.add.reduceat(known_script_letters, span_starts) * probability,
    )


def _extract_features(words: ScriptWords) -> list[np.ndarray]:
    """Return hash buckets for each letter, the trigram centred on each letter, and each word."""
    offsets = lengths_to_offsets(words.sizes)
    prev_chars = np.roll(words.letters, 1)
    next_chars = np.roll(words.letters, -1)
    prev_chars[offsets[:-1]] = next_chars[offsets[1:] - 1] = ord(" ")
    trigrams = (
        (prev_chars * _HASH_MULTIPLIER + words.letters) * _HASH_MULTIPLIER + next_chars
    ) * _HASH_MULTIPLIER
    word_hashes = np.add.reduceat(
        trigrams ^ (trigrams >> 15), offsets[:-1], dtype=np.uint32
    )
    hashes = (
        words.letters * _HASH_MULTIPLIER,
        trigrams,
        word_hashes * _HASH_MULTIPLIER,
    )
    return [(values >> (32 - _BUCKET_BITS)).astype(np.int64) for values in hashes]


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the non-zero cells of a flattened count matrix with one row per language.

    Each row holds the feature bucket counts followed by the letter counts per script.
    """
    words = ScriptWords.of(batch["text"].to_pylist())
    unigrams, trigrams, word_buckets = _extract_features(words)
    word_base = np.repeat(batch["language"].to_numpy(), words.per_text) * (
        _BUCKETS + len(SCRIPT_RANGES)
    )
    letter_base = np.repeat(word_base, words.sizes)
    script_cells = np.repeat(word_base + _BUCKETS + words.scripts, words.sizes)
    counts = np.bincount(
        np.concatenate(
            [
                letter_base + unigrams,
                letter_base + trigrams,
                word_base + word_buckets,
                script_cells,
            ]
        )
    )
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts[cells]})
