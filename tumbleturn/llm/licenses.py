"""Detection of license names and notices in documents using diagonal voting.

Each word n-gram in a document is joined to its positions in the templates and votes for a diagonal
(document position minus template position). Neighbouring diagonals are merged, and candidate spans
with enough votes are verified by their edit distance to the template.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import to_list_array, lengths_to_offsets
from tumbleturn.llm.corpus import deduplicate_by_doc_id, select_texts, semi_join_ids
from tumbleturn.llm.diagonals import merge_diagonals
from tumbleturn.llm.license_templates import TEMPLATES, LicenseTemplate
from tumbleturn.llm.tasks import map_texts, stored_result
from tumbleturn.llm.words import ALPHANUMERIC, HashedWords
from tumbleturn.operators.frames import literal_table
from tumbleturn.scratch import materialise

NGRAM_SIZE = 3
# Templates are broadcast to every executor. This limit fits hundreds of full license texts.
MAX_TEMPLATE_WORDS = 1_000_000


def license_word_count(text: Column | str) -> Column:
    """Count words as tokenised by the scan: runs of alphanumeric or non-ASCII characters."""
    return F.regexp_count(
        text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    ).cast("long")


@stored_result
def license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per ``template`` match, with word offsets [``start``, ``end``).

    Matching ignores case and punctuation. ``score`` is 1 - word edit distance / template length.
    It is at least ``min_score``, and always 1 for exact templates. When fuzzy matches overlap, as
    with related licenses, only the highest-scoring are kept. Unmatched documents produce no rows.
    """
    docs, spark = deduplicate_by_doc_id(select_texts(docs)), docs.sparkSession
    wordings = [
        HashedWords.of(pa.array([template.text]), ALPHANUMERIC)
        for template in templates
    ]
    sizes = [len(words.hashes) for words in wordings]
    if not sizes or not min(sizes) or sum(sizes) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )

    extract_ngrams = partial(
        _rolling_ngrams, sorted({min(size, NGRAM_SIZE) for size in sizes})
    )
    ngrams = map_texts(docs, extract_ngrams, "doc_id long, grams array<long>")
    votes = (
        ngrams.selectExpr("doc_id", "posexplode(grams) AS (position, gram)")
        .join(F.broadcast(_template_positions(spark, wordings)), "gram")
        .groupBy(
            "doc_id", "number", F.expr("position - template_position").alias("diagonal")
        )
        .agg(
            *map(
                F.expr,
                ("count(*) AS votes", "min(position) AS low", "max(position) AS high"),
            )
        )
    )
    thresholds = F.broadcast(_template_thresholds(spark, templates, sizes, min_score))
    candidates = materialise(
        merge_diagonals(
            votes.join(thresholds, "number"), ["doc_id", "number"], F.col("edits")
        )
        .groupBy("doc_id", "number", "occurrence", "edits", "least_votes")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("low").cast("long").alias("start"),
            F.expr("max(high + gram_words)").alias("end"),
        )
        .filter("votes >= least_votes")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("number", "edits", "start", "end")).alias("spans"))
    )
    verified = map_texts(
        semi_join_ids(docs, candidates).join(candidates, "doc_id"),
        partial(_verify_candidates, [words.hashes for words in wordings]),
        "doc_id long, number long, start long, end long, score double",
    )
    columns = "doc_id", "label", "template", "start", "end", "score"
    return verified.join(thresholds, "number").select(*columns)


def min_edit_distance(pattern: np.ndarray, words: np.ndarray) -> int:
    """Return the minimum word edit distance between ``pattern`` and any span of ``words``."""
    positions = np.arange(len(words) + 1)
    row = np.zeros_like(positions)
    for word in pattern:
        next_row = row + 1
        np.minimum(next_row[1:], row[:-1] + (words != word), out=next_row[1:])
        row = np.minimum.accumulate(next_row - positions) + positions
    return int(row.min())


def _template_positions(
    spark: SparkSession, wordings: Sequence[HashedWords]
) -> DataFrame:
    rows = [
        (ngram, template_id, position)
        for template_id, words in enumerate(wordings)
        for position, ngram in enumerate(
            words.ngrams(min(len(words.hashes), NGRAM_SIZE)).hashes.view(np.int64)
        )
    ]
    return literal_table(spark, rows, "gram long, number long, template_position long")


def _template_thresholds(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    sizes: Sequence[int],
    min_score: float,
) -> DataFrame:
    """Compute each template's maximum ``edits`` and minimum votes (an edit breaks <= n n-grams)."""
    rows = []
    for template_id, (template, size) in enumerate(zip(templates, sizes, strict=True)):
        ngram_size = min(size, NGRAM_SIZE)
        max_edits = 0 if template.exact else int(round(size * (1 - min_score), 9))
        min_votes = size - ngram_size + 1 - ngram_size * max_edits
        rows.append(
            (
                template_id,
                template.label,
                template.text,
                ngram_size,
                max_edits,
                min_votes,
            )
        )
    base_schema = "number long, label string, template string"
    return literal_table(
        spark, rows, f"{base_schema}, gram_words long, edits long, least_votes long"
    )


def _rolling_ngrams(widths: Sequence[int], batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row of n-gram hashes per document and n-gram width."""
    words = HashedWords.of(batch["text"], ALPHANUMERIC)
    ngrams_by_width = [words.ngrams(width) for width in widths]
    arrays = [
        to_list_array(ngrams.hashes.view(np.int64), ngrams.lengths)
        for ngrams in ngrams_by_width
    ]
    doc_ids = [batch["doc_id"]] * len(widths)
    return pa.record_batch(
        {"doc_id": pa.concat_arrays(doc_ids), "grams": pa.concat_arrays(arrays)}
    )


def _verify_candidates(
    wordings: Sequence[np.ndarray], batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = HashedWords.of(batch["text"], ALPHANUMERIC)
    hashes_by_doc = np.split(words.hashes, lengths_to_offsets(words.lengths)[1:-1])
    matches = []
    for row, hashes in zip(
        batch.drop_columns("text").to_pylist(), hashes_by_doc, strict=True
    ):
        exact_matches, fuzzy_matches = [], []
        for span in row["spans"]:
            pattern = wordings[span["number"]]
            margin = (NGRAM_SIZE + 1) * span["edits"]
            search_window = hashes[
                max(span["start"] - margin, 0) : span["end"] + margin
            ]
            edits = min_edit_distance(pattern, search_window)
            if edits <= span["edits"]:
                scored_span = {
                    **span,
                    "doc_id": row["doc_id"],
                    "score": 1 - edits / len(pattern),
                }
                (fuzzy_matches if span["edits"] else exact_matches).append(scored_span)
        matches += exact_matches + _suppress_overlapping_spans(
            fuzzy_matches, len(hashes)
        )
    int_fields = [(name, pa.int64()) for name in ("doc_id", "number", "start", "end")]
    return pa.RecordBatch.from_pylist(
        matches, pa.schema([*int_fields, ("score", pa.float64())])
    )


def _suppress_overlapping_spans(spans: list[dict], n_words: int) -> list[dict]:
    """Drop spans whose midpoint falls inside a higher-scoring span."""
    max_scores = np.zeros(n_words if spans else 0)
    for span in spans:
        span_scores = max_scores[span["start"] : span["end"]]
        np.maximum(span_scores, span["score"], out=span_scores)
    return [
        span
        for span in spans
        if span["score"] >= max_scores[(span["start"] + span["end"]) // 2]
    ]
