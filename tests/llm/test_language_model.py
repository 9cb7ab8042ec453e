"""Test language model scores against a ``Counter``-based implementation of Dirichlet smoothing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_docs,
    split_words,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import counting
from tumbleturn.llm.language_model import DirichletSmoothing, score_documents


def reference_scores(rows, order):
    def get_ngrams(text):
        tokens = [" start"] * (order - 1) + split_words(text) + [" end"]
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram for doc_id, text in rows if doc_id % 3 for ngram in get_ngrams(text)
    ]
    counts = Counter(ngram[skip:] for ngram in train_ngrams for skip in range(order))
    context_counts = Counter(
        ngram[skip:-1] for ngram in train_ngrams for skip in range(order)
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams})

    def get_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1))
        context_count = context_counts[ngram[:-1]]
        prior = (
            DirichletSmoothing.strength
            * max(context_count, 1) ** DirichletSmoothing.growth
        )
        return (counts[ngram] + prior * get_probability(ngram[1:])) / (
            context_count + prior
        )

    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        doc_ngrams = get_ngrams(text)
        n_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        unigram_score, score = (
            sum(math.log10(get_probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        )
        yield doc_id, doc_id % 3 == 0, len(doc_ngrams), n_in_vocab, len(
            train_ngrams
        ), unigram_score, score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_smoothed_probabilities(spark, monkeypatch, order):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 2000)
    texts = {
        seed: generate_text(seed % 20, 10 * seed) for seed in range(30)
    } | EDGE_CASE_TEXTS
    docs = make_dirty_docs(documents(spark, texts), repeat=[4])
    scored = score_documents(docs, F.col("doc_id") % 3 != 0, order).drop("perplexity")
    expected = reference_scores([*texts.items(), (4, texts[4])], order)
    assert collect_sorted_rows(scored) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_ngram_counts_are_unaffected_by_truncated_hash_collisions(spark, monkeypatch):
    # Keys truncated to this few bits would collide even in a small corpus.
    monkeypatch.setattr(counting, "_SPARE_BITS", 0)
    monkeypatch.setattr(counting, "_LEAST_BITS", 8)
    texts = {seed: generate_text(seed, 100) for seed in range(12)}
    scored = score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0, 3)
    expected = [
        pytest.approx(row, rel=1e-9) for row in reference_scores(texts.items(), 3)
    ]
    assert collect_sorted_rows(scored.drop("perplexity")) == expected


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_documents(
        documents(spark, {1: "a b", 2: None}), F.col("lang") == "aa"
    )
    assert collect_sorted_rows(scored) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_each_ngram_order_is_shuffled_separately(spark, monkeypatch):
    orders = []
    original_materialise = counting.materialise

    def materialise_spy(df):
        materialised_df = original_materialise(df)
        if "totals" in materialised_df.columns:
            orders.append(
                collect_sorted_rows(materialised_df.select("kind").distinct())
            )
        return materialised_df

    monkeypatch.setattr(counting, "materialise", materialise_spy)
    score_documents(documents(spark, {1: generate_text(1, 50)}), F.lit(True), 3)
    assert orders == [[(0,)], [(1,)], [(2,)]]
