"""Test language identification on three synthetic languages, two of which share a script."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    make_dirty_docs,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    filter_identified_docs,
    detect_language_spans,
    fit_language_profiles,
)


def make_labelled_rows(seeds, n_words):
    languages = {seed: list(SYLLABLES)[seed % 3] for seed in seeds}
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed, lang in languages.items()
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [
        (100, None, "aa"),
        (101, "123", "digits"),
        (102, generate_text(1, 50, "bb"), None),
    ]
    docs = make_dirty_docs(
        documents(spark, make_labelled_rows(range(90), 80) + unusable_rows), repeat=[1]
    )
    return fit_language_profiles(docs, sample_per_language=20)


def test_profiles_use_only_labelled_texts_with_letters(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_identifies_language_of_unseen_texts(spark, profiles):
    unseen_rows = make_labelled_rows(range(200, 500), 4)
    actual = collect_sorted_rows(
        identify_languages(documents(spark, unseen_rows), profiles),
        "doc_id",
        "lang_pred",
    )
    assert actual == [(doc_id, lang) for doc_id, _, lang in unseen_rows]


def test_spans_split_on_language_change_but_ignore_single_loanword(spark, profiles):
    parts = [
        f"{generate_text(1, 20)} ungkeit {generate_text(2, 20)}",
        generate_text(3, 12, "bb"),
        "дако",
    ]
    text = " — ".join(parts)
    spans = collect_sorted_rows(
        detect_language_spans(documents(spark, {1: text}), profiles),
        "start",
        "end",
        "lang",
    )
    assert [(text[start:end], lang) for start, end, lang in spans] == list(
        zip(parts, SYLLABLES, strict=True)
    )


def test_edge_case_texts_get_valid_predictions(spark, profiles):
    texts = EDGE_CASE_TEXTS | {1: "漢字"}
    actual = collect_sorted_rows(
        identify_languages(
            make_dirty_docs(documents(spark, texts), repeat=[904]), profiles
        )
    )
    assert [row[0] for row in actual] == sorted([*texts, 904])
    assert {row[0] for row in actual if row[1:3] == ("und", 0)} == {
        900,
        901,
        902,
        903,
        908,
    }
    assert all(0 <= score <= 1 for _, _, score, _ in actual)
    assert (1, "aa", 0, 1) in actual


def test_drops_texts_without_dominant_language(spark, profiles):
    mixed_text = " ".join(generate_text(1, 60, lang)[:200] for lang in SYLLABLES)
    docs = make_dirty_docs(
        documents(spark, {1: generate_text(1, 30), 2: None, 3: "漢字", 4: mixed_text})
    )
    assert collect_sorted_rows(
        filter_identified_docs(docs, profiles)
    ) == collect_sorted_rows(docs.filter("doc_id = 1"))


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, {1: generate_text(1, 5)})
    assert collect_sorted_rows(
        identify_languages(docs, fit_language_profiles(docs))
    ) == [(1, "und", 0, 0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_profiles(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
