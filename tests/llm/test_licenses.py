"""Test license detection on notices that are embedded in synthetic text and deliberately edited."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    make_dirty_docs,
    split_words,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm.license_templates import (
    COMMON_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tumbleturn.llm.licenses import license_spans
from tumbleturn.llm.queries import document_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS = EDGE_CASE_TEXTS | {
    1: "MIT license, mit_LICENSE; the (Apache)\nLicense and general public license",
    2: "submit license, mit licenses, mité license, general public, apache",
    3: "license mit",
    4: f"{generate_text(4, 10)} {LICENSE_NOTICES['bsd'].replace('forms', 'or any forms')} {generate_text(5, 10)}",
    5: replace_words(LICENSE_NOTICES["mit"], every=3),
    6: f"This {LICENSE_NOTICES['lgpl']}",
    7: f"{LICENSE_NOTICES['isc']} {replace_words(LICENSE_NOTICES['isc'], every=9)}",
    8: "mit license " * 500,
}


@pytest.fixture(scope="module")
def spans(spark):
    return license_spans(make_dirty_docs(documents(spark, TEXTS), repeat=[4]))


def get_doc_spans(spans, doc_id):
    return collect_sorted_rows(
        spans.filter(spans.doc_id == doc_id), "start", "end", "label", "score"
    )


def test_notice_with_inserted_words_yields_single_span(spans):
    assert get_doc_spans(spans, 4) == [(10, 33, "bsd", 1 - 2 / 21)]


def test_each_notice_occurrence_is_scored_independently(spans):
    assert [row[2:] for row in get_doc_spans(spans, 7)] == [
        ("isc", 1),
        ("isc", 1 - 4 / 34),
    ]


def test_selects_best_match_among_similar_notices(spans):
    assert collect_sorted_rows(
        spans.filter("doc_id = 6 AND end - start > 9"), "label"
    ) == [("lgpl",)]


def test_near_misses_and_edge_case_texts_have_no_license(spans):
    assert collect_sorted_rows(spans.select("doc_id").distinct()) == [
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]


def test_reported_license_names_match_brute_force_search(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in sorted(TEXTS.items()):
        words = split_words(text, WORD)
        labels_by_offset = {
            i: label
            for name, label in COMMON_NAMES.items()
            for i in range(len(words))
            if words[i : i + len(name.split())] == name.lower().split()
        }
        bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append((doc_id, len(words), len(labels_by_offset), *bounds, labels))
    report = collect_sorted_rows(document_licenses(spark, str(tmp_path)))
    assert [row[:6] for row in report] == expected
    all_labels = {row[0]: row[6:] for row in report}
    assert (all_labels[2], all_labels[6]) == (("", 0), ("gpl,lgpl", 1))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        license_spans(documents(spark, {}), [LicenseTemplate("blank", "...")])
