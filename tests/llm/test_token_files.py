"""Tests for token files, checked against the reference tokenizer and direct NumPy reads."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import encoding
from tumbleturn.llm.token_files import read_token_files, write_token_files

TEXTS = EDGE_CASE_TEXTS | {
    n: generate_text(n, 3 * n, "bb").title() + ".\n" for n in range(60)
}
TRICKY_CHARACTERS = "aeΣİs'1. \n\x0b\x1c\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}"


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [("word_bpe_49k.json", 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_contain_all_rows_in_order(
    spark, configure, tmp_path, name, end_id, dtype
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer_path = str(tokenizer_file(name))
    output_dir = tmp_path / "token files"
    docs = make_dirty_docs(documents(spark, TEXTS), repeat=[5])
    manifest = collect_sorted_rows(
        write_token_files(docs, tokenizer_path, str(output_dir), end_id), "base", "name"
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    token_stream = []
    for doc_id in sorted([*TEXTS, 5]):
        ids = [
            *tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, len(token_stream), len(ids), checksum, ids))
        token_stream += ids

    (output_dir / "shard-of-a-lost-task.tokens").write_bytes(b"\1\2")
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected
    shards = [
        np.memmap(output_dir / f"{shard}.tokens", dtype, "r") for _, shard in manifest
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == token_stream
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer_path, str(output_dir), end_id)


def test_full_shards_roll_over_between_rows_with_same_doc_id(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    tokenizer_path = str(tokenizer_file("word_bpe_49k.json"))
    output_dir = str(tmp_path / "tokens")
    rows = sorted((n // 10, generate_text(n, 5 + n)) for n in range(30))
    manifest = write_token_files(
        documents(spark, rows), tokenizer_path, output_dir, 2, shard_tokens=1
    )
    assert collect_sorted_rows(manifest, "n_docs") == [(2,)] * 15

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((start, doc_id, ids))
        start += len(ids)
    assert (
        collect_sorted_rows(
            read_token_files(spark, output_dir), "start", "doc_id", "ids"
        )
        == expected
    )


def test_word_caching_and_eviction_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text()
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.word_by_word

    @settings(deadline=None, derandomize=True, database=None, max_examples=300)
    @given(st.lists(st.text(TRICKY_CHARACTERS) | st.text(), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_tokenizer()
