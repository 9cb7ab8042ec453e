"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds any number of shards. Each stores a range of doc_ids as three little-endian arrays:

- ``NAME.tokens``: the concatenated token ids of its documents, as uint16 if the vocabulary fits
  and uint32 otherwise.
- ``NAME.offsets``: uint64 token offsets into that file, one per document plus the end offset.
- ``NAME.ids``: the int64 doc_id of each document.

The Parquet table ``manifest`` lists the shards, each with its ``base``: the total token count of
the preceding shards. It is written last. Every task attempt uses unique file names, so files
orphaned by a lost executor are never listed.
"""

import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn import files
from tumbleturn.llm.arrays import to_list_array, runs
from tumbleturn.llm.corpus import select_texts
from tumbleturn.llm.encoding import Encoder
from tumbleturn.llm.tasks import (
    MEGABYTE,
    prepare_workers,
    stored_result,
    trim_worker_memory,
)
from tumbleturn.llm.words import iter_chunk_slices
from tumbleturn.scratch import materialise

# Soft limit on tokens per shard, so that a shard read from remote storage fits in memory.
SHARD_TOKENS = 1 << 26

_READ_BATCH_TOKENS = 1 << 20
_CHUNK_BYTES = 4 * MEGABYTE
_SHARD_SCHEMA = "name string, n_docs long, n_tokens long, token_bytes long, first_doc_id long, part long"


@dataclass(frozen=True)
class Shard:
    """A shard's three arrays, memory-mapped on a local filesystem and downloaded otherwise."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, token_bytes: int) -> Self:
        """Open the shard described by a manifest row."""
        filesystem, root = fs.FileSystem.from_uri(folder)
        reader = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )

        def read_array(suffix: str, dtype: str) -> np.ndarray:
            with reader(f"{root}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        tokens = read_array("tokens", f"<u{token_bytes}")
        return cls(tokens, read_array("offsets", "<i8"), read_array("ids", "<i8"))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


@stored_result
def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and write the ids in doc_id order; return the manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. A null or empty
    text yields only ``end_id``. Rows with the same doc_id, as in an upsampled mix, are all written,
    sorted by text. Raises ``FileExistsError`` if the folder already has a manifest. A shard holds
    whole documents and is closed after the chunk that brings it to ``shard_tokens``.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    # Workers reuse a broadcast across a job's tasks, which preserves the encoder's word cache.
    tokenizer_json = files.read_bytes(spark, tokenizer_path).decode()
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_json))
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write = partial(
        _write_shards, encoder, end_id, _qualify_path(spark, folder), shard_tokens
    )
    shards = materialise(sorted_texts.mapInArrow(write, _SHARD_SCHEMA))

    # The unpartitioned window is safe because there is only one row per shard.
    base = F.sum("n_tokens").over(Window.orderBy("first_doc_id", "part")) - F.col(
        "n_tokens"
    )
    shards.withColumn("base", base).drop("part").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: its global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers, regardless of their
    stored width. The checksum is enough to verify a copy, so ``with_ids`` can be False for that.
    """
    prepare_workers(spark)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest = spark.read.parquet(f"{folder}/manifest")
    read = partial(_read_shards, _qualify_path(spark, folder), with_ids)
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(read, f"{schema}, ids array<long>" if with_ids else schema)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, so Arrow on the executors and Spark resolve the same folder."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_shards(
    shared: Broadcast,
    end_id: int,
    folder: str,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as shards and yield their metadata; ``part`` breaks first_doc_id ties."""
    trim_worker_memory()
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )
    for shard_idx, first_chunk in enumerate(chunks):
        metadata = _write_shard(
            shared.value, end_id, folder, limit, chain([first_chunk], chunks)
        )
        sort_keys = {
            "first_doc_id": first_chunk["doc_id"][0].as_py(),
            "part": shard_idx,
        }
        yield pa.RecordBatch.from_pylist([metadata | sort_keys])


def _write_shard(
    encoder: Encoder,
    end_id: int,
    folder: str,
    limit: int,
    chunks: Iterator[pa.RecordBatch],
) -> dict:
    """Write chunks until the shard has ``limit`` tokens or the input ends; return its metadata."""
    token_bytes = 2 if max(encoder.highest_id, end_id) < 1 << 16 else 4
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)

    name = f"shard-{uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        tokens_out, offsets_out, doc_ids_out = (
            stack.enter_context(
                filesystem.open_output_stream(f"{root}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "ids")
        )
        offsets_out.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, lengths = encoder.encode(chunk["text"])
            tokens_out.write(
                np.insert(ids, np.cumsum(lengths), end_id).astype(f"<u{token_bytes}")
            )
            offsets_out.write((n_tokens + np.cumsum(lengths + 1)).astype("<u8"))
            doc_ids_out.write(chunk["doc_id"].to_numpy().astype("<i8"))
            n_docs += len(chunk)
            n_tokens += len(ids) + len(chunk)
            if n_tokens >= limit:
                break
    return {
        "name": name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "token_bytes": token_bytes,
    }


def _read_shards(
    folder: str, with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for metadata in (row for batch in batches for row in batch.to_pylist()):
        shard = Shard.open(folder, metadata["name"], metadata["token_bytes"])
        for first, count in zip(
            *runs(shard.offsets[:-1] // _READ_BATCH_TOKENS), strict=True
        ):
            offsets = shard.offsets[first : first + count + 1]
            doc_indices = range(first, first + count)
            columns = {
                "doc_id": shard.doc_ids[first : first + count],
                "start": metadata["base"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(shard[index].astype("<u4")) for index in doc_indices
                ],
            }
            if with_ids:
                ids = shard.tokens[offsets[0] : offsets[-1]].astype(np.int64)
                columns["ids"] = to_list_array(ids, columns["n_tokens"])
            yield pa.record_batch(columns)
