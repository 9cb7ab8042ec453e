"""Compute the corpus-wide count for every occurrence of a key, such as an n-gram.

One row per occurrence would make the shuffle many times larger than the text, so documents are
stored in blocks of a few megabytes. Each block pre-aggregates and sorts its keys, then sends a
packed slice to every shard of the key space. Each shard sums its slices and responds to each with
the totals in the same order. Count tables are never broadcast or collected.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange would produce
a quadratic number of slices. With many shards, slices therefore pass through relays that partially
aggregate them. Every node then exchanges data with a bounded number of others, even for hot keys.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import (
    dense_ranks,
    distinct,
    mix64,
    lengths_to_offsets,
    pack,
    runs,
    unpack,
)
from tumbleturn.llm.tasks import MEGABYTE, map_texts, trim_worker_memory
from tumbleturn.operators.frames import union_all
from tumbleturn.scratch import materialise

BLOCK_BYTES = 4 * MEGABYTE
SHARD_KEYS = 1_000_000
# Maximum number of slices sent by a block or relay. Two hops reach enough shards for 100 TB of text.
FAN_OUT = 4096

# Truncated keys keep this many bits beyond those needed to index all occurrences.
_SPARE_BITS = 16
_LEAST_BITS = 40

_ADDRESS_SCHEMA = "task int, block long, kind long, shard int"
_SLICE_SCHEMA = f"{_ADDRESS_SCHEMA}, keys binary, counts binary"
_RESPONSE_SCHEMA = f"{_ADDRESS_SCHEMA}, totals binary"

Block = dict[str, np.ndarray]


class KeyOccurrences(NamedTuple):
    """Occurrences of one kind of key in a block, with optional ``weights`` that default to 1.

    ``abridged`` keys have their low bits truncated before the shuffle. This halves the shuffle
    size and overestimates at most one count in 65,000 at any corpus size; it never underestimates.
    """

    hashes: np.ndarray
    weights: np.ndarray | None = None
    abridged: bool = True


class KeyCounts(NamedTuple):
    """The corpus ``totals`` of a block's sorted distinct keys, and each occurrence's ``index``."""

    totals: np.ndarray
    index: np.ndarray


class ButterflyRouter(NamedTuple):
    """Routes keys from blocks to shards through a butterfly network of ``hops`` stages.

    A node id has ``hops`` digits in base ``fan``. A block may start at any node, and each hop
    replaces one more leading digit with the corresponding digit of the key's shard id.
    """

    fan: int
    hops: int

    @classmethod
    def reaching(cls, min_shards: int) -> Self:
        """Build a router for at least ``min_shards``, minimising hops first and then fan-out."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= min_shards)
        return cls(
            next(fan_out for fan_out in count(2) if fan_out**hops >= min_shards), hops
        )

    @property
    def shards(self) -> int:
        """The number of nodes at each hop."""
        return self.fan**self.hops

    def stops(self, keys: np.ndarray, node_id: int, hop: int) -> np.ndarray:
        """Return each key's destination for a 1-based ``hop``; sorted keys give sorted node ids."""
        shard = (keys // np.uint64((1 << 64) // self.shards + 1)).view(np.int64)
        stride = self.fan ** (self.hops - hop)
        return shard - shard % stride + node_id % stride


class CountedBlocks:
    """A corpus materialised as blocks, with the corpus-wide counts of each block's keys.

    ``summarise`` converts a batch of texts to named integer arrays, to which ``doc_id`` is added.
    ``keys_of`` derives one or more kinds of key from those arrays. Counting is eager. The kinds
    are split across sequential ``passes``, so only one pass has its slices on disk at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        summarise: Callable[[pa.RecordBatch], Block],
        keys_of: Callable[[Block], Iterable[KeyOccurrences]],
        passes: int = 1,
    ) -> None:
        self._keys_of = keys_of
        block_schema = "size long, names array<string>, arrays array<binary>"
        blocks = map_texts(
            docs, partial(_serialise_block, summarise), block_schema, BLOCK_BYTES
        )
        id_columns = {
            "task": F.spark_partition_id(),
            "block": F.monotonically_increasing_id(),
        }
        self._blocks = materialise(blocks.withColumns(id_columns))

        total_size, max_task_id = (
            self._blocks.agg(F.sum("size"), F.max("task")).fillna(0).first()
        )
        self._tasks = max_task_id + 1
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._route = ButterflyRouter.reaching(
            max(total_size // SHARD_KEYS, parallelism)
        )
        spare_bits = max(
            64 - max(total_size.bit_length() + _SPARE_BITS, _LEAST_BITS), 0
        )
        shard_responses, block_responses = [], []
        for pass_index in range(passes):
            emit = partial(
                _emit_slices,
                keys_of,
                slice(pass_index, None, passes),
                self._route,
                spare_bits,
            )
            shard_df, block_df = self._counted(
                self._blocks.mapInArrow(emit, _SLICE_SCHEMA)
            )
            shard_responses.append(shard_df)
            block_responses.append(block_df)
        self._summed = union_all(shard_responses)
        self._answers = union_all(block_responses)

    def census(self, kind: int = 0) -> tuple[int, int]:
        """Return the total count and the number of distinct keys with a nonzero count for a kind."""
        shards = self._summed.filter(F.col("kind") == kind).select(
            "shard", "n", "different"
        )
        total, n_distinct = (
            shards.distinct().agg(F.sum("n"), F.sum("different")).first()
        )
        return total or 0, n_distinct or 0

    def map(
        self,
        func: Callable[[Block, list[KeyCounts]], pa.Table],
        schema: str,
        finish: Callable[[Block, pa.Table], pa.Table] = lambda _, rows: rows,
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts, which are passed in ``keys_of`` order.

        ``finish`` converts a block's output rows to ``schema`` after the counts are freed.
        """
        keys_of = self._keys_of

        def build_key_counts(block: Block, answers: pa.Table) -> list[KeyCounts]:
            slices = answers.sort_by("shard").to_pylist()
            counts = []
            for kind, keys in enumerate(keys_of(block)):
                totals = [
                    unpack(row["totals"]) for row in slices if row["kind"] == kind
                ]
                index = dense_ranks(keys.hashes)
                counts.append(
                    KeyCounts(np.concatenate([np.zeros(0, np.int64), *totals]), index)
                )
            return counts

        def process_block(serialised_block: pa.Table, answers: pa.Table) -> pa.Table:
            trim_worker_memory()
            block = _deserialise_block(serialised_block.to_pylist()[0])
            return finish(block, func(block, build_key_counts(block, answers)))

        blocks, responses = (
            df.repartitionById(self._tasks, "task").groupBy("task", "block")
            for df in (self._blocks, self._answers)
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)

    def _counted(self, slices: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Aggregate slices and return the materialised responses at shard and block level."""
        positions_by_hop = []
        for hop in range(2, self._route.hops + 1):
            slices, positions = self._relayed(slices, hop)
            positions_by_hop.append(positions)
        shard_df = self._at(slices).applyInArrow(
            _build_responses, f"{_RESPONSE_SCHEMA}, n long, different long"
        )
        responses = shard_df = materialise(shard_df)
        for positions in reversed(positions_by_hop):
            cogrouped = self._at(positions).cogroup(self._at(responses, "task"))
            responses = materialise(
                cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
            )
        return shard_df, responses

    def _at(self, slices: DataFrame, node_col: str = "shard") -> GroupedData:
        """Repartition slices by node id and group them by node and kind.

        Nodes are few and large, so hash partitioning would cause skew.
        """
        n_partitions = min(self._route.shards, max(self._tasks, FAN_OUT))
        return slices.repartitionById(n_partitions, node_col).groupBy(node_col, "kind")

    def _relayed(self, slices: DataFrame, hop: int) -> tuple[DataFrame, DataFrame]:
        """Run one relay hop; return the outgoing slices and the incoming keys' positions in them."""
        route = self._route

        def relay(incoming: pa.Table) -> pa.Table:
            return _relay_slices(route, hop, incoming)

        relayed = materialise(
            self._at(slices).applyInArrow(relay, f"{_SLICE_SCHEMA}, places binary")
        )
        outgoing = relayed.filter("places IS NULL").drop("places")
        return outgoing, relayed.filter("places IS NOT NULL").drop("keys", "counts")


def _serialise_block(
    summarise: Callable[[pa.RecordBatch], Block], batch: pa.RecordBatch
) -> pa.RecordBatch:
    block = {"doc_id": batch["doc_id"].to_numpy(), **summarise(batch)}
    size = max(map(len, block.values()))
    arrays = list(map(pack, block.values()))
    return pa.record_batch({"size": [size], "names": [list(block)], "arrays": [arrays]})


def _deserialise_block(row: dict) -> Block:
    return dict(zip(row["names"], map(unpack, row["arrays"]), strict=True))


def _emit_slices(
    keys_of: Callable[[Block], Iterable[KeyOccurrences]],
    kinds: slice,
    route: ButterflyRouter,
    spare_bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        start_node = mix64(np.array([row["block"]], np.uint64)).item()
        for kind, keys in list(enumerate(keys_of(_deserialise_block(row))))[kinds]:
            if not len(keys.hashes):
                continue
            hashes, counts = _count_keys(keys)
            if keys.abridged:
                hashes &= ~np.uint64((1 << spare_bits) - 1)
            sender = row["task"], row["block"], kind
            yield _partition_keys(
                sender, route.stops(hashes, start_node, 1), hashes, counts
            )


def _count_keys(keys: KeyOccurrences) -> tuple[np.ndarray, np.ndarray]:
    if keys.weights is None:
        return np.unique(keys.hashes, return_counts=True)
    hashes, index = distinct(keys.hashes)
    return hashes, np.bincount(index, keys.weights).astype(np.int64)


def _partition_keys(
    sender: tuple[int, int, int],
    destinations: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Partition sorted keys and their counts into one row per destination node."""
    task, block, kind = sender
    starts, _ = runs(destinations)
    return pa.record_batch(
        {
            "task": np.full(len(starts), task, np.int32),
            "block": np.full(len(starts), block),
            "kind": np.full(len(starts), kind),
            "shard": destinations[starts].astype(np.int32),
            "keys": list(map(pack, np.split(keys, starts[1:]))),
            "counts": list(map(pack, np.split(counts, starts[1:]))),
        }
    )


def _merge_slices(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the slices' distinct keys, their totals, and each slice's indices into them."""
    keys = _unpack_column(slices["keys"])
    counts = _unpack_column(slices["counts"])
    split_offsets = lengths_to_offsets(np.array(list(map(len, keys))))[1:-1]
    distinct_keys, index = distinct(np.concatenate(keys).view(np.uint64))
    totals = np.bincount(index, np.concatenate(counts)).astype(np.int64)
    return distinct_keys, totals, np.split(index, split_offsets)


def _relay_slices(route: ButterflyRouter, hop: int, slices: pa.Table) -> pa.Table:
    """Merge and forward slices, with the relay's node id in ``task`` as the return address."""
    keys, totals, positions = _merge_slices(slices)
    node_id, kind = (slices[name][0].as_py() for name in ("shard", "kind"))
    outgoing = pa.table(
        _partition_keys(
            (node_id, 0, kind), route.stops(keys, node_id, hop), keys, totals
        )
    )
    position_table = _with_address_columns(slices, places=list(map(pack, positions)))
    return pa.concat_tables([outgoing, position_table], promote_options="default")


def _build_responses(slices: pa.Table) -> pa.Table:
    _, totals, positions = _merge_slices(slices)
    return _with_address_columns(
        slices,
        totals=[pack(totals[indices]) for indices in positions],
        n=np.full(len(slices), totals.sum()),
        different=np.full(len(slices), np.count_nonzero(totals)),
    )


def _relay_responses(remembered: pa.Table, answers: pa.Table) -> pa.Table:
    totals = np.concatenate(_unpack_column(answers.sort_by("shard")["totals"]))
    positions = _unpack_column(remembered["places"])
    return _with_address_columns(
        remembered, totals=[pack(totals[indices]) for indices in positions]
    )


def _with_address_columns(
    slices: pa.Table, **columns: np.ndarray | list[bytes]
) -> pa.Table:
    return pa.table(
        {name: slices[name] for name in ("task", "block", "kind", "shard")} | columns
    )


def _unpack_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    return list(map(unpack, column.to_pylist()))
