"""Bradley-Terry strengths, fitted by minorisation-maximisation (Hunter, Ann. Statist. 2004).

Storing one row per pair would shuffle every pair twice per iteration. As in Spark's ALS, pairs are
instead packed once into tiles, and swimmers are indexed into blocks. Each block sends each tile a
slice of the strengths it needs, and the tile returns a partial sum over its matchups per swimmer.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.analytics.rivals import compute_head_to_head_records
from tumbleturn.scratch import IterationCheckpointer, materialise
from tumbleturn.views.results import v_race_results

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_PAIRS = 1_000_000
BLOCK_BITS = 16

_VIRTUAL_OPPONENT = -1
_TILE_SCHEMA = "nodes binary, a binary, b binary, meetings binary"
_SLICE_SCHEMA = "tile long, block long, places binary, values binary"


def fit_strengths(head_to_head: DataFrame, iterations: int = 20) -> DataFrame:
    """Return swimmer matchup counts, wins and strengths from :func:`compute_head_to_head_records`.

    A dead heat counts as half a win. Each swimmer also gets one win and one loss against a virtual
    opponent of strength 1, which fixes the scale and keeps undefeated swimmers' strengths finite.
    """
    head_to_head = materialise(head_to_head.drop("last_met"))
    unpivoted = head_to_head.selectExpr(
        "meetings",
        """stack(2, swimmer_a, wins_a + dead_heats / 2, swimmer_b, wins_b + dead_heats / 2)
           AS (swimmer_id, wins)""",
    )
    # Node IDs are contiguous from the start of each block. Materialising keeps them stable.
    # Sorting swimmers and pairs by ID lets each task aggregate most of its pairs locally.
    swimmers = materialise(
        unpivoted.groupBy("swimmer_id")
        .agg(F.sum("meetings").alias("duels"), F.sum("wins").alias("wins"))
        .orderBy("swimmer_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_ids = swimmers.select("swimmer_id", "node").hint("merge")
    pairs = (
        head_to_head.join(node_ids.toDF("swimmer_a", "a"), "swimmer_a")
        .join(node_ids.toDF("swimmer_b", "b"), "swimmer_b")
        .select("a", "b", "meetings")
        .union(swimmers.select("node", F.lit(_VIRTUAL_OPPONENT), F.lit(2)))
        .repartition(F.shiftright("a", BLOCK_BITS))
        .sortWithinPartitions("a", "b")
    )
    tiles = pairs.mapInArrow(partial(_tiles, TILE_PAIRS), _TILE_SCHEMA)
    tiles = materialise(tiles.withColumn("tile", F.monotonically_increasing_id()))
    blocks = swimmers.groupBy(F.shiftright("node", BLOCK_BITS).alias("block"))
    wins = materialise(
        blocks.agg(F.expr("sort_array(collect_list((node, wins))).wins AS wins"))
    )

    checkpointer = IterationCheckpointer()
    slices = checkpointer.store(
        tiles.select("tile", "nodes").mapInArrow(_initialise_strengths, _SLICE_SCHEMA)
    )
    for _ in range(iterations):
        by_tile = tiles.groupBy("tile").cogroup(slices.groupBy("tile"))
        exposures = by_tile.applyInArrow(_compute_exposures, _SLICE_SCHEMA)
        by_block = wins.groupBy("block").cogroup(exposures.groupBy("block"))
        slices = checkpointer.store(
            by_block.applyInArrow(_update_strengths, _SLICE_SCHEMA)
        )
    ratings = slices.groupBy("block").applyInArrow(
        _extract_ratings, "node long, strength double"
    )
    return swimmers.join(ratings, "node").drop("node")


def swimmer_strength_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate swimmers from head-to-head results, adjusting for opponent strength."""
    return fit_strengths(
        compute_head_to_head_records(v_race_results(spark, tables_dir))
    )


def _tiles(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield _tile(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _tile(pa.Table.from_batches(buffer))


def _tile(pairs: pa.Table) -> pa.RecordBatch:
    a, b, meetings = (column.to_numpy() for column in pairs.columns)
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    arrays = {
        "nodes": nodes,
        "a": index[: len(a)],
        "b": index[len(a) :],
        "meetings": meetings,
    }
    return pa.record_batch(
        {name: [_delta_encode(values)] for name, values in arrays.items()}
    )


def _initialise_strengths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_pylist()):
        nodes = _delta_decode(tile["nodes"])
        yield _slice_by_block(tile["tile"], nodes, np.ones(len(nodes)))


def _compute_exposures(tiles: pa.Table, slices: pa.Table) -> pa.Table:
    """Sum 1 / (swimmer strength + opponent strength) over each swimmer's matchups in a tile."""
    (tile,) = tiles.to_pylist()
    nodes, a, b, meetings = (
        _delta_decode(tile[name]) for name in ("nodes", "a", "b", "meetings")
    )
    strength_bytes = b"".join(slices.sort_by("block")["values"].to_pylist())
    strength = np.ones(len(nodes))
    strength[nodes != _VIRTUAL_OPPONENT] = np.frombuffer(strength_bytes)
    exposure = meetings / (strength[a] + strength[b])
    sums = np.bincount(a, exposure, len(nodes)) + np.bincount(b, exposure, len(nodes))
    return pa.table(_slice_by_block(tile["tile"], nodes, sums))


def _update_strengths(block: pa.Table, slices: pa.Table) -> pa.Table:
    slices = slices.sort_by("tile")
    wins = block["wins"][0].values.to_numpy()
    slice_offsets, exposures = _unpack_slices(slices)
    strength = (wins + 1) / np.bincount(np.concatenate(slice_offsets), exposures)
    values = pa.array(
        [strength[offsets].tobytes() for offsets in slice_offsets], pa.binary()
    )
    return slices.drop_columns("values").append_column("values", values)


def _extract_ratings(slices: pa.Table) -> pa.Table:
    slice_offsets, strength = _unpack_slices(slices)
    offsets, first_indices = np.unique(np.concatenate(slice_offsets), return_index=True)
    nodes = (slices["block"][0].as_py() << BLOCK_BITS) + offsets
    return pa.table({"node": nodes, "strength": strength[first_indices]})


def _slice_by_block(tile: int, nodes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Split sorted nodes and their values into one row per block, omitting the virtual opponent."""
    is_real = nodes != _VIRTUAL_OPPONENT
    blocks, offsets = np.divmod(nodes[is_real], 1 << BLOCK_BITS)
    blocks, starts = np.unique(blocks, return_index=True)
    return pa.record_batch(
        {
            "tile": np.full(len(blocks), tile),
            "block": blocks,
            "places": list(map(_delta_encode, np.split(offsets, starts[1:]))),
            "values": [
                chunk.tobytes() for chunk in np.split(values[is_real], starts[1:])
            ],
        }
    )


def _unpack_slices(slices: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each slice's offsets within its block and the concatenated values of all slices."""
    slice_offsets = list(map(_delta_decode, slices["places"].to_pylist()))
    return slice_offsets, np.frombuffer(b"".join(slices["values"].to_pylist()))


def _delta_encode(numbers: np.ndarray) -> bytes:
    """Delta- and zigzag-encode integers, then byte-shuffle and compress them.

    Adjacent values are close, so the encoded deltas are mostly zero bytes and compress well.
    """
    deltas = np.diff(numbers.astype(np.int64), prepend=0)
    zigzag = (deltas << 1 ^ deltas >> 63).astype("<i8")
    return zlib.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _delta_decode(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    zigzag = np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
    return np.cumsum(zigzag >> 1 ^ -(zigzag & 1))
