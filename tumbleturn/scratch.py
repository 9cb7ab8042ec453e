"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss and gives the optimiser accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tumbleturn.files import resolve_hadoop_path

# Write options for large tables of ids and counters, which Parquet v2 delta-encodes.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tumbleturn-"))
    return sc.getCheckpointDir()


@cache
def _create_session_dir(spark: SparkSession) -> str:
    """Create a per-session scratch directory that is deleted when the application exits."""
    session_dir = f"{get_checkpoint_dir(spark)}/tumbleturn-{uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, session_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return session_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` or application ends."""
    return f"{_scope_dir.get() or _create_session_dir(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so long-running jobs do not accumulate them."""
    path = scratch_folder(spark)
    token = _scope_dir.set(path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        _delete_dir(spark, path)


def materialise(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
    **options: str,
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating their lineage.

    ``reader`` is the session used to read the result; it defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = scratch_folder(spark)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Retains the latest checkpoint of a loop whose state depends only on the previous state."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state`` like :func:`materialise`, deleting the previous state's files."""
        spark = state.sparkSession
        previous_dir = self._folder
        self._folder = scratch_folder(spark)
        state.write.parquet(self._folder)
        if previous_dir:
            _delete_dir(spark, previous_dir)
        return spark.read.schema(state.schema).parquet(self._folder)


def _delete_dir(spark: SparkSession, scratch_dir: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.delete(hadoop_path, True)
