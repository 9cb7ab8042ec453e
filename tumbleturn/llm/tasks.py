"""Helpers to run NumPy code in Spark tasks, and multi-step jobs, with bounded memory and disk."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from functools import cache, wraps
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tumbleturn.files import resolve_hadoop_path
from tumbleturn.llm.words import iter_chunk_slices
from tumbleturn.scratch import scratch_folder, scratch_scope

MEGABYTE = 1 << 20

_PACKAGE = __name__.partition(".")[0]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size to handle long texts.

    A batch size already configured on the session is not overridden.
    """
    with _ship_lock:
        _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * MEGABYTE)


def trim_worker_memory() -> None:
    """Release memory freed by earlier tasks, and switch Arrow to the allocator NumPy uses.

    Workers are reused across jobs, and separate allocators would each retain their peak memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trim_worker_memory()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
                yield func(batch[chunk_slice])

    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(process_partition, schema)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to run eagerly and leave only its result on disk.

    Each step of the job materialises a table in shared storage, from which the next step can be
    recomputed if an executor is lost. Shuffle files are therefore cleaned up immediately, and the
    intermediate tables when the job finishes.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        prepare_workers(spark)
        result_dir = scratch_folder(spark)
        previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            with scratch_scope(spark):
                result = job(df, *args, **kwargs)
                result.write.parquet(result_dir)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        return spark.read.schema(result.schema).parquet(result_dir)

    return wrapper


@cache
def _ship_package(context: SparkContext) -> None:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            zip_file.writestr(name, source)

    spark = SparkSession.active()
    # Executors added later also fetch the archive, so it must outlive any active scratch scope.
    path = f"{Context().run(scratch_folder, spark)}/{_PACKAGE}-tasks.zip"
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    context.addPyFile(filesystem.makeQualified(hadoop_path).toString())


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
