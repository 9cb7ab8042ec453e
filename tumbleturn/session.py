"""SparkSession factory with defaults tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with externally created sessions.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split partitions skewed by hot join keys, such as the id shared by all guests.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Late rows are never dropped, so streaming state lasts a whole season and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs spanning 14 tables exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages in different plans reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    # With per-session class loaders, compiling a class makes a remote call for each name in it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage; the verbose form is slow and unused.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tumbleturn")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
