"""Create and configure the Spark session for warehouse jobs, and run independent steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only. Values set by ``spark-submit`` or the caller take precedence.
DEFAULT_SPARK_CONF = {
    # Prefer a shuffled hash join to a sort-merge join when every shuffle partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows with a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Even a few megabytes benefit from parallelism when parsed or written to hundreds of daily partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Rows are several times larger in memory than in Parquet, which matters for broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "3",
    # Streaming queries never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session on the cluster set by ``spark-submit``, using ``DEFAULT_SPARK_CONF`` for unset options."""
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName("tillhouse").config(map=settings).getOrCreate()
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for small tables on a local disk."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # By default, Spark launches one task per directory during partition discovery.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Query planning and code generation dominate the runtime on small tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Avoid the checksum file that Hadoop's default local file system writes next to every file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session({**local_defaults, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps concurrently, wait for all of them, then raise the first failure, if any."""
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
