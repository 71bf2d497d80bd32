"""SparkSession builders and the configuration settings used by the library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Threshold(NamedTuple):
    """A configurable size at which a job switches execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables larger than this use a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = Threshold("spark.skytally.broadcastBytes", 64 * 1024 * 1024)
# Keys whose row count exceeds both this and the average rows per task are skewed and get split across tasks.
SKEWED_KEY_ROWS = Threshold("spark.skytally.heavyKeyRows", 50_000)
# Airspace blocks with more rows than this in one snapshot are searched by multiple tasks.
DENSE_GROUP_ROWS = Threshold("spark.skytally.crowdRows", 2_000)
# Maximum number of rows a NumPy helper processes at once.
TASK_ROWS = Threshold("spark.skytally.taskRows", 500_000)
# Target input rows per partition for steps whose memory use is many times their input size.
TARGET_PARTITION_ROWS = Threshold("spark.skytally.shareRows", 200_000)
# Landed files whose total size exceeds this are parsed twice instead of being cached on the executors.
CACHE_BYTES = Threshold("spark.skytally.cacheBytes", 8 * 1024**3)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on externally built sessions."""
    builder = SparkSession.builder.appName("skytally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Hadoop's default local file system writes a checksum sidecar for every file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
