"""Landing zone I/O. Each poll response is stored as one raw file under ``YYYY/MM/DD/HH`` by arrival time.

File DataFrames have the columns ``path`` (relative to the root) and ``content`` (raw bytes).
"""

import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import as_utc, format_utc
from skytally.sources import task_files
from skytally.sources.folders import Folder, small_file_settings
from skytally.sources.partitioned import no_rows
from skytally.sources.task_files import FILE_SCHEMA, Store
from skytally.workspace import estimate_size_bytes, materialize_and_aggregate

logger = logging.getLogger(__name__)

# Config key for Arrow file system options as a query string, e.g. ``region=eu-west-3&endpoint_override=store:9000``.
ARROW_OPTIONS = "spark.skytally.arrowOptions"

# By default, the file stream source stops tracking and ignores files over a week older than the latest file.
_UNLIMITED_FILE_AGE = "3650000d"
_HOUR_FOLDER_FORMAT = "%Y/%m/%d/%H"
_HOUR_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-1][0-9]/[0-3][0-9]/[0-2][0-9]"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Estimated cost of opening a file in bytes, and the minimum and maximum bytes read per task.
_OPEN_COST_BYTES = 8 * 1024
_LEAST_TASK_BYTES = 4 * 1024**2
_MOST_TASK_BYTES = 128 * 1024**2


def hour_folder(hour: datetime) -> str:
    """Return the landing folder for an hour, relative to the root."""
    return as_utc(hour).strftime(_HOUR_FOLDER_FORMAT)


def responses_to_files(responses: DataFrame) -> DataFrame:
    """Convert poll responses (file_id, landed_at, body) to file rows. The ID prevents same-second name collisions."""
    prefix = format_utc("landed_at", "yyyy/MM/dd/HH/'states'_yyyyMMdd_HHmmss_")
    return responses.select(
        F.concat(prefix, F.col("file_id").cast("string"), F.lit(".json")).alias("path"),
        F.col("body").cast("binary").alias("content"),
    )


def file_id() -> Column:
    """Extract the trailing ID from a landed file's name, or null if there is none."""
    digits = F.regexp_extract("path", r"states_\d{8}_\d{6}_(-?\d+)\.json$", 1)
    return digits.try_cast("bigint").alias("file_id")


def landing_hour() -> Column:
    """Parse the start of the landing hour from the file path, or null for files outside the hourly folders."""
    folder = F.concat(
        F.regexp_extract("path", r"^\d{4}/\d\d/\d\d/\d\d/", 0), F.lit("Z")
    )
    return F.try_to_timestamp(folder, F.lit("yyyy/MM/dd/HH/X")).alias("landing_hour")


def list_landed_hours(spark: SparkSession, root: str) -> list[datetime]:
    """Return the hours that have a landing folder, in ascending order."""
    folders = Folder(spark, root).glob(_HOUR_FOLDER_GLOB)
    return [
        as_utc(datetime.strptime(folder, _HOUR_FOLDER_FORMAT)) for folder in folders
    ]


def write_files(files: DataFrame, root: str) -> None:
    """Write each row as one file under ``root``.

    Each file is written atomically and its name depends only on the row, so task retries and reruns are
    idempotent. Spark's writers cannot set file names, so the executors use Arrow's file system client.
    If Arrow cannot reach the folder, the driver writes the files sequentially through the Hadoop client instead.
    """
    folder = Folder(files.sparkSession, root)
    folder.create()
    store = _get_store(files.sparkSession, folder)
    rebalanced_files = files.select("path", "content").hint("rebalance")
    if not store.is_reachable():
        logger.warning(
            "Arrow cannot reach %s, so files are written one by one; see %s.",
            store.uri,
            ARROW_OPTIONS,
        )
        for path, content in rebalanced_files.toLocalIterator():
            folder.write(path, content)
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = store.open()
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            for parent in {posixpath.dirname(path) for path in paths}:
                filesystem.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_py())
                filesystem.move(temp_path, path)
            yield batch.select(["path"])

    rebalanced_files.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()


class FileListing(NamedTuple):
    """Landed ``files``, their ``empty`` subset and their total size. No file has been opened yet."""

    files: DataFrame
    empty: DataFrame
    size_bytes: int


def list_files(
    spark: SparkSession,
    root: str,
    hours: Iterable[datetime] | None = None,
    landed_before: datetime | None = None,
) -> FileListing:
    """List all files under ``root``, or only those for the given ``hours``, skipping missing hourly folders.

    Files whose name has a timestamp at or after ``landed_before`` are excluded. The executors list and read the files
    with Arrow's file system client. If Arrow cannot reach the folder, Spark's reader lists them on the driver.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder.path}.")
    subfolders = (
        [""]
        if hours is None
        else [name for name in map(hour_folder, hours) if folder.exists(name)]
    )
    if not subfolders:
        return FileListing(no_rows(spark, FILE_SCHEMA), no_rows(spark, FILE_SCHEMA), 0)
    store = _get_store(spark, folder)
    if not store.is_reachable():
        return _list_with_spark(spark, folder, subfolders, landed_before)

    all_files = task_files.list_files(
        spark,
        store,
        subfolders,
        len(_HOUR_FOLDER_FORMAT.split("/")) if hours is None else 0,
    )
    totals = F.array(F.count("*"), F.coalesce(F.sum("length"), F.lit(0)))
    listing, (file_count, size_bytes) = materialize_and_aggregate(
        all_files.filter(_is_landed_before("path", landed_before)), totals
    )
    cost_bytes = size_bytes + file_count * _OPEN_COST_BYTES
    min_partitions = min(
        spark.sparkContext.defaultParallelism, cost_bytes // _LEAST_TASK_BYTES + 1
    )
    files = task_files.read_listed(
        listing.repartition(
            max(min_partitions, cost_bytes // _MOST_TASK_BYTES + 1), "path"
        ),
        store,
    )
    return FileListing(
        files, _with_empty_content(listing.filter(F.col("length") == 0)), size_bytes
    )


def read_files(
    spark: SparkSession,
    root: str,
    hours: Iterable[datetime] | None = None,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Read the path and content of each file found by :func:`list_files`."""
    return list_files(spark, root, hours, landed_before).files


def list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """List zero-byte files. Spark's readers skip them, but they still count as failed polls."""
    return list_files(spark, root).empty


def stream_files(spark: SparkSession, root: str, max_files_per_batch: int) -> DataFrame:
    """Stream files as they land anywhere under ``root``, regardless of age. Empty files produce no rows."""
    folder = Folder(spark, root)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    return _with_relative_paths(reader.load(folder.path), folder)


def _list_with_spark(
    spark: SparkSession,
    folder: Folder,
    subfolders: list[str],
    landed_before: datetime | None,
) -> FileListing:
    """Build the result from a single Spark file listing. Listed files that produce no row are the empty files."""
    with small_file_settings(spark):
        binary_files = spark.read.load(
            [folder / name for name in subfolders],
            "binaryFile",
            recursiveFileLookup=True,
        )
    non_empty_files = _with_relative_paths(
        binary_files.filter(_is_landed_before("_metadata.file_name", landed_before)),
        folder,
    )
    paths = pa.array(folder.names_read_by(binary_files), pa.string())
    listing = spark.createDataFrame(pa.table({"path": paths})).filter(
        _is_landed_before("path", landed_before)
    )
    empty_files = _with_empty_content(
        listing.join(non_empty_files.select("path"), "path", "left_anti")
    )
    files = non_empty_files.unionByName(empty_files)
    return FileListing(files, empty_files, estimate_size_bytes(files))


def _is_landed_before(path_column: str, landed_before: datetime | None) -> Column:
    file_timestamp = F.regexp_extract(path_column, r"states_(\d{8}_\d{6})[^/]*$", 1)
    return (
        file_timestamp < f"{as_utc(landed_before):%Y%m%d_%H%M%S}"
        if landed_before
        else F.lit(True)
    )


def _with_empty_content(listing: DataFrame) -> DataFrame:
    return listing.select("path", F.lit(b"").alias("content"))


def _get_store(spark: SparkSession, folder: Folder) -> Store:
    return Store(folder.path, spark.conf.get(ARROW_OPTIONS, ""))


def _with_relative_paths(files: DataFrame, root: Folder) -> DataFrame:
    return files.select(
        F.substr("path", F.lit(len(root.path) + 2)).alias("path"), "content"
    )
