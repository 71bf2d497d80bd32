"""Plain Hive-partitioned Parquet tables, with writes that are safe to retry after a failure at any point.

Each table supports a single writer at a time. Staging files are stored in underscore-prefixed folders, which
Spark and other Hive-style readers ignore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import overridden
from skytally.sources.folders import Folder, small_file_settings
from skytally.workspace import materialize_and_aggregate

Partition = tuple[int, ...]
Layout = Callable[[DataFrame], DataFrame]

# Spark's default, INT96, has no row-group statistics, which prevents data skipping on timestamp filters.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


class PartitionedTable:
    """A Parquet table partitioned by ``keys``, which are integer columns of ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = tuple(keys)
        self._any_partition = "/".join(f"{key}=*" for key in keys)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others.

        A partition may be specified by a key prefix. A missing table or partition yields no rows.
        """
        subfolders = (
            [""]
            if partitions is None
            else sorted({self._folder_name(p) for p in partitions})
        )
        paths = [self.folder / name for name in subfolders if self.folder.exists(name)]
        if not paths:
            return no_rows(self.spark, self.schema)
        with small_file_settings(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        return df.select(*self.schema.names)

    def partitions(self, prefix: Partition = ()) -> list[Partition]:
        """List existing partitions, optionally filtered by a key prefix."""
        folders = self.folder.glob(self._folder_name((*prefix, *"*" * len(self.keys))))
        return sorted(
            tuple(int(part.partition("=")[2]) for part in name.split("/"))
            for name in folders
        )

    def has_any(self, partitions: Iterable[Partition]) -> bool:
        return any(
            self.folder.exists(self._folder_name(partition)) for partition in partitions
        )

    def path_of(self, partition: Partition) -> str:
        """Return the path of a partition, which may be specified by a key prefix."""
        return self.folder / self._folder_name(partition)

    def file_counts(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per partition, without opening files."""
        key_schema = ", ".join(f"{key} int" for key in self.keys)
        files = self.spark.read.format("binaryFile").load(self.folder.path)
        if not set(self.keys) <= set(files.columns):
            files = no_rows(self.spark, f"{key_schema}, length bigint")
        return files.groupBy(*self.keys).agg(
            F.count("*").cast("int").alias("files"), F.sum("length").alias("bytes")
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions in ``df``, collecting one small tuple each regardless of row count."""
        return sorted(map(tuple, df.agg(self._partition_set()).first()[0]))

    def pin_with_partitions(self, df: DataFrame) -> tuple[DataFrame, list[Partition]]:
        """Materialize ``df`` and collect its target partitions in the same pass."""
        materialized_df, partitions = materialize_and_aggregate(
            df, self._partition_set()
        )
        return materialized_df, sorted(map(tuple, partitions))

    def overwrite(self, df: DataFrame, layout: Layout | None = None) -> list[Partition]:
        """Overwrite only the partitions present in ``df`` and return them.

        ``df`` must not read from the partitions being overwritten; use :meth:`rewrite` for that.
        """
        self.recover()
        return self._write(df, layout)

    def rewrite(self, df: DataFrame, layout: Layout | None = None) -> list[Partition]:
        """Like :meth:`overwrite`, but for data derived from the table itself. Call :meth:`recover` first.

        Spark overwrites a partition by deleting it and moving the new one in. A crash between those steps would
        lose the only copy of the data, so a full staged copy is kept until all partitions are published.
        """
        with self.folder.working_folder("_rewrites") as staging_dir:
            with overridden(df.sparkSession, _PARQUET_SETTINGS):
                df.select(*self.schema.names).write.parquet(self.folder / staging_dir)
            self.folder.touch(f"{staging_dir}/_COMPLETE")
            return self._publish(staging_dir, layout)

    def retire(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions if they exist, archiving their files in ``_retired``."""
        for name in filter(self.folder.exists, map(self._folder_name, partitions)):
            self.folder.move(name, f"_retired/{uuid.uuid4().hex}/{name}")

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while overwriting partitions."""
        for marker in self.folder.glob("_rewrites/*/_COMPLETE"):
            self._publish(marker.rpartition("/")[0])

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append rows idempotently. Retrying a partial or completed load creates no duplicates.

        Files are staged, marked complete and then moved into the table one at a time, so a retry only
        moves the remaining files. The marker is kept as a record of the load.
        """
        if not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"A load id consists of letters, digits, _ and -, unlike {load_id!r}."
            )
        self.recover()
        if markers := self.folder.glob(f"_loads/{load_id}/*.complete"):
            self._move_in(markers[0].removesuffix(".complete"))
            return
        with self.folder.working_folder(f"_loads/{load_id}") as staging_dir:
            self._write(df, subfolder=staging_dir)
            self.folder.touch(f"{staging_dir}.complete")
            self._move_in(staging_dir)

    def _move_in(self, staging_dir: str) -> None:
        for name in self.folder.glob(f"{staging_dir}/{self._any_partition}/*.parquet"):
            self.folder.move(name, name.removeprefix(f"{staging_dir}/"))

    def _publish(
        self, staging_dir: str, layout: Layout | None = None
    ) -> list[Partition]:
        staged_df = self.spark.read.schema(self.schema).parquet(
            self.folder / staging_dir
        )
        written_partitions = self._write(staged_df, layout)
        self.folder.move(f"{staging_dir}/_COMPLETE", f"{staging_dir}/_PUBLISHED")
        return written_partitions

    def _write(
        self, df: DataFrame, layout: Layout | None = None, subfolder: str = ""
    ) -> list[Partition]:
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        output_df = (
            layout(df)
            if layout
            else df.select(*self.schema.names).hint("rebalance", *self.keys)
        )
        observation = Observation()
        writer = (
            output_df.select(*self.schema.names)
            .observe(observation, self._partition_set().alias("partitions"))
            .write.partitionBy(*self.keys)
            .mode("overwrite" if self.folder.exists(subfolder) else "errorifexists")
            .option("partitionOverwriteMode", "dynamic")
        )
        with overridden(df.sparkSession, _PARQUET_SETTINGS):
            writer.parquet(self.folder / subfolder)
        return sorted(map(tuple, observation.get["partitions"]))

    def _partition_set(self) -> Column:
        return F.collect_set(F.struct(*self.keys))

    def _folder_name(self, partition: Partition) -> str:
        return "/".join(f"{key}={value}" for key, value in zip(self.keys, partition))
