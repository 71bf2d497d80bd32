"""Helpers that stage a dataset's tables in the directory layouts the jobs expect."""

from pyspark.sql import SparkSession

from skytally.operators.snapshots import with_partition_columns
from skytally.plans.ingest import land_snapshots
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.flight_table import flight_table
from skytally.workspace import scratch_folder


def stage_landing(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's poll responses to a new landing area and return its path."""
    landing_root = scratch_folder(spark, "landing")
    land_snapshots(read_table(spark, data_dir, "landing_files"), landing_root)
    return landing_root


def stage_flight_table(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's flight rows to a new hour-partitioned flight table and return its path."""
    table_dir = scratch_folder(spark, "flights")
    flight_table(spark, table_dir).overwrite(
        with_partition_columns(read_flights(spark, data_dir))
    )
    return table_dir
