"""Read and write flight paths as newline-delimited GeoJSON, which map tools and Spark can read in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import utc_date

_FEATURE_SCHEMA = """
    properties struct<icao24: string, callsign: string, start_time: timestamp, end_time: timestamp>,
    geometry struct<coordinates: array<array<double>>>
"""


def write_line_features(lines: DataFrame, path: str) -> None:
    """Write one LineString feature per flight, overwriting only the ``start_date`` partitions in the input."""
    features = lines.select(
        F.lit("Feature").alias("type"),
        F.struct("icao24", "callsign", "start_time", "end_time").alias("properties"),
        F.struct(F.lit("LineString").alias("type"), "coordinates").alias("geometry"),
        utc_date("start_time").alias("start_date"),
    )
    writer = (
        features.hint("rebalance", "start_date")
        .write.partitionBy("start_date")
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="dynamic", timeZone="UTC").json(path)


def read_line_features(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_FEATURE_SCHEMA)
        .json(path)
        .select("properties.*", "geometry.coordinates")
    )
