"""Readers for a dataset, a folder that stores each input table as ``<name>.parquet``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.schema import STATE_SCHEMA
from skytally.sources.folders import Folder

_AIRCRAFT_FIELDS = (
    "icao24 string, registration string, type_code string, airline_code string"
)

TABLE_SCHEMAS = {
    "flight_states": STATE_SCHEMA,
    "landing_files": "file_id bigint, feed_id bigint, landed_at timestamp, body string",
    "raw_snapshots": "snapshot_id bigint, time bigint, states array<array<string>>",
    "state_messages": "message_id bigint, published_at timestamp, payload string",
    "ingest_feeds": (
        "feed_id bigint, feed_name string, lat_min double, lon_min double, lat_max double, lon_max double"
    ),
    "aircraft_register": f"record_id bigint, {_AIRCRAFT_FIELDS}, updated_at timestamp, remarks string",
    "register_changes": f"change_id bigint, changed_at timestamp, change_type string, {_AIRCRAFT_FIELDS}",
    "aircraft_types": "type_code string, manufacturer string, model_name string, category string, seats int",
    "airlines": "airline_code string, airline_name string, home_country string",
    "airspace_zones": "zone_id bigint, zone_name string, zone_kind string, ceiling_m double, wkt string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with an explicit schema, so no file is opened until a job runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a dataset table as an external table, without copying data, and return its catalog name."""
    path = f"{data_dir}/{name}.parquet"
    catalog_table = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    if spark.catalog.tableExists(catalog_table):
        spark.catalog.refreshTable(catalog_table)
    else:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        spark.catalog.createTable(
            catalog_table, Folder(spark, path).path, "parquet", schema
        )
    return catalog_table


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_states")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airspace_zones")
