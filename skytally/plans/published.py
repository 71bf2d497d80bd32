"""Publish the flight table and its views as a dataset that persists across jobs without a metastore.

A dataset is a directory of versioned JSON definition files; the highest version is current. It stores only metadata.
"""

import json
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from skytally.plans.views import View, kpi_views
from skytally.schema import FLIGHT_COLUMNS
from skytally.sources.flight_table import DESCRIPTION, flight_table
from skytally.sources.folders import Folder

TABLE_NAME = "flight_data_external"
_DEFINITIONS_GLOB = "definitions-*.json"


class DatasetObject(NamedTuple):
    name: str
    kind: str
    description: str


def publish_dataset(
    spark: SparkSession, location: str, table_dir: str, table_name: str = TABLE_NAME
) -> None:
    """Write definitions for an external table over ``table_dir`` and the KPI views, superseding earlier versions."""
    definitions = {
        "table": {
            "name": table_name,
            "description": DESCRIPTION,
            "path": Folder(spark, table_dir).path,
        },
        "views": [view._asdict() for view in kpi_views(table_name)],
    }
    try:
        folder = Folder(spark, location)
        latest_version = max(
            (
                int(name.split("-")[1].removesuffix(".json"))
                for name in folder.glob(_DEFINITIONS_GLOB)
            ),
            default=0,
        )
        folder.write(
            _DEFINITIONS_GLOB.replace("*", f"{latest_version + 1:08d}"),
            json.dumps(definitions, indent=2).encode(),
        )
    except Py4JJavaError as error:
        raise OSError(
            f"The dataset's definitions cannot be stored in {location}: {error.java_exception}"
        ) from error


def open_dataset(spark: SparkSession, location: str) -> list[DatasetObject]:
    """Register a dataset's table and views as temporary views and return them with their descriptions.

    Each query re-lists the flight table directory, so it picks up new partitions. A dataset that had no
    partitions when it was opened must be reopened to see new data.
    """
    folder = Folder(spark, location)
    if not (versions := folder.glob(_DEFINITIONS_GLOB)):
        raise FileNotFoundError(f"No dataset has been published in {folder.path}.")
    definitions = json.loads(folder.read(versions[-1]))
    table = definitions["table"]
    views = [View(**view) for view in definitions["views"]]
    queries = {
        table["name"]: _folder_query(spark, table["path"]),
        **{view.name: view.query for view in views},
    }
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    view_objects = [
        DatasetObject(view.name, "view", view.description) for view in views
    ]
    return [DatasetObject(table["name"], "table", table["description"]), *view_objects]


def _folder_query(spark: SparkSession, path: str) -> str:
    table = flight_table(spark, path)
    if table.folder.glob(f"{table.keys[0]}=*"):
        return f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM parquet.`{path.replace('`', '``')}`"
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"
