"""The five KPI views, for analysts and dashboards that query with SQL.

The views group by the partition columns, so filters on those columns enable partition pruning on the flight table.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from skytally.functions.rings import Ring
from skytally.operators.filters import HOME_ZONE_WKT
from skytally.operators.tracks import TRAJECTORY_ORDER, TRAJECTORY_LAG_COLUMNS
from skytally.schema import PARTITION_COLUMNS, state_columns_except

_HOUR_START = "timestamp_seconds(floor(unix_seconds(fetch_time) / 3600) * 3600)"
_COPIES_PER_BLOCK = 100_000


class View(NamedTuple):
    name: str
    description: str
    query: str


def kpi_views(source: str, zone_wkt: str = HOME_ZONE_WKT) -> list[View]:
    """Return the KPI view definitions over ``source``, a table or view with the flight table's schema."""
    return [
        View(
            "vw_unique_aircraft_per_hour",
            "Distinct aircraft seen in each UTC hour.",
            f"""
            SELECT {_HOUR_START} AS heure, year, month, day, hour,
                   count(DISTINCT icao24) AS nombre_avions_uniques
            FROM {source}
            GROUP BY ALL
            """,
        ),
        View(
            "vw_aircraft_count_by_origin_hourly",
            "Distinct aircraft per UTC hour and country of origin.",
            f"""
            SELECT year, month, day, hour, origin_country, count(DISTINCT icao24) AS nombre_avions_uniques
            FROM {source}
            WHERE origin_country != ''
            GROUP BY ALL
            """,
        ),
        View(
            "vw_avg_flight_metrics_hourly",
            "Mean barometric altitude and ground speed of airborne traffic per UTC hour.",
            f"""
            SELECT year, month, day, hour,
                   avg(baro_altitude) AS altitude_moyenne_m, avg(velocity) AS vitesse_moyenne_mps
            FROM {source}
            WHERE NOT on_ground AND baro_altitude IS NOT NULL AND velocity IS NOT NULL
            GROUP BY ALL
            """,
        ),
        View(
            "vw_flight_trajectories_sequenced",
            "The reports of each aircraft, numbered over its whole history, with the previous point.",
            _trajectories_query(source),
        ),
        View(
            "vw_aircraft_in_tls_zone_hourly",
            "Distinct aircraft per UTC hour in the zone around the home airport.",
            _zone_query(source, Ring.from_wkt(zone_wkt)),
        ),
    ]


def publish_views(spark: SparkSession, table: str) -> list[str]:
    """Create or replace the views over a catalog flight table in the current database and return their names.

    If the table is not partitioned, the views derive year, month, day and hour from fetch_time.
    """
    has_partition_columns = set(PARTITION_COLUMNS) <= set(spark.table(table).columns)
    views = kpi_views(
        table if has_partition_columns else _with_partition_columns(table)
    )
    for view in views:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view.name} COMMENT '{view.description}' AS {view.query}"
        )
    return [view.name for view in views]


def _with_partition_columns(table: str) -> str:
    date_expr = "date_from_unix_date(int(floor(unix_seconds(fetch_time) / 86400)))"
    return f"""(
        SELECT *, year({date_expr}) AS year, month({date_expr}) AS month, day({date_expr}) AS day,
               int(pmod(floor(unix_seconds(fetch_time) / 3600), 24)) AS hour
        FROM {table}
    )"""


def _zone_query(source: str, ring: Ring) -> str:
    return f"""
        SELECT year, month, day, hour, {_HOUR_START} AS heure,
               count(DISTINCT icao24) AS nombre_avions_uniques_zone_tls
        FROM (
            SELECT *, cos(radians(latitude)) * cos(radians(longitude)) AS x,
                   cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
            FROM {source}
        )
        WHERE {ring.holds_sql()}
        GROUP BY ALL
    """


def _trajectories_query(source: str) -> str:
    """Build the trajectory query, assuming worst-case skew because a view cannot profile the data first.

    Duplicate rows are collapsed into one row with a count before the shuffle, numbered, and then exploded in blocks
    to limit array size. Each address is numbered per day, and the days are linked through one summary row per day.
    """

    def format_lag_columns(template: str) -> str:
        return ", ".join(template.format(name) for name in TRAJECTORY_LAG_COLUMNS)

    output_columns = ", ".join(
        [*state_columns_except("fetch_time"), "fetch_time", *PARTITION_COLUMNS]
    )
    prev_template = "CASE WHEN copy > 1 THEN {0} WHEN place = copies THEN handed_{0} ELSE lag_{0} END AS prev_{0}"
    return f"""
        WITH reports AS (
            SELECT *, struct(icao24) AS aircraft, floor(unix_seconds(time_position) / 86400) AS section
            FROM (SELECT {output_columns}, count(*) AS copies FROM {source} WHERE time_position IS NOT NULL GROUP BY ALL)
        ), numbered AS (
            SELECT *, sum(copies) OVER in_order AS place, {format_lag_columns("lag({0}) OVER in_order AS lag_{0}")}
            FROM reports
            WINDOW in_order AS (PARTITION BY aircraft, section ORDER BY {", ".join(TRAJECTORY_ORDER)})
        ), ends AS (
            SELECT aircraft, section, max(place) AS length, {format_lag_columns("max_by({0}, place) AS {0}")}
            FROM numbered
            GROUP BY aircraft, section
        ), handovers AS (
            SELECT aircraft, section, (sum(length) OVER in_order) - length AS rows_before,
                   {format_lag_columns("lag({0}) OVER in_order AS handed_{0}")}
            FROM ends
            WINDOW in_order AS (PARTITION BY aircraft ORDER BY section)
        )
        SELECT {output_columns}, rows_before + place - copies + copy AS sequence_num, {format_lag_columns(prev_template)}
        FROM numbered JOIN handovers USING (aircraft, section)
        LATERAL VIEW explode(sequence(1, copies, {_COPIES_PER_BLOCK})) AS first_copy
        LATERAL VIEW explode(sequence(first_copy, least(copies, first_copy + {_COPIES_PER_BLOCK - 1}))) AS copy
    """
