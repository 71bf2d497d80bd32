"""Row filters for the flight table, written to allow predicate pushdown into the Parquet scan."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import as_utc, utc_timestamp_lit
from skytally.functions.fields import POLLED_BBOX, Box, has_country, has_flight_metrics
from skytally.functions.rings import Ring
from skytally.functions.sphere import Vector
from skytally.schema import PARTITION_COLUMNS

# The fixed zone around the home airport, in (longitude, latitude) order.
HOME_ZONE_WKT = "POLYGON((1.25 43.55, 1.45 43.55, 1.45 43.70, 1.25 43.70, 1.25 43.55))"


def filter_has_country(flights: DataFrame) -> DataFrame:
    """Keep rows whose country is neither null nor empty. Whitespace is not trimmed."""
    return flights.filter(has_country())


def filter_by_countries(flights: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Keep rows whose country exactly matches one of ``countries``."""
    return flights.filter(F.col("origin_country").isin(list(countries)))


def filter_airborne_with_metrics(flights: DataFrame) -> DataFrame:
    """Keep airborne rows that have both altitude and speed."""
    return flights.filter(has_flight_metrics())


def filter_by_bbox(flights: DataFrame, bbox: Box = POLLED_BBOX) -> DataFrame:
    """Keep rows within a bounding box, inclusive of its bounds."""
    return flights.filter(bbox.holds_position())


def filter_by_zone(flights: DataFrame, wkt: str = HOME_ZONE_WKT) -> DataFrame:
    """Keep rows inside or on a polygon with great-circle edges. The polygon is inlined as literals to avoid a join."""
    with_vectors = flights.select("*", *Vector.at().columns())
    return with_vectors.filter(Ring.from_wkt(wkt).holds_sql()).select(*flights.columns)


def with_zone_flag(flights: DataFrame, wkt: str = HOME_ZONE_WKT) -> DataFrame:
    """Add an ``in_zone`` column that is true for the rows :func:`filter_by_zone` keeps."""
    with_vectors = flights.select("*", *Vector.at().columns())
    return with_vectors.select(
        *flights.columns, F.expr(Ring.from_wkt(wkt).holds_sql()).alias("in_zone")
    )


def filter_by_fetch_time(
    flights: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Keep rows fetched from ``start`` (inclusive; None for no lower bound) to ``end`` (exclusive).

    Spark cannot infer that the partition columns are derived from fetch_time, so they are also filtered when
    present. Partition pruning then limits the scan to the hours that overlap the range.
    """
    filtered = flights.filter(F.col("fetch_time") < utc_timestamp_lit(end))
    filtered = (
        filtered.filter(F.col("fetch_time") >= utc_timestamp_lit(start))
        if start
        else filtered
    )
    if not set(PARTITION_COLUMNS) <= set(flights.columns):
        return filtered
    first_hour, last_hour = (
        int(f"{as_utc(bound):%Y%m%d%H}") if bound else 0
        for bound in (start, end - timedelta(microseconds=1))
    )
    return filtered.filter(
        F.expr("year * 1000000L + month * 10000 + day * 100 + hour").between(
            first_hour, last_hour
        )
    )


def filter_by_fetch_date(
    flights: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Keep rows fetched within an inclusive range of UTC dates."""
    start, end = (
        datetime.combine(day, time())
        for day in (first_date, last_date + timedelta(days=1))
    )
    return filter_by_fetch_time(flights, start, end)
