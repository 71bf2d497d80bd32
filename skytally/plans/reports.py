"""Report tables derived from the flight table: hourly KPIs, data quality results, aircraft sketches and trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import partition_keys
from skytally.operators import kpis, quality, sketches, trips
from skytally.operators.snapshots import decode_states, with_partition_columns
from skytally.plans.upsert import upsert
from skytally.schema import FLIGHT_SCHEMA, PARTITION_COLUMNS, STATE_COLUMNS
from skytally.sources.flight_table import flight_table
from skytally.sources.partitioned import PartitionedTable


class HourlyReport:
    """A table with one row per hour (``heure``), partitioned by year and month."""

    def __init__(self, spark: SparkSession, path: str, columns_ddl: str):
        schema = f"heure timestamp, {columns_ddl}, year int, month int"
        self._table = PartitionedTable(spark, path, schema, ["year", "month"])

    def update(self, hourly_rows: DataFrame) -> None:
        """Upsert rows by hour, leaving other hours unchanged."""
        upsert(
            self._table,
            hourly_rows.select("*", *partition_keys("heure")[:2]),
            ["heure"],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("year", "month")


def kpi_table(spark: SparkSession, path: str) -> HourlyReport:
    """Return the hourly KPI table. ``refreshed`` flags hours recomputed because of late-arriving snapshots."""
    columns_ddl = """
        state_rows bigint, nombre_avions_uniques bigint, altitude_moyenne_m double, vitesse_moyenne_mps double,
        refreshed boolean
    """
    return HourlyReport(spark, path, columns_ddl)


def store_hourly_kpis(
    flights: DataFrame, kpi_dir: str, refreshed: bool = False
) -> HourlyReport:
    """Compute KPIs for complete hours of flight data and upsert them into the KPI table."""
    table = kpi_table(flights.sparkSession, kpi_dir)
    table.update(kpis.hourly_summary(flights).withColumn("refreshed", F.lit(refreshed)))
    return table


def add_late_snapshots(
    snapshots: DataFrame, table_dir: str, kpi_dir: str, load_id: str
) -> HourlyReport:
    """Append late-arriving snapshots to the flight table and recompute KPIs for the affected hours only.

    Distinct counts are not additive, so these hours are re-read in full. ``load_id`` is the idempotency key:
    rerunning with the same ID appends nothing.
    """
    table = flight_table(snapshots.sparkSession, table_dir)
    late_states = decode_states(snapshots)
    table.append_once(late_states, load_id)
    return store_hourly_kpis(
        table.read(table.partitions_of(late_states)), kpi_dir, refreshed=True
    )


def store_quality_report(flights: DataFrame, report_dir: str) -> HourlyReport:
    """Run data quality checks on complete hours of flight data and upsert the counts into the report table."""
    columns_ddl = """
        state_rows bigint, missing_key bigint, bad_position bigint, future_contact bigint,
        repeated_vectors bigint, passed boolean
    """
    table = HourlyReport(flights.sparkSession, report_dir, columns_ddl)
    table.update(quality.quality_report(flights))
    return table


def store_aircraft_sketches(flights: DataFrame, sketch_dir: str) -> HourlyReport:
    """Upsert distinct-aircraft sketches for complete hours of flight data, so rollups need not rescan the rows."""
    table = HourlyReport(
        flights.sparkSession, sketch_dir, "state_rows bigint, sketch binary"
    )
    table.update(sketches.hourly_aircraft_sketches(flights))
    return table


def store_trip_logbook(
    flights: DataFrame,
    zones: DataFrame,
    register: DataFrame,
    changes: DataFrame,
    logbook_dir: str,
) -> DataFrame:
    """Build trips for complete days, overwrite their takeoff date partitions and return the full table."""
    logbook = trips.with_aircraft(trips.build_trips(flights, zones), register, changes)
    date_columns = PARTITION_COLUMNS[:3]
    with_dates = logbook.select("*", *partition_keys("takeoff_time")[:3])
    table = PartitionedTable(
        flights.sparkSession, logbook_dir, with_dates.schema, date_columns
    )
    table.overwrite(with_dates)
    return table.read().drop(*date_columns)


class QualitySplit:
    """Flight rows split into accepted and quarantined outputs, both partitioned by hour.

    The outputs are the ``quarantined=0`` and ``quarantined=1`` partitions of one table, so a single write populates
    both: the rules are evaluated once, nothing is cached, and neither can be written without the other.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FLIGHT_SCHEMA}, reasons string, quarantined int"
        self._table = PartitionedTable(
            spark, path, schema, ["quarantined", *PARTITION_COLUMNS]
        )

    def store(self, flights: DataFrame) -> None:
        """Validate complete hours of flight data and overwrite them in both outputs, even if one gets no rows."""
        with_reasons = with_partition_columns(quality.with_failure_reasons(flights))
        written_partitions = self._table.overwrite(
            with_reasons.withColumn("quarantined", (F.col("reasons") != "").cast("int"))
        )
        self._table.retire(
            {
                (1 - quarantine_flag, *hour)
                for quarantine_flag, *hour in written_partitions
            }.difference(written_partitions)
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed all quality rules."""
        return flight_table(self._table.spark, self._table.path_of((0,))).read()

    def quarantined(self) -> DataFrame:
        """Return the rows that failed a quality rule, with their failure ``reasons``."""
        return self._table.read([(1,)]).select(*STATE_COLUMNS, "reasons")
