"""Check that each query with reference SQL returns the same rows, columns and types as that SQL."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.queries.catalog import QUERIES
from skytally.session import (
    BROADCAST_BYTES,
    DENSE_GROUP_ROWS,
    SKEWED_KEY_ROWS,
    overridden,
)
from skytally.sources.dataset import TABLE_SCHEMAS
from tests.comparison import assert_same_rows, run_sql

# A third of the rows share one address, and another third are duplicates of a single row.
_SKEWED_TABLE_SQL = {
    "flight_states": """
        SELECT * REPLACE (if(hash(icao24) % 2 = 0, '000001', icao24) AS icao24) FROM flight_states
        UNION ALL
        SELECT * EXCLUDE (copy) FROM (
            SELECT *, unnest(range((SELECT count(*) // 2 FROM flight_states))) AS copy
            FROM (FROM flight_states WHERE NOT on_ground AND COLUMNS(*) IS NOT NULL ORDER BY ALL LIMIT 1))""",
    "landing_files": "SELECT * REPLACE (if(file_id % 3 = 0, 1, feed_id) AS feed_id) FROM landing_files",
    "aircraft_register": "SELECT * REPLACE (if(record_id % 3 = 0, '000001', icao24) AS icao24) FROM aircraft_register",
    "register_changes": "SELECT * REPLACE (if(change_id % 3 = 0, '000001', icao24) AS icao24) FROM register_changes",
}
_EMPTY_TABLE_SQL = {name: f"FROM {name} WHERE false" for name in TABLE_SCHEMAS}
# Tested regardless of the selected datasets: one query per strategy for handling skewed keys or empty input.
_ALWAYS_TESTED_QUERIES = {
    "skewed": (
        "trajectories quality_report enrich_aircraft enrich_aircraft_as_of flight_segments despike_tracks "
        "close_encounters zones_hourly trip_logbook feed_health".split()
    ),
    "empty": (
        "landing_to_kpis scheduled_loads backfill_resume compact_partitions quality_split register_upsert "
        "traffic_alerts recurring_flights airport_rank stream_closed_hours stream_trajectories".split()
    ),
}


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_set" in metafunc.fixturenames:
        sql_queries = [name for name, query in QUERIES.items() if query.sql]
        selected = {
            **_ALWAYS_TESTED_QUERIES,
            **dict.fromkeys(
                metafunc.config.getoption("data_sets").split(","), sql_queries
            ),
        }
        cases = [
            (data_set, name) for data_set, names in selected.items() for name in names
        ]
        metafunc.parametrize("data_set, name", cases, indirect=["data_set"])


def derive_data_set(
    source_dir: Path, sql_by_table: dict[str, str], output_dir: Path
) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            run_sql(sql_by_table.get(name, f"FROM {name}"), str(source_dir)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(data_root: Path, tmp_path_factory) -> str:
    return derive_data_set(
        data_root / "sf0.001", _EMPTY_TABLE_SQL, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="module")
def skewed_tables(data_root: Path, tmp_path_factory) -> str:
    return derive_data_set(
        data_root / "sf0.001", _SKEWED_TABLE_SQL, tmp_path_factory.mktemp("skewed")
    )


@pytest.fixture
def data_set(request, spark, data_root: Path) -> Iterator[str]:
    if request.param == "skewed":
        with overridden(
            spark,
            {
                BROADCAST_BYTES.key: 0,
                SKEWED_KEY_ROWS.key: 100,
                DENSE_GROUP_ROWS.key: 100,
            },
        ):
            yield request.getfixturevalue("skewed_tables")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_tables")
    else:
        yield str(data_root / request.param)


def test_query_matches_reference_sql(spark, data_set, name):
    assert_same_rows(
        QUERIES[name].run(spark, data_set), run_sql(QUERIES[name].sql, data_set)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_handles_empty_tables(spark, empty_tables, name):
    fixed_row_counts = {
        "views_sql": 5,
        "reopen_dataset": 6,
        "forecast_hourly_traffic": 72,
    }
    assert QUERIES[name].run(
        spark, empty_tables
    ).toArrow().num_rows == fixed_row_counts.get(name, 0)


def test_every_query_has_summary():
    assert all(query.summary.endswith(".") for query in QUERIES.values())
