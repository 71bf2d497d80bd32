"""Tests for physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from skytally import workspace
from skytally.models import forecast
from skytally.operators.snapshots import with_partition_columns
from skytally.queries.catalog import QUERIES
from skytally.session import BROADCAST_BYTES, overridden
from tests.builders import at, state


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        QUERIES[query_name].run(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, table, shuffles",
    [
        ("decode_states", "raw_snapshots", 0),
        ("enrich_aircraft", "flight_states", 0),
        ("enrich_aircraft_as_of", "flight_states", 0),
        ("avg_metrics_hourly", "flight_states", 1),
        ("trajectories", "flight_states", 1),
        ("zones_hourly", "flight_states", 2),
    ],
)
def test_large_table_is_scanned_once_without_extra_shuffles(
    plan_of, name, table, shuffles
):
    plan = plan_of(name)
    assert (plan.count(f"{table}.parquet"), count_plan_operators(plan, "Exchange")) == (
        1,
        shuffles,
    )


def test_decode_states_codegen_stays_under_jit_method_size_limit(
    spark, data_dir, capsys
):
    QUERIES["decode_states"].run(spark, data_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("bbox_filter", "GreaterThanOrEqual(latitude,43.4)"),
        ("zone_hourly", "LessThanOrEqual(longitude,1.45)"),
        ("kpi_filtered", "In(origin_country"),
        (
            "unique_aircraft_hourly",
            "ReadSchema: struct<fetch_time:timestamp,icao24:string>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["zones_hourly", "zone_crossings", "close_encounters", "enrich_aircraft_as_of"],
)
def test_spatial_and_temporal_joins_avoid_cartesian_products_and_python_udfs(
    plan_of, name
):
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan_of(name))


def test_aircraft_register_above_threshold_is_not_broadcast(spark, plan_of):
    with overridden(spark, {BROADCAST_BYTES.key: 1000}):
        assert "Broadcast" not in plan_of("enrich_aircraft")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.scratch_folder(
        spark, "example"
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)
