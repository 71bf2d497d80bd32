"""Tests that partitioned table writes are idempotent, regardless of where the first attempt failed."""

import shutil

import pytest
from pyspark.sql import functions as F

from skytally.session import overridden
from skytally.sources.folders import Folder
from skytally.sources.partitioned import PartitionedTable
from skytally.workspace import materialize_and_count
from tests.builders import count_occurrences, list_data_files, make_df
from tests.failures import fail_first_task_attempt, stopped_at

SCHEMA = "value int, part int"


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA, ["part"])
    table.overwrite(make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    return table


def test_overwrite_preserves_other_partitions_even_in_static_mode(spark, table):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        assert table.overwrite(make_df(spark, SCHEMA, [(20, 2), (30, 3)])) == [
            (2,),
            (3,),
        ]
        assert table.overwrite(make_df(spark, SCHEMA, [])) == []
    assert count_occurrences(table.read(), "value") == {1: 1, 20: 1, 30: 1}
    assert count_occurrences(table.read([(3,), (4,)]), "value") == {30: 1}


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, table):
    flaky_df = fail_first_task_attempt(
        make_df(spark, SCHEMA, [(value, 3) for value in range(10, 18)])
    )
    assert materialize_and_count(flaky_df)[1] == 8
    assert table.overwrite(flaky_df, layout=lambda df: df) == [(3,)]
    assert count_occurrences(table.read([(3,)]), "value") == dict.fromkeys(
        range(10, 18), 1
    )


def test_rewrite_cleans_up_staging_files(table, tmp_path):
    table.rewrite(table.read().withColumn("value", F.col("value") * 10))
    assert count_occurrences(table.read(), "value") == {10: 1, 20: 1}
    assert len(list(tmp_path.rglob("*.parquet"))) == len(list_data_files(tmp_path))


def test_interrupted_rewrite_with_missing_partition_is_recovered_exactly_once(
    spark, table, tmp_path
):
    with stopped_at(PartitionedTable, "_write"):
        table.rewrite(table.read().withColumn("value", F.col("value") * 10))
    shutil.rmtree(tmp_path / "part=1")
    table.overwrite(make_df(spark, SCHEMA, [(7, 2)]))
    table.recover()
    assert count_occurrences(table.read(), "value") == {10: 1, 7: 1}


@pytest.mark.parametrize("step, call", [("touch", 1), ("move", 2)])
def test_append_once_is_idempotent_after_interruption(spark, table, step, call):
    df = make_df(spark, SCHEMA, [(5, 1), (6, 3)])
    with stopped_at(Folder, step, call):
        table.append_once(df, "delivery-1")
    for _ in range(2):
        table.append_once(df, "delivery-1")
    assert count_occurrences(table.read(), "value") == {1: 1, 2: 1, 5: 1, 6: 1}


def test_append_once_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        PartitionedTable(spark, tmp_path, SCHEMA, ["part"]).append_once(
            make_df(spark, SCHEMA, []), "../part=1"
        )
