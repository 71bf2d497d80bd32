"""Tests for opening a published dataset in a new session using only its path."""

import pytest

from skytally.operators.snapshots import with_partition_columns
from skytally.plans.published import TABLE_NAME, open_dataset, publish_dataset
from skytally.queries import upkeep
from tests.builders import at, collect_records, state
from tests.comparison import run_sql
from tests.test_kpis import VIEWS


def test_raises_for_invalid_publish_path_or_missing_dataset(spark, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(OSError, match="cannot be stored"):
        publish_dataset(spark, tmp_path / "a file", tmp_path)
    with pytest.raises(FileNotFoundError, match="No dataset"):
        open_dataset(spark, tmp_path)


def test_reopened_dataset_row_counts_match_reference_queries(spark, data_dir):
    report = {
        row["object_name"]: row
        for row in collect_records(upkeep.reopen_dataset(spark, data_dir))
    }
    queries = {
        TABLE_NAME: "FROM flight_states",
        **{view: query for view, (query, _) in VIEWS.items()},
    }
    assert report.keys() == queries.keys()
    for name, row in report.items():
        assert row["description"]
        assert (
            0
            < row["rows_before"]
            < row["rows_after"]
            == len(run_sql(queries[name], data_dir))
        )
