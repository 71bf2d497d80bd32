"""Tests for listing and loading landing files: hourly loads, range backfills and resumed backfills."""

import hashlib
import json
from datetime import datetime, timezone
from unittest.mock import patch

import pytest

from skytally.operators.snapshots import with_partition_columns
from skytally.plans import backfill
from skytally.plans.unattended import UnattendedLoad
from skytally.session import overridden
from skytally.sources import landing
from skytally.sources.folders import Folder
from tests.builders import (
    at,
    count_occurrences,
    write_landing_file,
    collect_records,
    make_snapshot_json,
    state,
)

# Synthetic error page that a proxy might return instead of a snapshot.
ERROR_PAGE = "<html>502 Bad Gateway</html>"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing area"


@pytest.fixture
def table_dir(tmp_path):
    return tmp_path / "flight table"


def test_backfill_does_not_checkpoint_incomplete_hour(spark, root, table_dir, tmp_path):
    now = datetime.now(timezone.utc)
    write_landing_file(root, now, make_snapshot_json(now, "a"))
    for _ in range(2):
        assert (
            len(backfill.resume_backfill(spark, root, table_dir, tmp_path / "progress"))
            == 1
        )


@pytest.fixture
def unreadable(spark):
    """Lower Spark's binary file size limit and yield synthetic content that exceeds it."""
    with overridden(spark, {"spark.sql.sources.binaryFile.maxLength": 2000}):
        yield " " * 3000


def test_unreadable_file_fails_only_dependent_hours(spark, root, table_dir, unreadable):
    for hour in range(5):
        write_landing_file(root, at(hour), make_snapshot_json(at(hour), "a"))
    write_landing_file(root, at(2, 10), unreadable)
    report = collect_records(
        backfill.backfill_range(spark, root, table_dir, at(0), at(4))
    )
    assert [row["status"] for row in report] == [
        "written",
        "failed",
        "failed",
        "failed",
        "written",
    ]
    assert [row["files"] for row in report] == [1, 1, 2, 1, 1]


def test_read_files_does_not_list_files_on_driver(spark, root):
    visible_files = {
        "top.json": b"1",
        "2025/04/11/06/é 100%.json": b"",
        "2025/04/11/06/deeper/still/a.json.gz": b"2",
    }
    hidden_paths = [
        "_archived/2025/a.json",
        "2025/04/11/06/.a.part",
        "2025/04/11/06/a.json._COPYING_",
        "_SUCCESS",
    ]
    for name, content in (visible_files | dict.fromkeys(hidden_paths, b"3")).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    files_df = landing.read_files(spark, root)
    assert count_occurrences(files_df) == dict.fromkeys(visible_files.items(), 1)
    assert files_df.inputFiles() == []


def test_unattended_load_does_not_list_files_on_driver(
    spark, root, table_dir, tmp_path
):
    for minute in (0, 70, 80):
        write_landing_file(root, at(6, minute), make_snapshot_json(at(6), str(minute)))
    with patch.object(
        Folder, "names_read_by", side_effect=AssertionError("listed on the driver")
    ):
        report_df = UnattendedLoad(spark, root, table_dir, tmp_path / "log").replay(
            [at(6)]
        )
    assert count_occurrences(report_df) == {(at(6), 1, "written", 2, 1): 1}
