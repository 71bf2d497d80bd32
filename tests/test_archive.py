"""Tests for archiving and restoring old landing files."""

import pytest

from skytally.plans.archive import LandingArchive
from skytally.sources import landing
from skytally.sources.folders import Folder
from tests.builders import (
    at,
    count_occurrences,
    list_data_files,
    write_landing_file,
    make_snapshot_json,
)
from tests.failures import stopped_at

BODIES = {
    at(-1): "",
    at(5): "null",
    at(5, 10): "null",
    at(23, 59): make_snapshot_json(at(30), "a"),
    at(24): make_snapshot_json(at(1), "b"),
}


@pytest.fixture
def root(tmp_path):
    for landed_at, body in BODIES.items():
        write_landing_file(tmp_path / "landing", landed_at, body)
    return tmp_path / "landing"


@pytest.fixture
def archive(spark, tmp_path):
    return LandingArchive(spark, tmp_path / "archive")


@pytest.mark.parametrize("call", [2, 4], ids=["while packing", "while clearing"])
def test_retry_after_interruption_does_not_lose_or_duplicate_files(
    spark, root, archive, tmp_path, call
):
    original_files = count_occurrences(landing.read_files(spark, root))
    with stopped_at(Folder, "move", call):
        archive.pack(root, at(24))
    archive.pack(root, at(24))
    assert landing.list_landed_hours(spark, root) == [at(24)]
    assert (
        count_occurrences(archive.read(), "path", "content")
        + count_occurrences(landing.read_files(spark, root))
        == original_files
    )
    assert len(list_data_files(tmp_path / "archive")) == 2


def test_archives_late_arriving_file_and_restores_range(spark, root, archive):
    archive.pack(root, at(24))
    write_landing_file(root, at(5, 20), "late")
    assert archive.pack(root, at(24)) == [at(5)]
    archive.restore(root, at(-1), at(5))
    assert count_occurrences(
        landing.read_files(spark, root, [at(-1), at(5), at(23)]), "content"
    ) == {b"": 1, b"null": 2, b"late": 1}


def test_retains_landing_hour_until_all_files_are_archived(
    spark, root, archive, monkeypatch
):
    original_add = archive._add
    monkeypatch.setattr(
        archive,
        "_add",
        lambda files_df: original_add(files_df.filter("path NOT LIKE '%051000%'")),
    )
    assert archive.pack(root, at(24)) == [at(-1), at(23)]
    assert landing.list_landed_hours(spark, root) == [at(5), at(24)]
