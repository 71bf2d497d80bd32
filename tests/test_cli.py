"""End-to-end CLI tests, from landing files to SQL views."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from skytally.cli import main
from skytally.plans import unattended
from tests.builders import (
    at,
    count_occurrences,
    list_data_files,
    make_df,
    write_landing_file,
    make_snapshot_json,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path):
    return [f"--landing={tmp_path}/landing", f"--table={tmp_path}/flights"]


def test_published_views_include_hours_loaded_later(spark, tmp_path, folders, capsys):
    write_landing_file(tmp_path / "landing", at(6), make_snapshot_json(at(6), "a", "b"))
    write_landing_file(tmp_path / "landing", at(9), make_snapshot_json(at(9), "a"))
    assert main(["load-hour", *folders, "--hour=2025-04-11T08:00+02:00"]) == 0
    assert json.loads(capsys.readouterr().out)["rows_written"] == 2
    assert main(["publish", folders[1], "--name=published_flights"]) == 0
    assert (
        main(
            ["reload-hours", *folders, "--first=2025-04-11T08", "--last=2025-04-11T09"]
        )
        == 0
    )
    assert "skipped" in capsys.readouterr().out
    assert main(["publish", folders[1], "--name=published_flights"]) == 0
    assert count_occurrences(
        spark.table("vw_unique_aircraft_per_hour"), "hour", "nombre_avions_uniques"
    ) == {(6, 2): 1, (9, 1): 1}


def test_load_hour_defaults_to_last_complete_hour(tmp_path, folders, capsys):
    for hours_ago in (0, 1):
        landed_at = datetime.now(timezone.utc) - timedelta(hours=hours_ago)
        write_landing_file(
            tmp_path / "landing", landed_at, make_snapshot_json(landed_at, "a")
        )
    assert main(["load-hour", *folders]) == 0
    assert json.loads(capsys.readouterr().out)["rows_written"] == 1


def test_compact_merges_files_written_by_follow(tmp_path, folders):
    for minute in (0, 10):
        write_landing_file(
            tmp_path / "landing", at(6, minute), make_snapshot_json(at(6, minute), "a")
        )
        assert main(["follow", *folders, f"--state={tmp_path}/state"]) == 0
    assert len(list_data_files(tmp_path / "flights")) == 2
    assert main(["compact", folders[1]]) == 0
    assert len(list_data_files(tmp_path / "flights")) == 1


def test_load_fails_when_all_files_are_invalid(tmp_path, folders):
    write_landing_file(tmp_path / "landing", at(6), "null")
    assert main(["load", *folders]) == 1


def test_poll_uses_each_feed_bbox_and_lands_only_successful_responses(
    spark, tmp_path, folders
):
    # Stub the service with local files: a synthetic response for the default bounding box and none for the other.
    (tmp_path / "43.4_1.7").write_text(make_snapshot_json(at(6), "a"))
    make_df(
        spark, "ingest_feeds", [{"feed_id": 1}, {"feed_id": 2, "lat_min": 50.0}]
    ).write.parquet(f"{tmp_path}/feeds")
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("feeds", "log", "output")]
    assert (
        main(
            [
                "poll",
                f"--url={tmp_path.as_uri()}/{{lat_min}}_{{lon_max}}",
                folders[0],
                *path_args,
            ]
        )
        == 0
    )
    assert [path.read_text() for path in (tmp_path / "landing").glob("*/*/*/*/*")] == [
        make_snapshot_json(at(6), "a")
    ]
    assert count_occurrences(
        spark.read.parquet(f"{tmp_path}/log"), "feed_id", "body"
    ) == {(1, make_snapshot_json(at(6), "a")): 1}
    assert count_occurrences(spark.read.parquet(f"{tmp_path}/output"), "feed_id") == {
        2: 1
    }


def test_poll_fails_when_no_feed_responds(tmp_path, folders):
    assert main(["poll", f"--url={tmp_path.as_uri()}/nothing", folders[0]]) == 1


def test_query_applies_parameters_and_writes_result(tmp_path, data_dir):
    filter_args = [
        "--first-date=2025-04-05",
        "--last-date=2025-04-05",
        "--countries=Valdoria,Kestrany",
    ]
    assert (
        main(
            [
                "query",
                "kpi_filtered",
                *filter_args,
                f"--data={data_dir}",
                f"--output={tmp_path}/result",
            ]
        )
        == 0
    )
    assert {
        hour.day for hour in pq.read_table(tmp_path / "result")["heure"].to_pylist()
    } == {5}


def test_unattended_load_writes_alert_after_failed_retry(
    tmp_path, folders, monkeypatch
):
    monkeypatch.setattr(unattended, "RETRY_AFTER", timedelta(seconds=0.1))
    write_landing_file(tmp_path / "landing", at(6), "null")
    assert (
        main(["load-hour", *folders, "--hour=2025-04-11T06", f"--log={tmp_path}/log"])
        == 1
    )
    assert [path.name for path in tmp_path.glob("log/alerts/*")] == [
        "2025-04-11T06.json"
    ]


def test_publish_warns_when_views_are_not_persistent(tmp_path, folders, caplog):
    assert main(["publish", folders[1], f"--dataset={tmp_path}/dataset"]) == 0
    assert "vanish" not in caplog.text and list(tmp_path.glob("dataset/*.json"))
    assert main(["publish", folders[1], "--name=fleeting_flights"]) == 0
    assert "vanish" in caplog.text
