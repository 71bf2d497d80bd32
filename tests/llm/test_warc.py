import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import warc
from tests.llm.corpus import LONG_TEXT, make_pages_df, with_clashing_columns

FETCHED_AT = datetime(2025, 4, 11, 6, tzinfo=UTC)
JUST_ENOUGH, TOO_SHORT = "é" * 50, "x" * 99
# Synthetic payload that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)
PAGES = {
    (9, "http://a.example/9", JUST_ENOUGH): ("revisit", 3),
    (3, "http://a.example/3", JUST_ENOUGH): ("response", None),
    (None, None, JUST_ENOUGH): ("revisit", 3),
    (4, "", TOO_SHORT): ("response", None),
    (5, "http://ü.example/", TOO_SHORT): ("response", None),
    (6, None, None): ("response", None),
    (7, "http://a.example/7", ""): ("response", None),
    (-8, "http://a.example/8", EMBEDDED_WARC_HEADER): ("response", None),
    (10, "http://a.example/10", LONG_TEXT): ("response", None),
    **{
        (page_id, "http://b.example/", JUST_ENOUGH): ("revisit", 3)
        for page_id in range(20, 60)
    },
}


@pytest.fixture
def records(spark):
    return warc.build_page_records(
        with_clashing_columns(make_pages_df(spark, [*PAGES, *PAGES])), FETCHED_AT
    )


def count_raw_records(records):
    return Counter((row.header, row.payload) for row in records.collect())


def test_pages_round_trip_with_expected_record_types(
    spark, either_method, records, tmp_path
):
    warc.write_archive(records, str(tmp_path))
    expected = [
        (page_id, url, *record_info, (html or "").encode())
        for (page_id, url, html), record_info in PAGES.items()
    ]
    assert Counter(
        map(tuple, warc.read_pages(spark, str(tmp_path)).collect())
    ) == Counter(2 * expected)
    assert count_raw_records(
        warc.read_archive(spark, str(tmp_path))
    ) == count_raw_records(records)
    stored_columns = pq.read_table(tmp_path / "payloads").to_pydict()
    assert sorted(stored_columns["payload"]) == sorted({row[-1] for row in expected})
    assert stored_columns["digest"] == [
        hashlib.sha256(payload).hexdigest() for payload in stored_columns["payload"]
    ]


def test_exported_files_conform_to_warc_format(spark, records, tmp_path):
    warc.write_warc_files(records, str(tmp_path / "files"), records_per_file=20)
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    parsed_headers = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        parsed_headers.append(dict(line.split(": ", 1) for line in lines))
        length = int(parsed_headers[-1]["Content-Length"])
        assert (
            version == "WARC/1.1"
            and remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
    page_id_by_record_id = {
        fields["WARC-Record-ID"]: fields.get("Page-ID") for fields in parsed_headers
    }
    assert len(parsed_headers) == 2 * len(page_id_by_record_id) == 2 * len(PAGES)
    assert all(
        re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", record_id)
        for record_id in page_id_by_record_id
    )
    assert {
        page_id_by_record_id[fields["WARC-Refers-To"]]
        for fields in parsed_headers
        if fields["WARC-Type"] == "revisit"
    } == {"3"}
    assert count_raw_records(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == count_raw_records(records)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    originals = [
        b"WARC/1.0\r\nwarc-type:   resource\r\nX-Odd: \xff\r\ncontent-length: 4\r\n\r\n\x00\xfe\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:AB\r\nContent-Length: 4\r\n\r\n\x00\xfe\r\n",
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: 0\r\n\r\n"
        % (b"0" * 64),
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in originals)
    )
    warc.write_archive(
        warc.read_warc_files(spark, str(tmp_path / "crawl.warc")),
        str(tmp_path / "archive"),
    )
    restored_rows = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted(row.header + row.payload for row in restored_rows) == sorted(
        originals
    )
    assert len(pq.read_table(tmp_path / "archive/payloads")) == 1

    (tmp_path / "cut.warc").write_bytes(originals[0])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize(
    "payloads, complaint", [([b"damaged"], "does not match"), ([], "has no payload")]
)
def test_read_pages_raises_on_corrupt_or_missing_payload(
    spark, tmp_path, payloads, complaint
):
    warc.write_archive(
        warc.build_page_records(make_pages_df(spark, [(1, "u", "intact")]), FETCHED_AT),
        str(tmp_path),
    )
    for file in tmp_path.glob("payloads/*.parquet"):
        table = pq.read_table(file)[: len(payloads)]
        pq.write_table(
            table.set_column(
                1, "payload", pa.array(payloads[: len(table)], pa.binary())
            ),
            file,
        )
    with pytest.raises(Exception, match=complaint):
        warc.read_pages(spark, str(tmp_path)).collect()


def test_url_cannot_inject_header_fields(spark, tmp_path):
    warc.write_archive(
        warc.build_page_records(
            make_pages_df(spark, [(1, "a\r\nPage-ID: 2", "x")]), FETCHED_AT
        ),
        str(tmp_path),
    )
    assert warc.read_pages(spark, str(tmp_path)).first()[:2] == (1, "a%0D%0APage-ID: 2")


def test_empty_table_produces_empty_archive(spark, tmp_path):
    warc.write_archive(
        warc.build_page_records(make_pages_df(spark, []), FETCHED_AT), str(tmp_path)
    )
    assert warc.read_pages(spark, str(tmp_path)).collect() == []
