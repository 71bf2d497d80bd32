"""Poll a state vector API for the aircraft in each feed's bounding box. Requests run on the executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import Box, feed_bbox
from skytally.workspace import materialize

TIMEOUT_S = 20
_REQUESTS_PER_TASK = 4


def poll_feeds(
    feeds: DataFrame, url_template: str, timeout_s: float = TIMEOUT_S
) -> DataFrame:
    """Return one response per feed: file_id, feed_id, landed_at and either the raw ``body`` or an ``error``.

    The URL template uses the placeholders ``{lat_min}``, ``{lon_min}``, ``{lat_max}`` and ``{lon_max}``. Responses
    are materialized before use, because recomputing them would repeat the requests and return newer data.
    """

    def fetch_feed(feed: dict) -> dict:
        try:
            with urlopen(url_template.format(**feed), timeout=timeout_s) as response:
                result = {"body": response.read()}
        except (OSError, HTTPException) as error:
            result = {"error": repr(error)}
        return {
            "feed_id": feed["feed_id"],
            "landed_at": datetime.now(timezone.utc),
            **result,
        }

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "feed_id": pa.int64(),
                "landed_at": pa.timestamp("us", "UTC"),
                "body": pa.binary(),
                "error": pa.string(),
            }
        )
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                for response in pool.map(fetch_feed, batch.to_pylist()):
                    yield pa.RecordBatch.from_pylist([response], schema)

    bboxes = feeds.select("feed_id", *feed_bbox()).toDF("feed_id", *Box._fields)
    repartitioned_bboxes = bboxes.repartition(
        feeds.sparkSession.sparkContext.defaultParallelism, "feed_id"
    )
    responses = repartitioned_bboxes.mapInArrow(
        fetch_batches, "feed_id bigint, landed_at timestamp, body binary, error string"
    )
    return materialize(
        responses.select(
            F.shiftrightunsigned(F.xxhash64("feed_id", "landed_at"), 1).alias(
                "file_id"
            ),
            "*",
        )
    )
