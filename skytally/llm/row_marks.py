"""Salt rows with duplicate ids, so that they are processed independently and a hot key cannot overload a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.skew import Lookup

# Covers the rows per id that a multi-epoch mixture produces. Groups this small can safely stay in one task.
DEFAULT_ROWS_PER_ID = 16

_DUPLICATE_BATCH_SIZE = 50_000


def fingerprint(struct_col: str) -> Column:
    """Hash all fields of a struct, regardless of their types."""
    return F.xxhash64(F.to_json(struct_col, {"timeZone": "UTC"}))


def mark_records(docs: DataFrame, rows_per_id: int = 1) -> DataFrame:
    """Wrap each row of ``docs`` (doc_id, ...) in a ``record`` struct and add a salt column, ``mark``.

    The salt is null for ids with at most ``rows_per_id`` rows; null counts as one id. All other rows get hashes that
    differ even between exact duplicates. Salts depend only on the data, so they are stable across task retries and
    repeated scans. Only ids and salted rows are shuffled, and duplicates are aggregated before the shuffle.
    """
    records = docs.select(
        F.struct("doc_id").alias("key"), F.struct("*").alias("record")
    )
    null_salt = F.lit(None).cast("long").alias("mark")
    hot_keys = (
        records.groupBy("key")
        .count()
        .filter(F.col("count") > rows_per_id)
        .select("key")
    )
    if not hot_keys.count():
        return records.select("record", null_salt)

    hot_keys = Lookup(hot_keys, "key")
    last_index = F.col("count") - 1
    record_counts = hot_keys.join_to(records, "left_semi").groupBy("record").count()
    record_counts = record_counts.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_DUPLICATE_BATCH_SIZE))),
    )
    copy_index = F.explode(
        F.sequence(
            "first", F.least(F.col("first") + _DUPLICATE_BATCH_SIZE - 1, last_index)
        )
    )
    copies = record_counts.repartition(fingerprint("record"), "first").withColumn(
        "copy", copy_index
    )
    salted = copies.select(
        "record", F.xxhash64(fingerprint("record"), "copy").alias("mark")
    )
    return (
        hot_keys.join_to(records, "left_anti").select("record", null_salt).union(salted)
    )
