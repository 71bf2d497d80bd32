"""Seeded global shuffle of a corpus into shards of equal row counts, using only native Spark expressions.

The first pass hash-partitions the records into buckets that fit in task memory. The second pass applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenating uniformly assigned, uniformly shuffled buckets yields
a uniform global permutation, which is then split into shards. The text is sent over the network only once.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.offsets import with_offsets
from skytally.llm.row_marks import DEFAULT_ROWS_PER_ID, fingerprint, mark_records

RECORD_OVERHEAD_BYTES = 16
# Size buckets by row count when records are small, because each bucket's permutation is held in a single array.
_BUCKET_ROWS = 50_000


def record_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus a fixed per-record overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )


def shuffle_into_shards(
    docs_df: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Assign each row of ``docs_df`` (doc_id, text, ...) a ``shard``, a ``bucket`` and a ``slot`` within the shard.

    Shard row counts differ by at most one, and slots are contiguous from 0. The result depends only on the rows and
    parameters, not on the input partitioning. Rows are bucketed by doc_id, so duplicate texts are distributed like
    any other rows. Rows with duplicate or null ids are all kept and each get a slot: small groups share a bucket,
    while larger groups are distributed row by row, including exact duplicates. Null and empty texts are treated as
    normal records, and empty input returns no rows. Other columns pass through, except that the three output columns
    overwrite any with the same name.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive.")
    num_rows, total_bytes = docs_df.agg(
        F.count("*"), F.sum(record_size("text"))
    ).first()
    num_buckets = max(
        1,
        math.ceil((total_bytes or 0) / bucket_bytes),
        math.ceil(num_rows / _BUCKET_ROWS),
    )
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "record.doc_id", "mark"), F.lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )
    bucketed_df = mark_records(
        docs_df.drop("shard", "bucket", "slot"), DEFAULT_ROWS_PER_ID
    ).select(bucket, "record")

    permutations_df = with_offsets(
        bucketed_df.groupBy("bucket").count(), "bucket", "count"
    )
    permutations_df = permutations_df.repartitionById(num_buckets, "bucket").select(
        "bucket",
        "offset",
        fisher_yates(F.col("count"), F.xxhash64(F.lit(seed), "bucket")).alias("places"),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("bucket").orderBy("record.doc_id", fingerprint("record"))
        )
        - 1
    )
    indexed_df = bucketed_df.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", row_index
    )

    # Shard s contains the positions p where floor(p * num_shards / num_rows) = s.
    position = F.col("offset") + F.get("places", F.col("arrival"))
    shard = _int_div(position * num_shards, F.lit(max(num_rows, 1)))
    slot = position - _int_div(shard * num_rows + num_shards - 1, F.lit(num_shards))
    joined_df = indexed_df.join(permutations_df.hint("merge"), "bucket")
    return joined_df.select(
        "record.*", shard.cast("int").alias("shard"), "bucket", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the shuffled rows to the new directory ``path`` and return a DataFrame that reads them back.

    Each ``shard=S/bucket=B`` partition contains one file sorted by slot, so a loader can stream a shard by reading
    its buckets in ascending order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "bucket", "slot")
    sorted_df.write.partitionBy("shard", "bucket").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the position of each of ``count`` items (at least one) after an inside-out Fisher-Yates shuffle.

    Step i draws a position j in [0, i], moves the item at j to the new position i, and puts item i at j. Spark arrays
    are immutable, so the moves are traced instead: an item keeps its position until a later step draws that position,
    and then moves to that step's index. Sorting the draws by position gives the next such step for each item, and
    pointer doubling resolves the resulting chains, for O(n log n) total work.
    """
    steps = F.sequence(F.lit(0), count.cast("int") - 1)
    append_events = F.transform(
        steps, lambda step: _shuffle_event(step, step, drawn=False)
    )
    draw_events = F.transform(
        steps, lambda step: _shuffle_event(draw(seed, step), step, drawn=True)
    )

    def find_next_positions(events: Column) -> Column:
        def build_move(event: Column, index: Column) -> Column:
            next_event = F.get(events, index + 1)
            target = F.when(
                next_event["place"] == event["place"], next_event["step"]
            ).otherwise(event["place"])
            return F.struct(
                event["drawn"].alias("drawn"),
                event["step"].alias("step"),
                target.alias("target"),
            )

        return F.sort_array(F.transform(events, build_move))["target"]

    def resolve_chains(targets: Column) -> Column:
        position_targets = F.slice(targets, 1, count)
        draw_targets = F.slice(targets, count + 1, count)
        rounds = F.sequence(F.lit(0), F.floor(F.log2(count)))
        chain_ends = F.aggregate(
            rounds,
            position_targets,
            lambda acc, _: F.transform(acc, lambda pos: F.get(acc, pos)),
        )
        return _eval_once(
            chain_ends,
            lambda ends: F.transform(
                draw_targets, lambda pos, step: _final_position(ends, pos, step)
            ),
        )

    return _eval_once(
        _eval_once(
            F.sort_array(F.concat(append_events, draw_events)), find_next_positions
        ),
        resolve_chains,
    )


def draw(seed: Column, step: Column) -> Column:
    """Return the pseudorandom swap index in [0, ``step``] for a shuffle step."""
    return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")


def _shuffle_event(position: Column, step: Column, drawn: bool) -> Column:
    return F.struct(
        position.alias("place"), step.alias("step"), F.lit(drawn).alias("drawn")
    )


def _final_position(chain_ends: Column, target: Column, step: Column) -> Column:
    """Return the final position of the item inserted at ``step``. If ``target > step``, a later step displaced it."""
    return F.when(target > step, F.get(chain_ends, target)).otherwise(target)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
