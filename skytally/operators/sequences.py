"""Skew-aware window functions for raw data, where one key or one duplicated row may be a third of the table.

Non-skewed keys use a plain window: one shuffle and one sort. Rows with skewed keys are range-partitioned
by sort order; the window is applied to each range independently, then corrected using one summary row
per preceding range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import Lookup, find_skewed_keys, maybe_repartition
from skytally.session import shuffle_partitions
from skytally.workspace import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies this limit before the shuffle, so each input task emits at most one row per key, at the cost
    of sorting its entire input. If ``num_partitions`` is set, the sort is spread across that many partitions and
    only skewed keys are limited before the shuffle.
    """
    if num_partitions and (is_skewed := find_skewed_keys(df, keys)) is not None:
        df = df.filter(~is_skewed).unionByName(
            first_per_key(df.filter(is_skewed), keys, order_by)
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        maybe_repartition(df, num_partitions, *keys)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``sequence_num``, a 1-based row number per key, and ``prev_<name>`` for each of ``lag_columns``."""

    def apply_window(subset: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return subset.select(
            "*",
            F.row_number().over(window).cast("long").alias("sequence_num"),
            *(F.lag(name).over(window).alias(f"prev_{name}") for name in lag_columns),
        )

    non_skewed, skewed = _split_skewed_keys(df, keys, order_by)
    result = apply_window(non_skewed, *keys)
    if skewed is None:
        return result
    ranges = apply_window(skewed, *keys, "range_id")
    merged = merge_section_sequences(
        ranges,
        summarize_sections(ranges, keys, "range_id", lag_columns),
        keys,
        "range_id",
        lag_columns,
    )
    return result.unionByName(merged.drop("range_id"))


def summarize_sections(
    numbered: DataFrame,
    keys: Sequence[str],
    section_column: str,
    lag_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row count (``length``) and the last row's ``lag_columns`` for each key and section."""
    return numbered.groupBy(*keys, section_column).agg(
        F.max("sequence_num").alias("length"),
        *(F.max_by(name, "sequence_num").alias(name) for name in lag_columns),
    )


def merge_section_sequences(
    numbered: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    section_column: str,
    lag_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge per-section row numbers and lag values into one sequence per key, using the section ``summaries``."""
    keyed, summaries = (
        df.withColumn("null_safe_key", F.struct(*keys)) for df in (numbered, summaries)
    )
    section_window = Window.partitionBy("null_safe_key").orderBy(section_column)
    carryovers = summaries.select(
        "null_safe_key",
        section_column,
        (F.sum("length").over(section_window) - F.col("length")).alias("rows_before"),
        *(
            F.lag(name).over(section_window).alias(f"handed_{name}")
            for name in lag_columns
        ),
    )
    is_section_start = F.col("sequence_num") == 1
    corrected_columns = {
        f"prev_{name}": F.when(is_section_start, F.col(f"handed_{name}")).otherwise(
            F.col(f"prev_{name}")
        )
        for name in lag_columns
    }
    corrected_columns["sequence_num"] = F.col("sequence_num") + F.col("rows_before")
    joined = Lookup(carryovers, "null_safe_key", section_column).join_to(keyed)
    return joined.withColumns(corrected_columns).select(*numbered.columns)


def fill_forward(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value for the same key."""

    def apply_window(subset: DataFrame, *partition_by: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return subset.withColumn(
            column, F.last(column, ignorenulls=True).over(running_window)
        )

    non_skewed, skewed = _split_skewed_keys(df, keys, order_by)
    result = apply_window(non_skewed, *keys)
    if skewed is None:
        return result
    skewed = skewed.withColumn("null_safe_key", F.struct(*keys))
    last_value = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
    )
    summaries = skewed.groupBy("null_safe_key", "range_id").agg(
        last_value.alias("handed")
    )
    preceding_window = (
        Window.partitionBy("null_safe_key")
        .orderBy("range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryovers = summaries.withColumn(
        "handed", F.last("handed", ignorenulls=True).over(preceding_window)
    )
    joined = Lookup(carryovers, "null_safe_key", "range_id").join_to(
        apply_window(skewed, *keys, "range_id")
    )
    return result.unionByName(
        joined.withColumn(column, F.coalesce(column, "handed")).select(*df.columns)
    )


def _split_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-skewed, skewed) by key. Skewed rows get a ``range_id`` that increases with ``order_by``."""
    is_skewed = find_skewed_keys(df, keys)
    if is_skewed is None:
        return df, None
    # The input partition ID is the last sort key so that even exact duplicates are spread across partitions.
    # Spark samples the range boundaries, so materialize the result to keep both downstream steps consistent.
    ranges = (
        df.filter(is_skewed)
        .withColumn("range_id", F.spark_partition_id())
        .repartitionByRange(
            shuffle_partitions(df.sparkSession), *keys, *order_by, "range_id"
        )
        .withColumn("range_id", F.spark_partition_id())
    )
    return df.filter(~is_skewed), materialize(ranges)
