"""Skewed key detection, partition sizing and skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from skytally.session import (
    BROADCAST_BYTES,
    SKEWED_KEY_ROWS,
    TARGET_PARTITION_ROWS,
    shuffle_partitions,
)
from skytally.workspace import materialize_and_sum

_SAMPLED_ROWS_PER_SKEWED_KEY = 200


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-null predicate that matches the skewed keys, or None if there are none.

    A key is skewed if its row count reaches both ``SKEWED_KEY_ROWS`` and the average shuffle partition size, so there
    are never more skewed keys than partitions. Counts are estimated from a sample of the key columns. They only
    affect partitioning, so a misclassified key does not change any result.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    skew_threshold = SKEWED_KEY_ROWS.of(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_KEY / skew_threshold)
    counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    candidates = counts.filter(F.col("count") >= skew_threshold * fraction).orderBy(
        F.desc("count")
    )
    top_counts = dict(candidates.limit(shuffle_partitions(spark) + 1).collect())
    # The row with a null key holds the rollup's grand total.
    avg_partition_rows = top_counts.pop(None, 0) / shuffle_partitions(spark)
    skewed_hashes = [
        key for key, count in top_counts.items() if count >= avg_partition_rows
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count for the target size, rounded up to full task waves; None if one partition is enough.

    Spark sizes tasks by compressed input bytes, which is a poor estimate for a step that multiplies rows.
    """
    return num_partitions_for_count(df.sparkSession, df.count())


def num_partitions_for_count(spark: SparkSession, row_count: int) -> int | None:
    """Like :func:`estimate_num_partitions`, but for a known row count."""
    min_partitions = row_count / TARGET_PARTITION_ROWS.of(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_partitions / cores) if min_partitions > 1 else None


def maybe_repartition(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is set; otherwise return ``df`` unchanged."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


class Lookup:
    """The smaller side of an equi-join, materialized once with an estimate of its size.

    If it fits the broadcast threshold, it is broadcast and the other side is not shuffled.
    Otherwise both sides are shuffled, with the other side's skewed keys salted across all partitions.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = list(keys)
        row_bytes = sum(
            _estimate_bytes(df[field.name], field.dataType) for field in df.schema
        )
        self.rows, self.size_bytes = materialize_and_sum(df, row_bytes)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def join_to(
        self, facts: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``facts`` to the lookup on its join keys; ``how`` is inner, left, left_semi or left_anti."""
        if self.size_bytes <= BROADCAST_BYTES.of(facts.sparkSession):
            return _join(facts, self.rows.hint("broadcast"), self.keys, how, condition)
        return salted_join(facts, self.rows, self.keys, how, condition)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Sort-merge join on ``keys``, salting the skewed keys of ``facts`` across all shuffle partitions."""
    is_skewed = find_skewed_keys(facts, keys)
    if is_skewed is None:
        return _join(facts, lookup.hint("merge"), keys, how, condition)
    num_salts = F.when(is_skewed, shuffle_partitions(facts.sparkSession)).otherwise(1)
    facts = facts.withColumn("salt", F.spark_partition_id() % num_salts)
    lookup = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(facts, lookup.hint("merge"), [*keys, "salt"], how, condition).drop(
        "salt"
    )


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"lookup_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions = key_conditions if condition is None else [*key_conditions, condition]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in a broadcast table, in bytes."""
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(content_bytes, F.lit(0)) + 24
    return F.lit(8)
