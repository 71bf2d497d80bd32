"""Compute running totals over datasets too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_ROWS_PER_SECTION = 4096


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Return the exclusive prefix sum over a window, which is 0 for the first row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def with_offsets(df: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """Add ``offset``, the sum of ``value_col`` over rows with a lower ``index_col`` (a unique, zero-based index).

    Rows are summed per section first, so the only unpartitioned window processes one row per section.
    """
    df = df.withColumn("section", F.floor(F.col(index_col) / _ROWS_PER_SECTION))
    sections = df.groupBy("section").agg(F.sum(value_col).alias("total"))
    sections = sections.select(
        "section", sum_before("total", Window.orderBy("section")).alias("offset")
    )
    local_offset = sum_before(
        value_col, Window.partitionBy("section").orderBy(index_col)
    )
    return (
        df.join(sections, "section")
        .withColumn("offset", F.col("offset") + local_offset)
        .drop("section")
    )
