"""Data quality rules for the flight table, reported as hourly counts and per-row failure reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import fetch_hour
from skytally.functions.fields import normalize_icao24, has_position, state_rows
from skytally.operators.sequences import number_rows
from skytally.schema import STATE_COLUMNS, state_columns_except

# Rows that match on these columns (null-safe) are duplicates of the same state vector.
VECTOR_KEY = ("icao24", "time_position", "fetch_time")


def _row_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule. A condition that evaluates to null is not a violation."""
    return {
        "missing_key": normalize_icao24().isNull(),
        "bad_position": ~has_position(),
        "future_contact": F.col("last_contact") > F.col("fetch_time"),
    }


def quality_report(flights: DataFrame) -> DataFrame:
    """Count violations of each rule per hour, and mark hours with no violations as ``passed``."""
    violation_counts = {
        name: F.count_if(is_violated) for name, is_violated in _row_rules().items()
    }
    violation_counts["repeated_vectors"] = F.count("*") - F.count_distinct(
        F.struct(*VECTOR_KEY)
    )
    hourly = flights.groupBy(fetch_hour()).agg(
        state_rows(), *(count.alias(name) for name, count in violation_counts.items())
    )
    return hourly.withColumn("passed", F.greatest(*violation_counts) == 0)


def with_failure_reasons(flights: DataFrame) -> DataFrame:
    """Return the state columns plus ``reasons``, a comma-separated list of violated rules ('' if none).

    Among duplicates of a vector, the first row in sort order is treated as the original.
    """
    numbered = number_rows(
        flights.select(*STATE_COLUMNS), VECTOR_KEY, state_columns_except(*VECTOR_KEY)
    )
    rules = {**_row_rules(), "repeated_vector": F.col("sequence_num") > 1}
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return numbered.select(*STATE_COLUMNS, reasons.alias("reasons"))
