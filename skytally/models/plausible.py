"""Plausible ranges for reported values. Models treat out-of-range values as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAUSIBLE_RANGES = {
    "baro_altitude": (-500.0, 20_000.0),
    "velocity": (0.0, 400.0),
    "vertical_rate": (-100.0, 100.0),
}


def is_plausible(name: str) -> Column:
    return F.col(name).between(*PLAUSIBLE_RANGES[name])


def plausible(name: str) -> Column:
    return F.when(is_plausible(name), F.col(name))
