"""Small fixed tables as DataFrames, made of constants without a Python job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_rows(spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]) -> DataFrame:
    """One row per item of ``rows``, of which there must be at least one."""
    packed = [F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*packed)))
