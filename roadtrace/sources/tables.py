"""Scanning the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtrace.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def trips_table(spark: SparkSession, location: str) -> DataFrame:
    """Scan the 9-column point table stored as Parquet at ``location``."""
    return spark.read.schema(TABLES["trips"]).parquet(location)


def is_present(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_if_present(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table in ``folder``, or no rows if nothing was written there yet."""
    return spark.read.schema(schema).parquet(folder) if is_present(spark, folder) else spark.createDataFrame([], schema)
