"""Pair every document with the next one in the order of an id, in one shuffle.

The ids are cut into ranges at existing ids.  Each range is sorted on its
own, and its successor's first document is sent along, so no task needs the
whole order.  After the last document comes the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.session import ship_package

LOWEST = -(1 << 63)


def in_ranges(docs: DataFrame, id: str, ranges: int) -> DataFrame:
    """Deal the rows to about ``ranges`` ranges and sort them there.

    Adds ``range_no`` and ``ahead``, which is true for a copy of a later
    range's first row; such copies come last.  Null ids come first in the
    order, and rows of one id are ordered by their other columns.
    """
    ship_package(docs.sparkSession)
    key = F.coalesce(F.col(f"`{id}`").cast("bigint"), F.lit(LOWEST))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = docs.agg(F.min(key).alias("least"), F.percentile_approx(key, shares, F.lit(max(10_000, 20 * ranges))).alias("cuts")).first()
    starts = np.unique(np.array([cuts["least"] or 0, *(cuts["cuts"] or [])], dtype=np.int64))

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        found = np.maximum(np.searchsorted(starts, keys.to_numpy(), side="right") - 1, 0)
        opens = starts[found] == keys.to_numpy()
        # A range's first row also goes to the range before, marked by a negative number.
        return pd.Series([[n, -((n - 1) % len(starts)) - 1] if first else [n] for n, first in zip(found.tolist(), opens)])

    spread = docs.withColumn("place", F.explode(places(key)))
    ahead = F.col("place") < 0
    spread = spread.withColumns({"range_no": F.when(ahead, -F.col("place") - 1).otherwise(F.col("place")), "ahead": ahead}).drop("place")
    others = [F.col(f"`{c}`") for c in docs.columns if c != id]
    return (spread.repartition("range_no")
            .sortWithinPartitions("range_no", "ahead", F.col(f"`{id}`").asc_nulls_first(), *others))
