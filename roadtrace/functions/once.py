"""Evaluate an expensive expression once per row.

Catalyst pushes filters below projections by substituting each column's
defining expression, so a parse that feeds many checks (``from_json`` into
a dozen type tests) can end up copied into the filter condition many
times.  Emitting the value through a generator over a one-element array
stops that: filters and projections above it refer to the generated column
and are never rewritten into the expression itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but each new column is computed exactly once per row."""
    existing = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*existing, F.inline(packed))
