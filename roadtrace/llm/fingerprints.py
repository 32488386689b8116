"""Fingerprints of documents: the k smallest hashes of their word shingles.

The k smallest hashes of a set are a uniform sample of it, and the same
sample whatever order or parts the set is read in.  Two fingerprints give
the resemblance and containment of their documents, one gives the number of
distinct shingles, and fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.session import ship_package

SIZE = 128
SHINGLE_WORDS = 5


def bottom_hashes(texts: pa.Array, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the ``size`` smallest distinct shingle hashes in order; none for a text without words."""
    out = []
    for _, data, offsets in words.text_slices(texts):
        hashes, first = words.word_hashes(data, offsets)
        text, runs = words.shingle_hashes(hashes, first, shingle_words)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own = runs[edges[i]:edges[i + 1]]
            # Repeats may use up places, so the cut is widened until enough distinct hashes lie below it.
            wide = 2 * size
            while len(own) > wide and len(lowest := np.unique(np.partition(own, wide)[:wide])) < size:
                wide *= 4
            out.append((lowest if len(own) > wide else np.unique(own))[:size])
    return out


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of two parts together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all; 1 for two documents without words."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return float(np.count_nonzero(np.isin(both, a, assume_unique=True) & np.isin(both, b, assume_unique=True)) / len(both))


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / float(a[size - 1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first document's shingles that the second has; 1 if the first has none."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u8")


def add_fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add every text's fingerprint as Base64 text.

    A null text counts as empty, and a text without words has an empty
    fingerprint.  Equal texts have equal fingerprints.  An input column named
    like the new one is replaced.
    """
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([to_text(h) for h in bottom_hashes(pa.Array.from_pandas(batch, type=pa.string()))], dtype=object)

    return docs.withColumn(fingerprint, F.pandas_udf(sketch, "string")(F.col(f"`{text}`")))
