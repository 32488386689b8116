"""Keep or reject documents by how well they compress.

Repetitive text compresses far better than prose, random characters hardly
at all.  The ratio of bytes to compressed bytes (Zstandard) is taken over
the whole document and over fixed chunks, and each must lie in a band that
depends on the length, because short texts compress less.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.session import ship_package

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

LEVEL = 3
CHUNK_BYTES = 4096
#: From so many bytes on: least and greatest ratio of bytes to compressed bytes.  Prose in Latin letters
#: lies well inside; the upper limits meet text that says the same thing over and over.
BANDS = (
    (0, 0.0, 4.0),
    (256, 1.15, 6.0),
    (1024, 1.4, 8.0),
    (4096, 1.5, 12.0),
    (65536, 1.5, 16.0),
)
#: A document is rejected once more than this share of its chunks lies outside the band for their length.
MOST_ODD_CHUNKS = 0.5

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, kept boolean"


def repeated_words(hashes: np.ndarray, text: bytes, window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found more than once in the text, the first one included."""
    runs = len(hashes) - window + 1
    if runs < 2:
        return 0
    mixed = np.zeros(runs, dtype=np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + runs]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Hashes only point out where to look; the words themselves decide.
    parts, places = text.split(), np.flatnonzero(np.isin(mixed, twice))
    found = Counter(tuple(parts[i:i + window]) for i in places.tolist())
    starts = [i for i in places.tolist() if found[tuple(parts[i:i + window])] > 1]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.asarray(starts, dtype=np.int64) + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def in_band(size: int, compressed: int) -> bool:
    _, least, most = next(band for band in reversed(BANDS) if size >= band[0])
    return least <= size / compressed <= most


def compresses_like_prose(text: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the whole text and most of its chunks lie inside their bands."""
    if not text or not in_band(len(text), len(compressor.compress(text))):
        return False
    if len(text) <= CHUNK_BYTES:
        return True
    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    odd = sum(not in_band(len(c), len(compressor.compress(c))) for c in chunks)
    return odd <= MOST_ODD_CHUNKS * len(chunks)


def _measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    import pyarrow as pa

    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    for batch in batches:
        rows = []
        for _, data, offsets in words.text_slices(pa.Array.from_pandas(batch, type=pa.string())):
            hashes, first = words.word_hashes(data, offsets)
            for i in range(len(offsets) - 1):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                count = int(first[i + 1] - first[i])
                repeated = repeated_words(hashes[first[i]:first[i + 1]], text)
                letters = len(text.translate(None, SPACES).decode())
                failed = count < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * count
                rows.append((count, letters, len(text) - len(text.translate(None, SYMBOLS)), duplicate_lines(text), repeated,
                             not failed and compresses_like_prose(text, compressor)))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``quality``: counts of words, their characters, symbols, repeated lines and words, and ``kept``.

    A document is kept if it has at least 20 words, at most 30% of them in
    repeated runs of eight, and compresses like prose.  Null and empty texts
    count nothing and are not kept.  An input column ``quality`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("quality", F.pandas_udf(_measure, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")(F.col(f"`{text}`")))
