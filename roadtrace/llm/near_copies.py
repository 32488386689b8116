"""Near copies among documents: BagMinHash signatures, bands, and exact multiset overlap.

A document is a multiset of word shingles, each weighing as often as it
occurs.  Every shingle owns a Poisson process over its weight, the same in
all documents; a signature value is the earliest point that falls to it and
lies below the document's weight.  Two documents then share a value with
just the chance of their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.llm import linking, words
from roadtrace.llm.components import connected_components
from roadtrace.session import ship_package, written_copy

BAND_ROWS = 6
RECALL = 0.998
BANDS = linking.tune_bands(linking.SIMILARITY, RECALL, BAND_ROWS)
VALUES = BANDS * BAND_ROWS


def _earliest_points(signature: np.ndarray, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, until: np.ndarray) -> None:
    """Enter all points of the shingles' processes up to a time per text into the signatures.

    Weights are cut into blocks [0, 1), [1, 2), [2, 4), [4, 8) and so on.
    Each block has one process, whose points are dealt over its levels, so
    the work grows with the logarithm of the weight.
    """
    values = signature.shape[1]
    flat = signature.reshape(-1)
    low, block = 0, 0
    while len(shingle):
        width = max(low, 1)
        at, time, count = np.arange(len(shingle)), np.zeros(len(shingle)), 0
        seeds = words.mix(shingle + np.uint64(block))
        while len(at):
            draw = words.mix(seeds[at] + np.uint64(count))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / (values * width)
            early = time < until[text[at]]
            at, time, draw = at[early], time[early], draw[early]
            place = words.mix(draw)
            level = low + (place >> np.uint64(32)).astype(np.float64) / 2.0**32 * width
            inside = level < weight[at]
            np.minimum.at(flat, text[at[inside]] * values + ((place[inside] & np.uint64(0xFFFFFFFF)) % np.uint64(values)).astype(np.int64),
                          time[inside])
            count += 1
        low, block = low + width, block + 1
        more = weight > low
        text, shingle, weight = text[more], shingle[more], weight[more]


def bag_signatures(texts: pa.Array, values: int = VALUES, shingle_words: int = 5) -> Iterator[np.ndarray]:
    """Signatures as 64-bit numbers, a row per text; a text without words has only zeros."""
    for _, data, offsets in words.text_slices(texts):
        hashes, first = words.word_hashes(data, offsets)
        text, runs = words.shingle_hashes(hashes, first, shingle_words)
        order = np.lexsort((runs, text))
        text, runs = text[order], runs[order]
        new = np.ones(len(runs), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])
        places = np.flatnonzero(new)
        weight = np.diff(np.append(places, len(runs)))
        text, runs = text[places], runs[places]
        total = np.bincount(text, weights=weight, minlength=len(offsets) - 1)
        signature = np.full((len(offsets) - 1, values), np.inf)
        signature[total == 0] = 0
        # By this time all values are taken in all but a few texts; those go on to a later one.
        until = (np.log(values) + 5) / np.maximum(total, 1)
        while len(text):
            _earliest_points(signature, text, runs, weight, until)
            open_texts = np.isinf(signature).any(axis=1)
            until = until * 2
            own = open_texts[text]
            text, runs, weight = text[own], runs[own], weight[own]
        yield signature.view(np.uint64)


def _classify(docs: DataFrame, id: str, text: str, similarity: float) -> DataFrame:
    """Per row: its id, its text's hash, and the smallest hash of the texts it is linked to."""
    ship_package(docs.sparkSession)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id}`").alias("row_id"), whole.alias("text"), F.xxhash64(whole).alias("key"))

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            bands = []
            for signature in bag_signatures(pa.Array.from_pandas(batch, type=pa.string())):
                blank = ~signature.any(axis=1)
                hashed = linking.band_hashes(signature, BANDS, BAND_ROWS)
                bands += [[] if b else h for b, h in zip(blank, hashed)]
            yield pd.Series(bands, dtype=object)

    signed = F.pandas_udf(sign, "array<bigint>")
    items = written_copy(rows.select("row_id", "key", signed("text").alias("bands")), "signatures")
    links = linking.similar_links(items, rows.select("key", "text"), counted=True, similarity=similarity)
    return (items.select("row_id", "key").join(connected_components(links), F.col("key") == F.col("node"), "left")
            .select("row_id", "key", F.coalesce("component", "key").alias("component")))


def find_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = linking.SIMILARITY) -> DataFrame:
    """Every row's ``id`` with ``class_id``, the smallest id of its class, and ``class_size``.

    Documents are linked if their word shingles overlap by ``similarity`` or
    more, repeats counted; a class holds all that are linked through others.
    Equal texts always share a class, null counting as the empty text.  Texts
    that differ only in white space are equal in words and so are linked,
    except those without words.  Rows with a null id are judged like others;
    a class of such rows alone has a null ``class_id``.
    """
    placed = _classify(docs, id, text, similarity)
    named = placed.groupBy("component").agg(F.min("row_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(named, "component").select(F.col("row_id").alias(id), "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = linking.SIMILARITY) -> DataFrame:
    """One row of each class of near copies: that with the smallest id, null ids last."""
    first = (_classify(docs, id, text, similarity).groupBy("component")
             .agg(F.min(F.struct(F.col("row_id").isNull().alias("unnamed"), "row_id", "key")).alias("first"))
             .select(_id_text(F.col("first.row_id")).alias("__id"), F.col("first.key").alias("__key")))
    rows = docs.withColumns({"__id": _id_text(F.col(f"`{id}`")), "__key": F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))})
    return rows.join(first, ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"]).drop("__id", "__key")


def _id_text(id: Column) -> Column:
    return F.coalesce(id.cast("string"), F.lit(""))
