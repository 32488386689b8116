"""Link similar texts that share a band of their signatures, without forming all pairs of a bucket.

Every text of a bucket is compared with one leader first, and not even with
that if both are known to be linked already.  The leader is the text that
shares most buckets with others: among edited copies that is the original or
one close to it, to which most of them are similar.  The texts that are not
linked to it can still be similar to any other text of the bucket.  They are
matched by their rarest shingles: with the shingles of all texts in one
order, two similar texts always share one among their first few.  Only pairs
that do, and that no links join so far, are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.llm.components import connected_components
from roadtrace.session import ship_package, written_copy

SIMILARITY = 0.8
#: Shingles are counted by this many values of their hash, which tells the very common ones from the others.
SLOTS = 1 << 16
#: Texts are matched by classes of size; the largest of a class has at most this many times the shingles of the smallest.
SIZE_STEP = 1.1


def tune_bands(similarity: float, recall: float, rows: int) -> int:
    """How many bands of ``rows`` values find a pair of this similarity with a chance of at least ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_hashes(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band; bands of different numbers never share one."""
    parts = signatures[:, :bands * rows].reshape(len(signatures), bands, rows)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        total = words.mix(total ^ parts[:, :, k])
    return total.view(np.int64)


def overlap(a: pa.Array, b: pa.Array, counted: bool, shingle_words: int = 5) -> np.ndarray:
    """Exact Jaccard similarity of the shingles of two columns' texts, row by row.

    ``counted`` compares multisets, where a shingle counts as often as it
    occurs in both; otherwise repeats count once.
    """
    sides = zip(_shingle_sets(a, counted, shingle_words), _shingle_sets(b, counted, shingle_words))
    return np.array([_jaccard(x, y) for x, y in sides], dtype=np.float64)


def _jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    total = int(a[1].sum() + b[1].sum())
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / (total - common) if total else 1.0


def _shingle_sets(texts: pa.Array, counted: bool, shingle_words: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct shingles in order and how often each counts."""
    for _, data, offsets in words.text_slices(texts):
        hashes, first = words.word_hashes(data, offsets)
        text, runs = words.shingle_hashes(hashes, first, shingle_words)
        edges = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            distinct, often = np.unique(runs[edges[i]:edges[i + 1]], return_counts=True)
            yield distinct, often if counted else np.ones_like(often)


def similar_links(items: DataFrame, texts: DataFrame, counted: bool, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between the keys of similar texts; similar texts that share a band are linked, if only through others.

    ``items`` has ``key`` and ``bands``, and is read more than once; ``texts``
    has ``key`` and ``text``.  Both may repeat a key, whose text is then taken
    to be the same.
    """
    ship_package(items.sparkSession)

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(overlap(pa.Array.from_pandas(a, type=pa.string()), pa.Array.from_pandas(b, type=pa.string()), counted))

    def compare(pairs: DataFrame) -> DataFrame:
        sides = (pairs.join(texts, "key")
                 .join(texts.select(F.col("key").alias("leader"), F.col("text").alias("leader_text")), "leader"))
        return written_copy(sides.select("key", "leader", (likeness("text", "leader_text") >= similarity).alias("similar")), "compared")

    members = _with_leader(items.select("key", F.explode("bands").alias("bucket")))
    needed = members.select("key").unionByName(members.select(F.col("leader").alias("key"))).distinct()
    texts = written_copy(texts.join(needed, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "texts")
    # A text of a large group has the same leader in most of its buckets, so one comparison settles most of them.
    common = members.groupBy("key", "leader").count().groupBy("key")
    first = compare(common.agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")))
    linked = first.where("similar").select("key", "leader")
    open_rows = written_copy(_not_yet_linked(members, linked), "open")
    untried = open_rows.select("key", "leader").distinct().join(first, ["key", "leader"], "left_anti")
    second = compare(untried).where("similar").select("key", "leader")
    links = linked.unionByName(second).select(F.col("key").alias("a"), F.col("leader").alias("b"))
    rest = written_copy(open_rows.join(second, ["key", "leader"], "left_anti").select("key", "bucket"), "rest")
    if rest.isEmpty():
        return links
    company = members.join(rest.select("bucket").distinct(), "bucket", "left_semi")
    company = company.select("key").unionByName(company.select(F.col("leader").alias("key"))).distinct()
    company = (company.join(rest.select("key", F.lit(True).alias("alone")).distinct(), "key", "left")
               .join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
               .select("key", F.coalesce("alone", F.lit(False)).alias("alone"), F.coalesce("component", "key").alias("component")))
    found = compare(_candidates(company.join(texts, "key"), counted, similarity))
    return links.unionByName(found.where("similar").select(F.col("key").alias("a"), F.col("leader").alias("b")))


def _numbered_shingles(texts: pa.Array, counted: bool) -> Iterator[np.ndarray]:
    """Per text its shingles as a set, in which the repeats of a shingle, if they count, are different ones."""
    for distinct, often in _shingle_sets(texts, counted):
        repeat = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often)
        yield words.mix(np.repeat(distinct, often) + words.mix(repeat.astype(np.uint64)))


def _candidates(texts: DataFrame, counted: bool, similarity: float) -> DataFrame:
    """Pairs (key, leader) of ``texts`` of different components, one of them ``alone``, that can be similar.  None that is gets lost.

    Of two texts with m and n shingles, similar ones have (m + n) * s / (1 + s)
    in common.  So the first one they share, in any order that is the same for
    all texts, has at least as many behind it in both, itself included.
    The rarest come first, to make chance matches few.
    """
    def count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for shingles in _numbered_shingles(pa.Array.from_pandas(batch["text"], type=pa.string()), counted):
                np.add.at(total, shingles % np.uint64(SLOTS), 1)
        yield pd.DataFrame({"slot": np.flatnonzero(total), "count": total[total > 0]})

    texts = written_copy(texts, "company")
    counts = texts.select("text").mapInPandas(count_slots, "slot int, count bigint").groupBy("slot").agg(F.sum("count").alias("count")).toPandas()
    frequency = np.zeros(SLOTS, dtype=np.int64)
    frequency[counts["slot"]] = counts["count"]

    @F.pandas_udf("struct<size:int,shingles:array<bigint>>")
    def rarest(column: pd.Series) -> pd.DataFrame:
        sizes, chosen = [], []
        for shingles in _numbered_shingles(pa.Array.from_pandas(column, type=pa.string()), counted):
            order = np.lexsort((shingles, frequency[shingles % np.uint64(SLOTS)]))
            sizes.append(len(shingles))
            chosen.append(shingles[order[:len(shingles) - math.ceil(similarity * len(shingles) - 1e-6) + 1]].view(np.int64))
        return pd.DataFrame({"size": sizes, "shingles": chosen})

    parts = texts.select("key", "alone", "component", rarest("text").alias("rarest"))
    parts = parts.select("key", "alone", "component", "rarest.size", F.posexplode("rarest.shingles").alias("place", "shingle"))
    parts = written_copy(_by_size_classes(parts.withColumn("left", F.col("size") - F.col("place")).drop("place"), similarity), "rarest")
    a, b = parts.where("alone").alias("a"), parts.alias("b")
    meet = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.own") == F.col("b.other")) & (F.col("a.other") == F.col("b.own"))
    fits = F.least("a.left", "b.left") >= (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    once = ~F.col("b.alone") | (F.col("b.key") < F.col("a.key"))
    pairs = a.join(b, meet & (F.col("a.component") != F.col("b.component")) & once & fits)
    return pairs.select(F.col("a.key").alias("key"), F.col("b.key").alias("leader")).distinct()


def _by_size_classes(parts: DataFrame, similarity: float) -> DataFrame:
    """Every row once for each class of sizes, ``other``, in which its text can have a similar one that first shares this shingle.

    ``own`` is the class of the text itself.  With ``left`` of its ``size``
    shingles to go, a text can only be similar to one of at most
    left * (1 + s) / s - size shingles.  What a family of texts has in common
    is no rare shingle, so it comes late in all of them, and hardly any of
    their rows meet there.
    """
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    least = F.col("size") * similarity * (1 - 1e-9)
    most = (F.col("left") * ((1 + similarity) / similarity) - F.col("size")) * (1 + 1e-9) + 1e-5
    others = F.sequence(size_class(least), size_class(F.greatest(least, most)))
    return parts.withColumn("own", size_class(F.col("size"))).withColumn("other", F.explode(others))


def _not_yet_linked(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Rows whose text and leader are neither linked nor linked to the same text."""
    parents = [linked.select(F.col("key").alias(side), F.col("leader").alias(f"{side}_link")) for side in ("key", "leader")]
    both = members.join(parents[0], "key", "left").join(parents[1], "leader", "left")
    met = ((F.col("key_link") == F.col("leader")) | (F.col("key_link") == F.col("leader_link")) | (F.col("leader_link") == F.col("key")))
    return both.where(~F.coalesce(met, F.lit(False))).select("key", "bucket", "leader")


def _with_leader(rows: DataFrame) -> DataFrame:
    """The members of every bucket that holds more than one key, with the bucket's leader."""
    shared = rows.groupBy("bucket").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least <> most").select("bucket")
    rows = written_copy(rows.join(shared, "bucket").distinct(), "buckets")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    known = rows.join(sizes, "bucket").groupBy("key").agg(F.sum("size").alias("company"))
    leaders = rows.join(known, "key").groupBy("bucket").agg(F.max_by("key", F.struct("company", "key")).alias("leader"))
    return written_copy(rows.join(leaders, "bucket").where("key <> leader").select("key", "bucket", "leader"), "members")
