"""Phrases whose words keep company more often than chance, mined by dynamic itemset counting.

The texts are dealt to shards, which are read in a circle.  A phrase is
counted from the first shard after both phrases one word shorter that it
holds have been seen often enough, and until it has met every shard once.  So
words, pairs and longer phrases are counted in the same scans, and phrases
that cannot be frequent are mostly never counted.

Which phrases have been seen often enough is passed to the tasks as a table of
fixed size, indexed by a hash.  Phrases that share a place there are counted
earlier than needed, never missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.session import ship_package, work_folder, written_copy

LONGEST = 3
LEAST = 10
SHARDS = 2
#: Percentage of the texts in the first shard.  Most frequent words are known after it, so few pairs start late.
FIRST_SHARD_PERCENT = 75
#: Places in the table of phrases seen often enough; raise it with the number of frequent phrases.
PLACES = 1 << 22
SECOND_PLACE = 32
NEVER = 255

SEPARATORS = b".,;:!?\n\v\f\r"
IS_SEPARATOR = np.zeros(256, dtype=bool)
IS_SEPARATOR[list(SEPARATORS)] = True
PARTS_WORDS = IS_SEPARATOR.copy()
PARTS_WORDS[[*b" \t"]] = True

#: Texts are read in small pieces, since a dozen numbers are held for every byte; what they count is summed up over many.
SLICE_BYTES = 1 << 18
BLOCK_WORDS = 1 << 16
HELD_COUNTS = 1 << 19
CODES = "code bigint, size tinyint, begin tinyint, n bigint"
COUNTS = "lang string, phrase string, size int, n bigint"
FOLLOWS = np.uint64(0x9E3779B97F4A7C15)

# A score is this many times the phrase's count squared over the counts of its two parts.
SCORE_SCALE = 1_000_000
#: A phrase goes if a longer one that holds it has at least this share of its occurrences.
ABSORBED_PERCENT = 50


def lower_ascii(data: np.ndarray) -> np.ndarray:
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    return out


def phrase_hashes(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the phrases of 1 to ``longest`` words that start at each word."""
    found = [hashes]
    for size in range(2, longest + 1):
        count = max(len(hashes) - size + 1, 0)
        found.append(words.mix(found[-1][:count] * FOLLOWS + hashes[size - 1:size - 1 + count]))
    return found


def _salted(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    return words.mix(hashes ^ salt)


def _salts(langs: list[str]) -> np.ndarray:
    _, data, offsets = next(words.text_slices(pa.array(langs, pa.string()), 1 << 30))
    # Mixed once more, or the word "en" in "es" would have the hash of the word "es" in "en".
    return words.mix(words.ByteHashes(data).of(offsets[:-1], offsets[1:]))


class WordBlock:
    """Consecutive words of many texts: their phrases' hashes, and how long a phrase each word can start."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: np.ndarray, lang: np.ndarray,
                 salts: np.ndarray, longest: int):
        low = starts[0] if len(starts) else 0
        own = data[low:ends[-1]] if len(starts) else data[:0]
        self.lang, self.piece = lang, piece
        self.hashes = phrase_hashes(_salted(words.ByteHashes(own).of(starts - low, ends - low), salts[lang]), longest)
        self.words = own, starts - low, ends - low

    def whole(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words that starts here stays within its piece of text."""
        count = len(self.hashes[size - 1])
        return self.piece[:count] == self.piece[size - 1:size - 1 + count]

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with one space after each, so that every phrase is a stretch of bytes, and where they start and end."""
        own, starts, ends = self.words
        sizes = ends - starts + 1
        after = np.cumsum(sizes)
        text = own[np.minimum(np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(sizes) else 0), len(own) - 1)]
        text[after - 1] = 32
        return text, after - sizes, after

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        text, word_starts, word_ends = self.spaced
        starts, ends = word_starts[at], word_ends[at + size - 1] - 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        data = text[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def word_blocks(texts: pa.Array, lang: np.ndarray, salts: np.ndarray, longest: int) -> Iterator[tuple[WordBlock, int]]:
    """All words in blocks; each block ends with the first words of the next, which start no phrase of it.

    The second value is the number of words that start phrases.
    """
    for first_text, data, offsets in words.text_slices(texts, SLICE_BYTES):
        data = lower_ascii(data)
        starts, ends, first = words.word_spans(data, offsets, PARTS_WORDS)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        breaks = np.flatnonzero(IS_SEPARATOR[data])
        piece = np.searchsorted(breaks, starts) + text
        for low in range(0, len(starts), BLOCK_WORDS):
            part = slice(low, low + BLOCK_WORDS + longest - 1)
            yield WordBlock(data, starts[part], ends[part], piece[part], lang[first_text + text[part]], salts, longest), min(BLOCK_WORDS, len(starts) - low)


def _count_shard(texts: DataFrame, step: int, shards: int, longest: int, since: Broadcast) -> DataFrame:
    """Occurrences in one shard, by hash, of every phrase that is counted at this step; ``begin`` is its first step."""

    def summed(size: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, begin = (np.concatenate(parts) for parts in zip(*held))
        held.clear()
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), size, np.int8)),
                                           pa.array(begin[first].astype(np.int8)), pa.array(counts)],
                                          names=["code", "size", "begin", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = since.value
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {size: [] for size in range(1, longest + 1)}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            salts = _salts(langs.dictionary.to_pylist())
            for block, own in word_blocks(batch.column("text"), langs.indices.to_numpy(), salts, longest):
                for size in range(1, longest + 1):
                    if not size - 1 <= step < size * shards:
                        continue
                    hashes, begin = block.hashes[size - 1][:own], np.zeros(own, dtype=np.uint8)
                    if size > 1:
                        places = known[size - 2][block.hashes[size - 2] & np.uint64(PLACES - 1)]
                        begin = np.maximum(places[:-1], places[1:])[:own]
                        counted = block.whole(size)[:own] & (begin <= step) & (step < begin.astype(np.int64) + shards)
                        hashes, begin = hashes[counted], begin[:len(counted)][counted]
                    held[size].append((hashes, begin))
                    if sum(len(part) for part, _ in held[size]) >= HELD_COUNTS:
                        yield summed(size, held[size])
        for size, rest in held.items():
            if rest:
                yield summed(size, rest)

    return texts.mapInArrow(count, CODES)


def _places(codes: DataFrame, sizes: int, shift: int = 0) -> list[np.ndarray]:
    """Per size, whether each place of a table of fixed size belongs to one of the phrases.

    The place is made of the hash's bits from ``shift`` on.
    """
    codes = codes.select("size", F.shiftrightunsigned("code", shift).alias("code"))
    place = F.col("code").bitwiseAND(F.lit(PLACES - 1))
    bits = (codes.groupBy("size", F.shiftright(place, 6).alias("part"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow())
    size, part = bits["size"].to_numpy(), bits["part"].to_numpy()
    mask = np.ascontiguousarray(bits["bits"].to_numpy()).astype("<i8").view(np.uint8).reshape(-1, 8)
    tables = [np.zeros((PLACES // 64, 64), dtype=bool) for _ in range(sizes)]
    for n, table in enumerate(tables, start=1):
        table[part[size == n]] = np.unpackbits(mask[size == n], axis=1, bitorder="little")
    return [table.ravel() for table in tables]


def _count_texts(texts: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """Exact counts by text of all phrases marked in both tables, and all words of a language as the phrase of size 0."""

    def summed(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(held).group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
        held.clear()
        yield from found.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "size", "n"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = ([np.unpackbits(table).view(bool) for table in tables] for tables in frequent.value)
        held: list[pa.Table] = []
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary
            for block, own in word_blocks(batch.column("text"), langs.indices.to_numpy(), _salts(names.to_pylist()), longest):
                every = np.bincount(block.lang[:own], minlength=len(names))
                found = [(names, pa.array([""] * len(names)), 0, every)]
                for size in range(1, longest + 1):
                    hashes = block.hashes[size - 1][:own]
                    at = np.flatnonzero(low[size - 1][hashes & np.uint64(PLACES - 1)] & block.whole(size)[:own])
                    at = at[high[size - 1][hashes[at] >> np.uint64(SECOND_PLACE) & np.uint64(PLACES - 1)]]
                    _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                    at = at[first]
                    found.append((names.take(pa.array(block.lang[at])), block.phrases(at, size), size, counts))
                held += [pa.table([lang, phrase, pa.array(np.full(len(counts), size, np.int32)), pa.array(counts)],
                                  names=["lang", "phrase", "size", "n"]) for lang, phrase, size, counts in found]
                if sum(map(len, held)) >= HELD_COUNTS:
                    yield from summed(held)
        if held:
            yield from summed(held)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, with their counts.

    ``texts`` has the columns ``lang`` and ``text``; every language is counted
    by itself.  The empty phrase stands for all words of a language.  The scans
    count by hash; a last one counts what they found frequent by its text.
    """
    spark = texts.sparkSession
    ship_package(spark)
    dealt, totals = work_folder(spark, "phrase-texts"), work_folder(spark, "phrase-codes")
    draw = F.pmod(F.xxhash64("text"), F.lit(100 * (shards - 1)))
    shard = F.when(draw < FIRST_SHARD_PERCENT * (shards - 1), 0).otherwise(1 + draw % (shards - 1)).cast("int")
    texts.select("lang", "text", shard.alias("shard")).write.partitionBy("shard").parquet(dealt)
    dealt_texts = spark.read.schema("lang string, text string, shard int").parquet(dealt)
    since = [np.full(PLACES, NEVER, dtype=np.uint8) for _ in range(longest - 1)]
    so_far = None
    for step in range(longest * shards):
        own = dealt_texts.where(F.col("shard") == step % shards).select("lang", "text")
        shared = spark.sparkContext.broadcast(since)
        counted = _count_shard(own, step, shards, longest, shared)
        counted = (counted.unionByName(so_far) if so_far else counted).groupBy("code", "size", "begin").agg(F.sum("n").alias("n"))
        # A phrase that has met every shard and is rare is done with.
        unfinished = F.col("begin") + shards - 1 > step
        counted.where(unfinished | (F.col("n") >= least)).write.parquet(f"{totals}/step={step}")
        shared.destroy()
        so_far = spark.read.schema(CODES).parquet(f"{totals}/step={step}")
        frequent = _places(so_far.where(F.col("n") >= least), longest)
        for begin, seen in zip(since, frequent):
            begin[seen & (begin == NEVER)] = step + 1
    second = _places(so_far.where(F.col("n") >= least), longest, SECOND_PLACE)
    shared = spark.sparkContext.broadcast([[np.packbits(table) for table in tables] for tables in (frequent, second)])
    counts = _count_texts(dealt_texts.select("lang", "text"), longest, shared)
    counts = written_copy(counts.where((F.col("size") == 0) | (F.col("n") >= least)), "phrases")
    shared.destroy()
    return counts


def _parts(phrase: Column, size: Column) -> Column:
    """All ways to cut a phrase in two: after how many words, the first part, the rest."""
    def cut(k: Column) -> Column:
        own = F.split(phrase, " ")
        return F.struct(k.alias("k"), F.array_join(F.slice(own, F.lit(1), k), " ").alias("head"),
                        F.array_join(F.slice(own, k + 1, size), " ").alias("tail"))
    return F.transform(F.sequence(F.lit(1), size - 1), cut)


def _held(phrase: Column, size: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    own = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.array_join(F.slice(own, start, length), " "))))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases of :func:`count_phrases` by their weakest cut, without those absorbed by a longer phrase.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut.  Integer arithmetic, exact to 38 digits.
    """
    phrases = counts.where("size > 1")
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.inline(_parts(F.col("phrase"), F.col("size"))))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "count": name}), ["lang", side])
    score = F.expr(f"(CAST({SCORE_SCALE} AS DECIMAL(38,0)) * CAST(a AS DECIMAL(38,0)) * CAST(a AS DECIMAL(38,0))) "
                   "div (CAST(l AS DECIMAL(38,0)) * CAST(r AS DECIMAL(38,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(weakest)
    longer = (phrases.where("size > 2").select("lang", F.explode(_held(F.col("phrase"), F.col("size"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    absorbed = 100 * F.col("longer") >= ABSORBED_PERCENT * F.col("a")
    return (scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def find_collocations(docs: DataFrame, most: int, lang: str = "lang", text: str = "text", longest: int = LONGEST,
                      least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """The ``most`` strongest phrases of every language.

    Words are separated by spaces and tabs; phrases end at punctuation and
    line breaks; the letters A to Z count as small ones.  ``n`` is the number
    of words in the language.  Documents without a language belong to ``und``,
    a null text counts as empty, repeated rows count as often as they stand
    there, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counts = count_phrases(texts, longest, least, shards)
    strongest = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each language is first narrowed down in many tasks.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*strongest)
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest))).where(F.col("rank") <= most)
    total = counts.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
