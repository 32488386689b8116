"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Its documents are first taken whole
as often as the target holds the source (certain copies); the rest of the
target is filled by a sample with unequal probabilities.  Each document
gets a random number's odds divided by the odds of its inclusion
probability, and the documents of lowest rank are taken up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.session import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
RANK_BINS = 4096
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(total: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source_name``, ``source_size``).

    The sources, in code point order with null last, take ``weights`` in
    turn and share ``share`` times all sizes by them.  No target exceeds
    ``most_copies`` times its source's size; what is cut off there goes to
    the others by weight until none is above.
    """
    names = total.columns
    turn = F.row_number().over(Window.orderBy(F.col("source_name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    total = total.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_copies)
    # Sources reach their limit in the order of limit over weight.  The first that does not settles the level
    # (target over weight) of all that follow; computed at a later one, the level would only be lower.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source_name").asc_nulls_last())
    whole = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * share - full) / open_weight
    total = total.withColumn("level", F.when(level <= F.col("most") / F.col("weight"), level))
    level = F.coalesce(F.max("level").over(whole), F.lit(float("inf")))
    return total.select(*names, F.least("most", F.greatest(F.lit(0.0), level * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, size: str, id: str = "doc_id", source: str = "source", preference: Column | None = None,
                seed: int = 11, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` (both of the document's source) and ``copies`` (how often the mix takes it).

    ``size`` names a column of whole numbers, null counting as 0.  In the
    sampled part, a document's chance grows with ``preference`` (by default
    the logarithm of its size, which favours longer documents).  The words
    taken from a source miss its target by half a document at most.
    Reruns give the same mix.  Rows with a null source form a source of their
    own; documents without words are never sampled but share the whole
    copies.  Input columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    words = F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("bigint")
    preference = F.log2(words + 2) if preference is None else preference
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{source}`").alias("source_name"),
                       F.col(f"`{id}`").alias("row_id"), words.alias("words"), preference.cast("double").alias("preference"))
    total = rows.groupBy("source_name").agg(
        F.sum("words").cast("double").alias("source_size"),
        F.try_divide(F.sum(F.col("preference") * F.col("words")), F.sum("words")).alias("typical"))
    targets = cut_lineage(source_targets(total, weights, share, most_copies).withColumnRenamed("source_name", "target_source"))
    small = targets.count() <= BROADCAST_SOURCES

    def with_targets(frame: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(targets) if small else targets, F.col("source_name").eqNullSafe(F.col("target_source")), "left")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = (times - F.floor(times)) * F.col("preference") / F.col("typical")
    chance = F.greatest(F.lit(1e-9), F.least(F.coalesce(chance, F.lit(0.0)), F.lit(1 - 1e-9)))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rank = uniform / (1 - uniform) * (1 - chance) / chance
    ranked = (with_targets(rows).withColumn("whole", F.floor(times))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("rank", rank)
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS)))

    # Running sums over short bins; only the bin in which a target is reached is put in order row by row.
    bins = ranked.groupBy("source_name", "bin").agg(F.sum("words").alias("in_bin"), F.first("rest").alias("rest"))
    upto = F.sum("in_bin").over(Window.partitionBy("source_name").orderBy("bin"))
    ends = (bins.withColumn("before", upto - F.col("in_bin")).where("before < rest AND before + in_bin >= rest")
            .groupBy("source_name").agg(F.min(F.struct("bin", "before")).alias("end")))
    ends = cut_lineage(ends.select(F.col("source_name").alias("end_source"), F.col("end.bin").alias("end_bin"),
                                   F.col("end.before").alias("before_end")))
    ranked = ranked.join(F.broadcast(ends) if small else ends, F.col("source_name").eqNullSafe(F.col("end_source")), "left")
    at_end = F.col("bin") == F.col("end_bin")
    in_order = Window.partitionBy("source_name").orderBy("rank", "row_id", "words").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before_end") + F.coalesce(F.sum("words").over(in_order), F.lit(0)) + F.col("words") / 2
    out = [F.col(f"row.`{c}`") for c in kept] + [F.col("source_size").cast("bigint").alias("source_size"), "target"]
    clear = ranked.where(~F.coalesce(at_end, F.lit(False))).select(
        *out, (F.col("whole") + ((F.col("words") > 0) & (F.col("rest") > 0) & (F.col("end_bin").isNull() | (F.col("bin") < F.col("end_bin")))).cast("int")).alias("copies"))
    close = ranked.where(at_end).withColumn("reached", reached).select(
        *out, (F.col("whole") + ((F.col("words") > 0) & (F.col("reached") < F.col("rest"))).cast("int")).alias("copies"))
    return clear.unionByName(close)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy_no")
