"""Jobs of the corpus operators over whole tables, with production parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import bpe, collocations, fingerprints, main_text, mixing, near_copies, neighbours, passages, quality, secret_scan, sharding, toxicity, url_filter
from roadtrace.llm.constants import constant_rows
from roadtrace.session import cut_lineage, work_folder

SHARDS = 8
PHRASES_PER_LANGUAGE = 2000

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 8 shards whose row counts differ by one at most."""
    shards = sharding.write_shards(_table(spark, folder, "documents"), work_folder(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _kind_if(kind: str):
    return lambda span: F.when(span["kind"] == kind, kind)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and the spans of all kinds."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.array_compact(F.transform("spans", _kind_if(k)))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the allow and block list."""
    entries = constant_rows(spark, ("entry", "verdict"), URL_RULES)
    return (url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), entries)
            .select("page_id", "host", "path", "rule", "verdict"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sized = cut_lineage(_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(sized, "size").select("doc_id", "size", "source_size", "target",
                                                    (F.col("copies") * F.col("size")).alias("taken"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    judged = quality.judge_quality(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    failed = ((F.col("n_words") < quality.LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > quality.MOST_REPEATED_PERCENT * F.col("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept")


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each other and with the next document.

    The edited copy has its last quarter replaced by the beginning of the
    next document, in the order of doc_id.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("doc_id", "text", "ahead")]
            rows = held + list(zip(*columns, fingerprints.bottom_hashes(batch.column("text"))))
            held = rows[-1:]
            pairs = [(row, following) for row, following in zip(rows, rows[1:]) if not row[2]]
            cuts = [len(row[1]) // 4 for row, _ in pairs]
            edited = [row[1][:len(row[1]) - cut] + following[1][:cut] for (row, following), cut in zip(pairs, cuts)]
            prints = fingerprints.bottom_hashes(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_pylist([{
                "doc_id": row[0], "n_chars": len(row[1]), "edited_sha256": hashlib.sha256(text.encode()).hexdigest(),
                "fingerprint": fingerprints.to_text(row[3]), "edited_fingerprint": fingerprints.to_text(own),
                "near_edited": fingerprints.resemblance(row[3], own), "near_next": fingerprints.resemblance(row[3], following[3]),
            } for (row, following), text, own in zip(pairs, edited, prints)], schema=arrow)

    arrow = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return neighbours.in_ranges(docs, "doc_id", ranges).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels.

    The rest, chosen by a checksum of doc_id, is held out to measure accuracy.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.offences").alias("offences"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    tokenizer = bpe.read_tokenizer(tokenizer_folder)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, tokenizer, decoded="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.find_near_copies(_table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats in another document, and whether it would be removed."""
    return passages.find_repeated_passages(_table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two or three words in every language."""
    found = collocations.find_collocations(_table(spark, folder, "documents"), PHRASES_PER_LANGUAGE)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
