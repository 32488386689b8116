"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents so far and the folder
of input tables.  ``run`` writes each stage's result below the shared folder
and gives it to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import bpe, mixing, near_copies, secret_scan, toxicity
from roadtrace.session import written_copy


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, result="toxicity_found")
    return scored.where("toxicity_found.score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, the one with the smallest doc_id."""
    return near_copies.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    sized = docs.withColumn("mix_size", mixing.word_count(F.col("text")))
    return mixing.repeat_documents(mixing.mix_sources(sized, "mix_size")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    tokenizer = bpe.read_tokenizer()
    encoded = bpe.encode_texts(docs, tokenizer, decoded="decoded")
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, folder), name)
    return docs
