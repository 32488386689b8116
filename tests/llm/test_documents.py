"""Sharding, mixing, quality, fingerprints, toxicity and encoding on odd rows, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadtrace.llm import bpe, fingerprints, jobs, mixing, quality, sharding, toxicity
from roadtrace.llm.crf import ChainModel
from tests.llm.plain import odd_documents, prose, shingles, words


def test_shards_hold_every_row_once(spark, tmp_path):
    docs = odd_documents(spark)
    first, again = (sharding.write_shards(docs, str(tmp_path / name), 4, bucket_bytes=4096) for name in ("a", "b"))
    rows = first.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    counts = Counter(r.shard for r in rows)
    assert set(counts) == {0, 1, 2, 3} and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert Counter((r.doc_id, r.shard, r.slot) for r in rows) == Counter((r.doc_id, r.shard, r.slot) for r in again.collect())
    assert sharding.write_shards(docs.limit(0), str(tmp_path / "c"), 4).count() == 0


def test_rows_of_one_key_are_spread_over_tasks(spark, tmp_path):
    """Rows of one key with texts of their own, and rows equal in all columns."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for name, texts in {"own": [prose(n, 40) for n in range(400)], "equal": [prose(1, 40)] * 400, "none": [None] * 399 + [prose(1, 4000)]}.items():
            docs = spark.createDataFrame([(None, text) for text in texts], "doc_id bigint, text string")
            shards = sharding.write_shards(docs, str(tmp_path / name), 4, bucket_bytes=2048)
            assert Counter(r.text for r in shards.collect()) == Counter(texts)
            assert set(Counter(r.shard for r in shards.collect()).values()) == {100}
            tasks = {file.name.split("-")[1] for file in (tmp_path / name).glob("shard=*/part-*")}
            assert len(tasks) > 4
    finally:
        spark.conf.set(setting, before)


def test_mix_meets_its_targets(spark):
    rows = [(n, "abcde"[n % 5] if n % 11 else None, (n * 37) % 50) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    got = mixing.mix_sources(docs, "size").collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
        taken[r.source] += r["size"] * r.copies
    assert len(got) == 3000 and all(0 <= r.copies <= 2 for r in got)
    # Water filling by repeated sharing.
    weight = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    left, open_sources, want = 1.5 * sum(sizes.values()), set(weight), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        for s in full or open_sources:
            want[s] = 2 * sizes[s] if full else level * weight[s]
            left -= want[s] if full else 0
        open_sources = open_sources - full if full else set()
    assert all(abs(targets[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) <= 25 for s in weight)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs, "size").collect()))
    assert mixing.mix_sources(docs.limit(0), "size").count() == 0
    assert mixing.mix_sources(docs.withColumn("size", F.lit(None).cast("int")), "size").where("copies > 0").count() == 0


def test_quality_measures(spark):
    extra = [" ".join(["spam eggs ham and more of the same"] * 9), "a b c\n\na b c\nx", "#1 & <b>|$%* " * 9, "qz" * 3000 + " x" * 30]
    docs = odd_documents(spark, extra)
    got = quality.judge_quality(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        found, text = words(row.text), row.text or ""
        runs = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        marked = {k for i in range(len(found) - 7) if runs[tuple(found[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert row.quality[:5] == (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"),
                                   len(lines) - len(set(lines)), len(marked))
        if len(found) < 20 or len(marked) > 0.3 * len(found):
            assert not row.quality.kept
    assert next(r for r in got if r.doc_id == 8).quality.kept


def test_fingerprints_estimate_and_merge():
    a, b = prose(1, 3000), prose(1, 2400) + " " + prose(9, 600)
    left, right, none = fingerprints.bottom_hashes(pa.array([a, b, None]), size=512)
    x, y = set(shingles(a)), set(shingles(b))
    assert abs(fingerprints.resemblance(left, right, 512) - len(x & y) / len(x | y)) < 0.1
    assert abs(fingerprints.containment(left, right, 512) - len(x & y) / len(x)) < 0.15
    assert abs(fingerprints.distinct_shingles(left, 512) / len(x) - 1) < 0.2
    assert np.array_equal(fingerprints.merge(left, left, 512), left) and not len(none)
    assert fingerprints.resemblance(none, none) == 1 and fingerprints.resemblance(none, left) == 0
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(left)), left)


def test_each_document_meets_the_next(spark, tmp_path):
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(docs.collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in jobs.compare_fingerprints(spark, str(tmp_path)).collect()}
    for row, following in zip(order, order[1:] + order[:1]):
        text, cut = row.text or "", len(row.text or "") // 4
        edited = text[:len(text) - cut] + (following.text or "")[:cut]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len(got) == len(order) and got[0].near_next == 1


def test_toxic_words_are_learned_and_found(spark):
    """Made-up insults, one of them with changing endings."""
    random.seed(1)
    rows = []
    for n in range(600):
        text, toxic = prose(n, 60).split(), n % 4 == 0
        for _ in range(4 if toxic else 0):
            text[random.randrange(60)] = random.choice(["Blockhead", f"dimwit{random.choice('abcdefgh')}"])
        rows.append((n, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([(r.toxicity.score >= 0.5) == bool(r.toxic) for r in held]) > 0.97
    spans = [r.text[s.start:s.end].lower() for r in held for s in r.toxicity.offences]
    assert len(spans) > 50 and np.mean([s.startswith(("blockhead", "dimwit")) for s in spans]) > 0.97
    odd = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r.toxicity.score <= 1 for r in odd)
    blank = toxicity.learn_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))
    assert {r.toxicity.score < 0.5 for r in toxicity.score_toxicity(docs.limit(3), blank).collect()} == {True}


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(4)
    for length in (1, 2, 3, 7):
        for _ in range(20):
            model = ChainModel(float(rng.normal()), rng.normal(size=(2, 2)), np.zeros(0))
            places = np.flatnonzero(rng.random(length) < 0.6)
            scores = rng.normal(size=len(places))
            own = np.full(length, model.bias)
            own[places] += scores
            share, total = np.zeros(length), 0.0
            for tags in itertools.product((0, 1), repeat=length):
                weight = np.exp(own @ tags + sum(model.links[a, b] for a, b in zip(tags, tags[1:])))
                share, total = share + weight * np.array(tags), total + weight
            assert np.allclose(model.marginals(places.tolist(), scores.tolist(), length), (share / total)[places])


def test_long_toxic_text_is_tagged_in_linear_time():
    """Made-up insults; the spans count code points."""
    text = "é Blockhead " * 400_000
    cue = toxicity.token_features(np.frombuffer(b"blockhead", np.uint8), np.array([0, 9]))[0][0, :1]
    model = toxicity.ToxicityModel(cue, ChainModel(-5.0, np.zeros((2, 2)), np.array([12.0])), np.zeros(4))
    expected, count, spans = next(model.tag(pa.array([text])))
    assert count == 800_000 and len(spans) == 400_000 and spans[-1] == (len(text) - 10, len(text) - 1)


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer()


def test_ids_equal_the_tokenizers_own(spark, tokenizer_json):
    random.seed(5)
    pieces = ["a", "'s", "'", " ", "  ", "\n", "é", "12", "<|endoftext|>", "\t", "😀", ".", "\x85", "\u3000", "word ", "中"]
    extra = ["".join(random.choice(pieces) for _ in range(random.randrange(3000))) for _ in range(40)] + ["x" * 9000, " " * 9000]
    plain = Tokenizer.from_str(tokenizer_json)
    for row in bpe.encode_texts(odd_documents(spark, extra), tokenizer_json, decoded="decoded").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_pipeline_runs_over_odd_documents(spark, tmp_path):
    docs = odd_documents(spark, ["my password = Zx81Spectrum48k " + prose(8, 30)]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and all(r.decodes_to_text for r in out)
