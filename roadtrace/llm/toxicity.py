"""Score documents for toxicity and point out the offending words.

Labels exist for whole documents only.  Words and word beginnings that are
far more common in toxic documents (cues) turn them into labelled tokens; a
linear-chain random field learns to tag tokens from these, and its
forward-backward marginals give each document's expected number of toxic
words, from which a logistic model makes the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.llm.crf import ChainModel, train
from roadtrace.session import ship_package

#: The classifier is fitted on so many labelled documents of either class at most, none longer than this.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000
#: Bounds of the fit on that sample: the strongest cues, and stretches of tokens drawn at random.
MOST_CUES = 5000
MOST_STRETCHES = 20_000

PREFIX_BYTES = (4, 5, 6, 8)
LEAST_DOCUMENTS = 3
CUE_RATIO = 5.0
LABEL_RATIO = 20.0
STRETCH = 32

_BREAKS = np.ones(256, dtype=bool)
_BREAKS[128:] = False
_BREAKS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_"]] = False

RESULT = "struct<score:double,offences:array<struct<start:int,end:int>>>"


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 letters in lower case, every byte in its place."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    latin = latin[(data[latin] >= 0x80) & (data[latin] <= 0x9E) & (data[latin] != 0x97)]
    out[latin] += 32
    return out


def token_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token a row of hashes: the whole word, then its beginnings (0 where the word is shorter).

    Also the tokens' first and last byte positions and each text's first token.
    """
    data = lower(data)
    starts, ends, first = words.word_spans(data, offsets, _BREAKS)
    hashes = words.ByteHashes(data)
    rows = np.zeros((len(starts), 1 + len(PREFIX_BYTES)), dtype=np.uint64)
    rows[:, 0] = hashes.of(starts, ends)
    for column, size in enumerate(PREFIX_BYTES, start=1):
        long = np.flatnonzero(ends - starts >= size)
        rows[long, column] = hashes.of(starts[long], starts[long] + size) ^ np.uint64(size)
    return rows, starts, ends, first


@dataclass
class ToxicityModel:
    cues: np.ndarray
    chain: ChainModel
    scale: np.ndarray

    def tag(self, texts: pa.Array) -> Iterator[tuple[float, int, list[tuple[int, int]]]]:
        """Per text: the expected number of toxic words, the number of words, and the spans tagged toxic."""
        for _, data, offsets in words.text_slices(texts):
            rows, starts, ends, first = token_features(data, offsets)
            at = np.minimum(np.searchsorted(self.cues, rows), max(len(self.cues) - 1, 0))
            hit = self.cues[at] == rows if len(self.cues) else np.zeros(rows.shape, dtype=bool)
            tokens = np.flatnonzero(hit.any(axis=1))
            scores = np.where(hit[tokens], self.chain.weights[at[tokens]], 0.0).sum(axis=1) if len(tokens) else np.zeros(0)
            edges = np.searchsorted(tokens, first)
            # Code points before each byte: bytes that continue one do not count.
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(tokens) else None
            for i in range(len(offsets) - 1):
                own = tokens[edges[i]:edges[i + 1]]
                count = int(first[i + 1] - first[i])
                if not len(own):
                    yield 0.0, count, []
                    continue
                toxic = self.chain.marginals((own - first[i]).tolist(), scores[edges[i]:edges[i + 1]].tolist(), count)
                tagged = own[np.asarray(toxic) >= 0.5]
                before = letters[offsets[i]]
                yield sum(toxic), count, list(zip((letters[starts[tagged]] - before).tolist(), (letters[ends[tagged]] - before).tolist()))

    def score(self, expected: float, count: int) -> float:
        return float(1 / (1 + np.exp(-_summary(np.array([expected]), np.array([count])) @ self.scale))[0])


def _summary(expected: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(expected)), np.minimum(expected, 3.0), np.log1p(expected), np.log1p(expected) / np.log(count + 10)], axis=1)


def _document_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of some documents at a time, each once per document."""
    for _, data, offsets in words.text_slices(texts):
        rows, _, _, first = token_features(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
        marked = words.mix(np.repeat(text, rows.shape[1])) ^ rows.ravel()
        found = rows.ravel()[np.unique(marked, return_index=True)[1]]
        yield found[found != 0]


def _find_cues(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that set toxic documents apart, in order, and how much more common they are there."""
    cues, often = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for found in _document_features(texts.filter(pa.array(toxic))):
        cues, place = np.unique(np.concatenate([cues, found]), return_inverse=True)
        often = np.bincount(place, weights=np.concatenate([often, np.ones(len(found))]), minlength=len(cues))
    cues, often = cues[often >= LEAST_DOCUMENTS], often[often >= LEAST_DOCUMENTS]
    if not len(cues):
        return cues, often
    seldom = np.zeros(len(cues))
    for found in _document_features(texts.filter(pa.array(~toxic))):
        at = np.minimum(np.searchsorted(cues, found), len(cues) - 1)
        seldom += np.bincount(at[cues[at] == found], minlength=len(cues))
    ratio = (often + 0.5) / (toxic.sum() + 1) / ((seldom + 0.5) / ((~toxic).sum() + 1))
    strong = np.flatnonzero(ratio >= CUE_RATIO)
    strong = np.sort(strong[np.argsort(-often[strong] * np.log(ratio[strong]), kind="stable")[:MOST_CUES]])
    return cues[strong], ratio[strong]


def _fit_chain(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, ChainModel]:
    """The cues that set toxic documents apart, and the chain trained on the tokens they label.

    Of all tokens only those with a cue are held.
    """
    cues, ratio = _find_cues(texts, toxic)
    if not len(cues):
        return cues, ChainModel(-5.0, np.zeros((2, 2)), np.zeros(0))
    tokens, found, labelled, total = [], [], [], 0
    for first_text, data, offsets in words.text_slices(texts):
        rows, _, _, first = token_features(data, offsets)
        at = np.minimum(np.searchsorted(cues, rows), len(cues) - 1)
        token, column = np.nonzero(cues[at] == rows)
        cue = at[token, column]
        own = toxic[first_text + np.searchsorted(first, token, side="right") - 1]
        tokens.append(total + token)
        found.append(cue)
        labelled.append(total + token[own & (ratio[cue] >= LABEL_RATIO)])
        total += len(rows)
    token, cue, labelled = np.concatenate(tokens), np.concatenate(found), np.concatenate(labelled)
    used = np.zeros(total // STRETCH + 1, dtype=bool)
    used[token // STRETCH] = True
    used = used[:-1]
    random = np.random.default_rng(5)
    chosen = np.concatenate([np.flatnonzero(used), random.permutation(np.flatnonzero(~used))[:used.sum()]])
    chosen = np.sort(random.permutation(chosen)[:MOST_STRETCHES])

    def places(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens lie in chosen stretches, and where."""
        row = np.minimum(np.searchsorted(chosen, token // STRETCH), len(chosen) - 1)
        inside = chosen[row] == token // STRETCH
        return inside, (row * STRETCH + token % STRETCH)[inside]

    labels = np.zeros(len(chosen) * STRETCH, dtype=np.int64)
    labels[places(labelled)[1]] = 1
    inside, place = places(token)
    return cues, train(place, cue[inside], len(cues), labels.reshape(-1, STRETCH))


def fit_model(texts: pa.Array, toxic: np.ndarray, share_toxic: float) -> ToxicityModel:
    """Fit on labelled texts in which ``share_toxic`` of all labelled documents would be toxic."""
    if not toxic.any() or toxic.all():
        sure = 5.0 if len(toxic) and toxic.all() else -5.0
        return ToxicityModel(np.zeros(0, np.uint64), ChainModel(-5.0, np.zeros((2, 2)), np.zeros(0)), np.array([sure, 0, 0, 0]))
    # Each half is measured by a model of the other, as new documents will be.
    half = np.random.default_rng(3).permutation(len(toxic)) % 2 == 0
    measured = np.zeros((len(toxic), 2))
    for part in (half, ~half):
        model = ToxicityModel(*_fit_chain(texts.filter(pa.array(~part)), toxic[~part]), np.zeros(4))
        measured[part] = [row[:2] for row in model.tag(texts.filter(pa.array(part)))]
    features = _summary(measured[:, 0], measured[:, 1])
    weight = np.where(toxic, share_toxic / toxic.mean(), (1 - share_toxic) / (1 - toxic.mean()))
    scale = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ scale))
        slope = features.T @ (weight * (toxic - chance)) - 0.1 * scale
        bend = (features * (weight * chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(scale))
        scale = scale + np.linalg.solve(bend, slope)
    return ToxicityModel(*_fit_chain(texts, toxic), scale)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                   per_class: int = SAMPLE_PER_CLASS, most_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents.

    Of each class at most ``per_class`` documents are taken, chosen by a hash
    of their id, and none longer than ``most_chars``; of what they hold the fit
    uses :data:`MOST_CUES` cues and :data:`MOST_STRETCHES` stretches.  Labels other than 0 and 1
    and documents without text are left out.  Without documents of both
    classes the model gives every document the same score.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id).agg(F.max(label).alias("toxic_label"))
    counts = dict(known.groupBy("toxic_label").count().collect())
    order = F.xxhash64(F.lit(1), id)
    chosen = [known.where(F.col("toxic_label") == value).orderBy(order, id).limit(per_class) for value in (0, 1)]
    sample = (docs.select(F.col(f"`{id}`").alias(id), F.col(f"`{text}`").alias("sample_text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), id)
              .where(F.col("sample_text").isNotNull() & (F.length("sample_text") <= most_chars))
              .groupBy(id).agg(F.max("sample_text").alias("sample_text"), F.max("toxic_label").alias("toxic_label"))
              .orderBy(id).select("sample_text", "toxic_label").toArrow().combine_chunks())
    toxic = np.asarray(sample["toxic_label"].to_numpy()) == 1
    texts = sample["sample_text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return fit_model(texts, toxic, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "toxicity") -> DataFrame:
    """Add the struct ``toxicity``: ``score`` from 0 to 1, and ``offences``, the toxic words' spans in code points.

    Null and empty texts get the score of a text without toxic words.  An
    input column named like the new one is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            tagged = list(known.tag(pa.Array.from_pandas(batch, type=pa.string())))
            yield pd.DataFrame({"score": [known.score(expected, count) for expected, count, _ in tagged],
                                "offences": [[{"start": a, "end": b} for a, b in spans] for _, _, spans in tagged]})

    return docs.withColumn(result, F.pandas_udf(score, RESULT)(F.col(f"`{text}`")))
