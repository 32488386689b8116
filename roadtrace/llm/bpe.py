"""Byte-pair encoding that reuses the work on text shared between documents.

Texts are cut into chunks where a rolling hash of the last bytes takes a
certain value, so a passage has the same cuts wherever it stands.  Each
chunk is encoded once and kept.  A token may reach across a cut; therefore a
chunk keeps only the tokens between its first and last settled break, and
the text around every cut is encoded anew from one settled break to the
next, where both encodings agree.

A space after a letter or digit is a settled break: the tokenizer's split
pattern never joins such a pair, whatever stands around it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import words
from roadtrace.session import ship_package

HASHED_BYTES = 32
#: One cut in so many bytes, on average.
CHUNK_BYTES = 1024
KEPT_CHUNKS = 20_000


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions after which the texts are cut, the end of every text included; never inside a character."""
    starts = np.arange(len(data) - HASHED_BYTES + 1)
    rolling = words.ByteHashes(data).of(starts, starts + HASHED_BYTES)
    cuts = np.flatnonzero(rolling % np.uint64(CHUNK_BYTES) == 0) + HASHED_BYTES
    opening = np.append((data & 0xC0) != 0x80, True)
    for _ in range(3):
        cuts = np.where(opening[cuts], cuts, cuts + 1)
    return np.union1d(cuts, offsets[1:])


def _first_break(text: str) -> int:
    at = text.find(" ", 1)
    while at > 0 and not text[at - 1].isalnum():
        at = text.find(" ", at + 1)
    return at


def _last_break(text: str) -> int:
    at = text.rfind(" ")
    while at > 0 and not text[at - 1].isalnum():
        at = text.rfind(" ", 0, at)
    return at


#: The split pattern of byte-level vocabularies: contractions, then letters, digits or symbols with one space before, then space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def plain_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """A function from text to token ids that equals the tokenizer's own.

    Where the ids follow the order of the merges, as in most byte-level
    vocabularies, ``tiktoken`` does the same work several times faster.
    """
    made = json.loads(tokenizer_json)
    vocabulary, merges = made["model"]["vocab"], made["model"]["merges"]
    first = len(vocabulary) - len(merges) - len([t for t in made["added_tokens"] if t["content"] in vocabulary])
    pairs = (m if isinstance(m, list) else m.split(" ") for m in merges)
    in_order = all(vocabulary.get("".join(pair)) == first + n for n, pair in enumerate(pairs))
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if in_order and made["normalizer"] is None and plain.items() <= (made["pre_tokenizer"] or {}).items():
        import tiktoken

        table = token_bytes(tokenizer_json)
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        ranks = {word: i for i, word in enumerate(table) if i not in special.values()}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode(text, allowed_special="all")

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit token ids, chunk by chunk."""

    def __init__(self, tokenizer_json: str, kept_chunks: int = KEPT_CHUNKS):
        self.token_ids = plain_encoder(tokenizer_json)
        self.kept_chunks = kept_chunks
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.seams: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.token_ids(text), dtype="<u4").tobytes()

    def _chunk(self, chunk: bytes) -> tuple[str, bytes | None, str]:
        """The text up to the first settled break, the ids up to the last one, and the text after it."""
        known = self.chunks.get(chunk)
        if known is None:
            text = chunk.decode()
            first, last = _first_break(text), _last_break(text)
            known = (text, None, "") if first < 1 else (text[:first], self._ids(text[first:last]), text[last:])
            if len(self.chunks) >= self.kept_chunks:
                del self.chunks[next(iter(self.chunks))]
            self.chunks[chunk] = known
        return known

    def _seam(self, text: str) -> bytes:
        known = self.seams.get(text)
        if known is None:
            known = self._ids(text)
            if len(text) < 64:
                if len(self.seams) >= self.kept_chunks:
                    del self.seams[next(iter(self.seams))]
                self.seams[text] = known
        return known

    def encode(self, chunks: list[bytes]) -> bytes:
        """The ids of one text, given as its chunks."""
        out, open_parts = [], []
        for chunk in chunks:
            head, ids, tail = self._chunk(chunk)
            open_parts.append(head)
            if ids is not None:
                out += [self._seam("".join(open_parts)), ids]
                open_parts = [tail]
        out.append(self._seam("".join(open_parts)))
        return b"".join(out)

    def encode_column(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """The ids of every text, in lists that cover about a megabyte of text each."""
        for _, data, offsets in words.text_slices(texts):
            out = []
            if len(data) < HASHED_BYTES:
                ends = np.unique(offsets[1:])
            else:
                ends = chunk_ends(data, offsets)
            last = np.searchsorted(ends, offsets)
            whole, edges = data.tobytes(), [0, *ends.tolist()]
            for i in range(len(offsets) - 1):
                if offsets[i] == offsets[i + 1]:
                    out.append(b"")
                    continue
                inner = [int(offsets[i]), *(e for e in edges[last[i] + 1:last[i + 1] + 2] if offsets[i] < e <= offsets[i + 1])]
                out.append(self.encode([whole[a:b] for a, b in zip(inner, inner[1:])]))
            yield out


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id."""
    from tokenizers import Tokenizer

    # Byte-level vocabularies write each byte as one printable character: itself where it is one, else from U+0100 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    count = max(tokenizer.get_vocab().values()) + 1
    return [added.get(i) or bytes(byte_of[c] for c in tokenizer.id_to_token(i) or "") for i in range(count)]


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def decode(ids: bytes | None, table: list[bytes]) -> str:
    return b"".join([table[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode(errors="replace")


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
                 ) -> DataFrame:
    """Add every text's token ids as bytes, four per id, lowest first (``numpy.frombuffer(ids, "<u4")``).

    The ids equal the tokenizer's own for the whole text.  Null and empty
    texts have none.  With ``decoded``, a column of that name gets the text
    that the ids stand for.  Input columns named like the new ones are replaced.
    """
    tokenizer = _shared(docs.sparkSession, tokenizer_json)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, table = ChunkEncoder(tokenizer.value), token_bytes(tokenizer.value)
        for batch in batches:
            for encoded in encoder.encode_column(pa.Array.from_pandas(batch, type=pa.string())):
                texts = [decode(x, table) if decoded else None for x in encoded]
                yield pd.DataFrame({"ids": pd.Series(encoded, dtype=object), "decoded": pd.Series(texts, dtype=object)})

    # Marked as not repeatable so that Spark computes it once, however often its fields are used.
    both = F.pandas_udf(encode, "struct<ids:binary,decoded:string>").asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids, decoded)]
    out = docs.select(*kept, both(F.col(f"`{text}`")).alias("__encoded"))
    added = {ids: F.col("__encoded.ids")} | ({decoded: F.col("__encoded.decoded")} if decoded else {})
    return out.withColumns(added).drop("__encoded")


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that stored token ids stand for; null ids give an empty text."""
    tokenizer = _shared(docs.sparkSession, tokenizer_json)

    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = token_bytes(tokenizer.value)
        for batch in batches:
            yield pd.Series([decode(x, table) for x in batch], dtype=object)

    return docs.withColumn(text, F.pandas_udf(read, "string")(F.col(f"`{ids}`")))


def _shared(spark: SparkSession, tokenizer_json: str):
    """The tokenizer file, some megabytes of fixed size, for all tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(tokenizer_json)
