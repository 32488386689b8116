"""Plain Python versions of what the corpus operators compute, and odd rows to try them on."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int, shard int"
PROSE = ("the river ran past old stone mills while farmers carried grain along narrow roads toward the market town where "
         "traders weighed barley oats and rye before the evening bells called everyone home for supper and quiet talk").split()


def prose(start: int, count: int) -> str:
    """Made-up text: ``count`` words, different for every start."""
    return " ".join(f"{PROSE[(start * 7 + i * i) % len(PROSE)]}{(start * 31 + i) % 97}" for i in range(count))


def odd_documents(spark, extra=()):
    """Nulls in every column, empty and very long texts, repeated rows, near copies, and columns of clashing names."""
    near = prose(1, 120)
    texts = [near, near, near.replace("river", "stream") + " end", None, "", "", " \n\t ", "one", prose(2, 60),
             prose(3, 40) + "\n" + prose(4, 30), prose(5, 25) + "\n" + prose(4, 30), prose(6, 20_000), "é😀 " * 40, *extra]
    rows = [(n, text, "en", ["a", "b", None][n % 3], None, 3, 9) for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, near, None, None, None, None, None)], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> Counter:
    found = words(text)
    return Counter(tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))) if found else Counter()


def classes(bags: dict, similarity: float = 0.8) -> dict:
    """The smallest key that each key is linked to, comparing all pairs."""
    root = {key: key for key in bags}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations(sorted(bags), 2):
        common, total = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
        if total and common >= similarity * total:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {key: top(key) for key in bags}
