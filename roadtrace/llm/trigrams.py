"""Which trigrams must a text hold before a regular expression can match it?

The answer is a Boolean query in disjunctive form: the expression can match
only where, for at least one alternative, all of its trigrams occur.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op, _parser

GAP = None
MAX_CLASS = 8
MAX_ALTERNATIVES = 64


def _ways(tree) -> list[tuple]:
    """The ways to match a parsed expression, each a tuple of characters and gaps (any text)."""
    ways: list[tuple] = [()]
    for kind, value in tree:
        if kind is op.LITERAL:
            here = [(chr(value).lower(),)]
        elif kind is op.IN and len(value) <= MAX_CLASS and all(k is op.LITERAL for k, _ in value):
            here = [(chr(v).lower(),) for _, v in value]
        elif kind is op.BRANCH:
            here = [w for branch in value[1] for w in _ways(branch)]
        elif kind is op.SUBPATTERN:
            here = _ways(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, inner = value
            once = _ways(inner)
            if most == 1:
                here = once + [()] * (least == 0)
            else:
                here = [w + (GAP,) for w in once] if least else [(GAP,)]
        elif kind is op.AT:
            continue
        else:
            here = [(GAP,)]
        here = list(dict.fromkeys(here))
        if len(ways) * len(here) > MAX_ALTERNATIVES:
            here = [(GAP,)]
        ways = [a + b for a, b in product(ways, here)]
    return list(dict.fromkeys(ways))


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """The alternatives, in lower case, or None if some match needs no trigram at all."""
    alternatives = set()
    for way in _ways(_parser.parse(pattern)):
        runs = "".join("\0" if c is GAP else c for c in way).split("\0")
        alternatives.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in alternatives:
        return None
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)
