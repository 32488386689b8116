"""Repair the turn structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user turn and
an assistant turn.  Turns are kept, given another role, deleted or inserted;
:data:`COSTS` says at what price.  The cheapest list of edits is found turn by
turn, with one candidate per place in the pattern.  Candidates share their
beginnings as linked nodes.  Among equally cheap ones the list of edits that
comes first in ASCII order wins: links to ancestors at distances of powers of
two and rolling hashes find the first edit in which two lists differ.

Turns are read in order as a stream.  What all candidates have in common is
passed on and forgotten, so a task's memory does not grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadtrace.session import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that breaks off in the middle of a sentence and is not deleted.
TRUNCATED_COST = 3

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# Places in the pattern: before any turn, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER_ROLE = {"user": USER, "assistant": ASSISTANT}
# A candidate dearer than the best by more than this cannot win: at most two turns set any place right.
HOPELESS = 8

HASH_BASE, HASH_SIZE = 1_000_003, (1 << 61) - 1
#: After so many turns the edits that all candidates share are passed on.
PASS_ON_AFTER = 256


class Edit:
    """The last edit of a list, linked to the edits before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_SIZE if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def at_depth(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit

    def since(self, start: Edit) -> str:
        """The letters after ``start``, which is one of the edits before this one."""
        letters, edit = [], self
        while edit is not start:
            letters.append(edit.letter)
            edit = edit.up[0]
        return "".join(reversed(letters))


def same_edits(a: Edit, b: Edit) -> bool:
    """Whether two lists of one length are equal; equal hashes are verified up to the edit that both share."""
    if a.hash != b.hash:
        return False
    while a is not b and a.letter == b.letter:
        a, b = a.up[0], b.up[0]
    return a is b


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the list ``a`` stands before ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at_depth(depth), b.at_depth(depth)
    if same_edits(x, y):
        return a.depth < b.depth
    for k in range(depth.bit_length(), -1, -1):
        if k < len(x.up) and not same_edits(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    ``passed_on`` receives each settled turn of the result as (edit, role, text).
    """

    def __init__(self, passed_on: Callable[[str, str, str], None]):
        self.passed_on = passed_on
        self.root = Edit()
        self.best: dict[int, tuple[int, Edit]] = {NOTHING: (0, self.root)}
        self.waiting: list[tuple[str, str]] = []
        self.place = NOTHING
        self.audit: list[str] = []
        self._insert()

    def _offer(self, found: dict, place: int, cost: int, letter: str, before: Edit) -> None:
        old = found.get(place)
        if old and old[0] < cost:
            return
        edit = Edit(letter, before)
        if not old or cost < old[0] or comes_first(edit, old[1]):
            found[place] = (cost, edit)

    def _insert(self) -> None:
        for place in (NOTHING, SYSTEM, ASSISTANT, USER, ASSISTANT):
            if place in self.best:
                cost, edit = self.best[place]
                self._offer(self.best, AFTER_ROLE[NEXT_ROLE[place]], cost + COSTS[INSERT], INSERT, edit)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        found: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if truncated else 0
        for place, (cost, edit) in self.best.items():
            self._offer(found, place, cost + COSTS[DELETE], DELETE, edit)
            if must_go:
                continue
            following = AFTER_ROLE[NEXT_ROLE[place]]
            if role[:1] == NEXT_ROLE[place][0]:
                self._offer(found, following, cost + COSTS[KEEP] + extra, KEEP, edit)
            elif role[:1] == "s" and place == NOTHING:
                self._offer(found, SYSTEM, cost + COSTS[KEEP] + extra, KEEP, edit)
            self._offer(found, following, cost + COSTS[REROLE] + extra, REROLE, edit)
        self.best = found
        self._insert()
        least = min(cost for cost, _ in self.best.values())
        self.best = {place: best for place, best in self.best.items() if best[0] <= least + HOPELESS}
        self.waiting.append((role, text))
        if len(self.waiting) % PASS_ON_AFTER == 0:
            self._pass_on_shared()

    def _pass_on_shared(self) -> None:
        edits = [edit for _, edit in self.best.values()]
        shared = min(edits, key=lambda edit: edit.depth)
        while any(edit.at_depth(shared.depth) is not shared for edit in edits):
            shared = shared.up[0]
        if shared is self.root:
            return
        self._settle(shared.since(self.root))
        # Fresh nodes, so that the settled ones can be forgotten.
        self.root, fresh = Edit(), {}
        for place, (cost, edit) in self.best.items():
            new = self.root
            for letter in edit.since(shared):
                new = Edit(letter, new)
            fresh[place] = (cost, new)
        self.best = fresh

    def _settle(self, letters: str) -> None:
        used = 0
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.waiting[used]
            used += letter != INSERT
            if letter == DELETE:
                continue
            if letter == KEEP and role[:1] == "s":
                self.place = SYSTEM
            else:
                role = role if letter == KEEP else NEXT_ROLE[self.place]
                self.place = AFTER_ROLE[NEXT_ROLE[self.place]]
            self.passed_on(letter, role, text)
        self.audit.append(letters)
        del self.waiting[:used]

    def finish(self) -> tuple[int, str]:
        """The cost and the edits' initials in order."""
        ends = [self.best[place] for place in (NOTHING, ASSISTANT) if place in self.best]
        cost, edit = ends[0]
        for other, last in ends[1:]:
            if other < cost or other == cost and comes_first(last, edit):
                cost, edit = other, last
        self._settle(edit.since(self.root))
        return cost, "".join(self.audit)


class Review:
    """Faults and repair of one conversation whose turns arrive in order."""

    FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, key, keep_turns: bool):
        self.key, self.turns = key, [] if keep_turns else None
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = self.written = 0
        self.first = self.last = self.initial = None
        self.digest = hashlib.sha256()
        self.repair = Repair(self._write)

    def _write(self, edit: str, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        if self.turns is not None:
            self.turns.append((self.key, self.written, edit, role, text))
        self.written += 1

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        words = text.rstrip(SPACES)
        blank, duplicate = not words, bool(words) and seen
        truncated = not (blank or duplicate) and not words.endswith(SENTENCE_ENDS)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        self.repair.add(role, text, blank or duplicate, truncated)

    def summary(self) -> tuple:
        cost, audit = self.repair.finish()
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, self.digest.hexdigest())


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns, conversation by conversation; ``seen`` marks a role and text that came before."""
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    alike = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.withColumn("seen", F.row_number().over(alike) > 1)
    return marked.repartition("conversation").sortWithinPartitions(
        F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), "role", "text", "seen")


def _reviewed(turns: DataFrame, names: tuple[str, str, str, str], fields: list[StructField], keep_turns: bool) -> DataFrame:
    ship_package(turns.sparkSession)
    schema = StructType([StructField(names[0], turns.schema[names[0]].dataType), *fields])
    columns = schema.fieldNames()

    def review(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current = None, None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind] + [pa.int64() if isinstance(f.dataType, LongType) else pa.string() for f in fields]
            values = zip(*rows) if rows else [[] for _ in columns]
            return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, types)], names=columns)

        def finished(one: Review) -> list[tuple]:
            summary = one.summary()
            if keep_turns:
                rows, one.turns = one.turns, []
                return rows
            return [(one.key, *summary)]

        for batch in batches:
            kind, out = batch.schema.field("conversation").type, []
            for key, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or key != current.key:
                    out += finished(current) if current else []
                    current = Review(key, keep_turns)
                current.add(turn, role, text, seen)
            if keep_turns and current:
                out += current.turns
                current.turns = []
            yield packed(out)
        if current:
            yield packed(finished(current))

    return _in_order(turns, *names).mapInArrow(review, schema)


def audit_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    Turns follow their number, those without one first; rows of one number
    follow role and text.  Each turn counts for its first fault: ``blank``,
    ``duplicate`` (role and text came before), ``truncated`` (ends without a
    full stop, exclamation or question mark).  ``gaps`` counts missing numbers,
    ``illegal`` neighbouring roles that may not follow each other.  ``audit``
    holds the initials of the edits Keep, Rerole, Delete and Insert.  A null
    role or text counts as empty.  No rows give no rows; other columns are ignored.
    """
    fields = [StructField(name, StringType() if name in ("audit", "repaired_sha256") else LongType()) for name in Review.FIELDS]
    return _reviewed(turns, (conversation, turn, role, text), fields, keep_turns=False)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns of every conversation after its repair, numbered from 0, each with the edit that made it.

    Inserted turns have an empty text.  Conversations of which nothing is
    left have no rows.  Rules as in :func:`audit_conversations`.
    """
    fields = [StructField("place", LongType()), *[StructField(name, StringType()) for name in ("edit", "role", "text")]]
    return _reviewed(turns, (conversation, turn, role, text), fields, keep_turns=True)
