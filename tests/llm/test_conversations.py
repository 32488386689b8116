"""Repair of conversations against a search over all lists of edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from roadtrace.llm import conversations
from roadtrace.llm.conversations import Edit, Repair, audit_conversations, comes_first, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _search(rows, faults):
    """The cheapest audit by trying every list of edits, with up to two insertions at each place."""
    best = None

    def go(i, initials, cost, audit, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, audit), (cost, audit))
        if i < len(rows):
            extra = 3 if faults[i] == "truncated" else 0
            if faults[i] not in ("blank", "duplicate"):
                go(i + 1, initials + (rows[i][1][:1] or "?"), cost + extra, audit + "K", 0)
                for initial in "ua":
                    go(i + 1, initials + initial, cost + 3 + extra, audit + "R", 0)
            go(i + 1, initials, cost + 4, audit + "D", 0)
        if inserted < 2:
            for initial in "ua":
                go(i, initials + initial, cost + 3, audit + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return best


def _random_rows(rng, size):
    rows = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             rng.choice(["Hi.", "Hi.", "So", "Why?", " \n", "", f"{rng.random()}!"])) for _ in range(size)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_cheapest_audit_of_random_conversations(spark):
    rng = random.Random(3)
    made = {n: _random_rows(rng, rng.randrange(1, 6)) for n in range(80)}
    rows = [(n, turn, role or None, text or None, "an input column") for n, own in made.items() for turn, role, text in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append(r)
    assert got.keys() == made.keys()
    for n, own in made.items():
        faults, r = _faults(own), got[n]
        assert (r.cost, r.audit) == _search(own, faults), own
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {turn for turn, _, _ in own if turn is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        after = repaired.get(n, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in after))
        assert "".join(t.edit for t in after) == r.audit.replace("D", "")
        assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in after).encode()).hexdigest() == r.repaired_sha256


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == repair_conversations(none).count() == 0
    only = spark.createDataFrame([(None, 0, "user", "Hi.", None), (None, 1, "assistant", "Yes.", None)], SCHEMA)
    assert [(r.conv_id, r.cost, r.audit) for r in audit_conversations(only).collect()] == [(None, 0, "KK")]


def test_long_conversation_is_passed_on_in_parts(monkeypatch):
    """Passing on what is settled changes nothing, and little is held back."""
    rng = random.Random(8)
    turns = [(rng.choice(["user", "assistant", "system"]), str(n), rng.random() < 0.1, rng.random() < 0.2) for n in range(5000)]
    results = []
    for after in (16, 10**9):
        monkeypatch.setattr(conversations, "PASS_ON_AFTER", after)
        out, held = [], 0
        repair = Repair(lambda *turn: out.append(turn))
        for turn in turns:
            repair.add(*turn)
            held = max(held, len(repair.waiting))
        results.append((repair.finish(), out))
        assert after > 16 or held < 200
    assert results[0] == results[1]


def test_order_of_lists_with_equal_hashes(monkeypatch):
    monkeypatch.setattr(conversations, "HASH_SIZE", 3)
    rng = random.Random(5)
    for _ in range(300):
        root = Edit()
        texts = ["".join(rng.choice("DK") for _ in range(rng.randrange(1, 20))) for _ in range(2)]
        ends = []
        for text in texts:
            edit = root
            for letter in text:
                edit = Edit(letter, edit)
            ends.append(edit)
        assert comes_first(*ends) == (texts[0] < texts[1])
