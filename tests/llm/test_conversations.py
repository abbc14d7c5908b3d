"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from grandlivre.llm import conversations as cv

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id bigint, turn bigint, role string, text string, edit string"


def faults(rows):
    """First fault of each (turn, role, text), by the plain definition."""
    seen, out = set(), []
    for _, role, text in rows:
        visible = (text or "").rstrip(cv.SPACE)
        if not visible:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(rows):
    """Cheapest edits by trying them all: (cost, initials, repaired lines)."""
    marks, best = faults(rows), []

    def go(i, cost, audit, roles, lines):
        if best and cost > best[0][0] or len(audit) > 2 * len(rows) + 2:
            return
        if i == len(rows) and SOUND.fullmatch(roles):
            best.append((cost, audit, lines))
            best.sort(key=lambda b: b[:2])
        if len(audit) - i < len(rows) + 2:
            for name in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", roles + name[0]):
                    go(i, cost + 2, audit + "I", roles + name[0], lines + [f"{name}:"])
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, cost + 3, audit + "D", roles, lines)
            if marks[i] not in ("blank", "duplicate"):
                more = cost + (marks[i] == "truncated")
                for edit, name, price in (("K", role or "?", 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if re.fullmatch("s?(ua)*u?", roles + name[0]):
                        go(i + 1, more + price, audit + edit, roles + name[0], lines + [f"{name}:{text}"])

    go(0, 0, "", "", [])
    return best[0]


def made_up(rng):
    """Conversations of up to five turns with every kind of fault."""
    texts = ["Yes.", "No!", "Well", " \t", "", None, "Why? "]
    return [(turn, rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice(texts)) for turn in range(rng.randint(1, 5))]


def test_repair_equals_search_over_all_edits(spark):
    rng = random.Random(5)
    known = {n: made_up(rng) for n in range(150)}
    df = spark.createDataFrame([(n, *row, "x") for n, rows in known.items() for row in rows], TURNS)
    got = {r.conv_id: r for r in cv.repair_report(cv.repair_conversations(df)).collect()}
    assert set(got) == set(known)
    for n, rows in known.items():
        cost, audit, lines = search([(t, r, x or "") for t, r, x in rows])
        marks = faults([(t, r, x or "") for t, r, x in rows])
        want = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), *[marks.count(f) for f in ("blank", "duplicate", "truncated")])
        assert (got[n].cost, got[n].audit, got[n].repaired_sha256, got[n].blank, got[n].duplicate, got[n].truncated) == want, rows


def test_gaps_order_and_empty_table(spark):
    rows = [(1, 7, "assistant", "B.", ""), (1, 3, "user", "A.", ""), (1, None, "system", "S.", ""), (2, None, "user", "A.", ""), (1, 7, "assistant", "B.", "")]
    df = spark.createDataFrame(rows + [(None, 1, "user", "A.", "")], TURNS)
    got = {r.conv_id: r for r in cv.repair_report(cv.repair_conversations(df)).collect()}
    assert (got[1].gaps, got[1].audit, got[1].duplicate, got[1].illegal, got[1].cost) == (3, "KKKD", 1, 1, 3)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "KI", 2)
    assert cv.repair_report(cv.repair_conversations(df.limit(0))).count() == 0


@pytest.mark.parametrize("spill", [0, 1])
def test_long_conversation_spills_and_spans_batches(spark, monkeypatch, spill):
    turns = 20_000
    conversation = cv._Conversation()
    if spill:
        for file in (conversation.pointers, conversation.turns):
            file.rollover()
    for start in range(0, turns, 700):
        some = range(start, min(start + 700, turns))
        conversation.add([(str(t), "user" if t % 2 == 0 else "assistant", f"Turn {t}.", None) for t in some if t != 5_000])
    monkeypatch.setattr(cv, "BLOCK", 64)
    edits = list(conversation.edits())
    letters = "".join(e[0] for e in edits)
    assert letters == "K" * 5_000 + "I" + "K" * 14_999
    assert [e[4] for e in edits if e[0] == "K"][-1] == f"Turn {turns - 1}."
