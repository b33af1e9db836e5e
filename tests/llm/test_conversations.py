"""Conversation repair against a search through all edits.  All turns are made up for the test."""

import hashlib
import random

import pytest

from souq.llm import conversations

ROLES = {"s": 1, "u": 2, "a": 3}


def all_repairs(rows):
    """(cost, edits) of every repair with at most two insertions in a row; ``rows``: initial, fault."""

    def go(i, before, cost, edits, inserted):
        if i == len(rows) and before in ("", "a"):
            yield cost, edits
        due = "a" if before == "u" else "u"
        if inserted < 2:
            yield from go(i, due, cost + 3, edits + "I", inserted + 1)
        if i < len(rows):
            role, fault = rows[i]
            more = 3 * (fault == "truncated")
            yield from go(i + 1, before, cost + 4, edits + "D", 0)
            if fault not in ("blank", "duplicate"):
                yield from go(i + 1, due, cost + 3 + more, edits + "R", 0)
                if role == due or (role == "s" and before == ""):
                    yield from go(i + 1, role, cost + more, edits + "K", 0)

    return min(go(0, "", 0, "", 0))


def test_edits_equal_a_search_through_all():
    r, solver = random.Random(3), conversations.Solver()
    for _ in range(300):
        rows = [(r.choice("sua?"), r.choice(["", "", "truncated", "blank"])) for _ in range(r.randint(0, 5))]
        symbols = bytes(3 * ROLES.get(role, 0) + {"": 0, "truncated": 1, "blank": 2}[fault] for role, fault in rows)
        cost, edits = all_repairs(rows)
        assert solver.least_edits(symbols) == (edits, cost)


def test_long_conversation_needs_no_table():
    edits, cost = conversations.Solver().least_edits(bytes([6, 9] * 50_000 + [6]))
    assert edits == "K" * 100_001 + "I" and cost == 3


CASES = {
    1: ([(0, "user", "Hello."), (1, "assistant", "Good day!")], (0, 0, 0, 0, 0, 0, "KK"), "user:Hello.\nassistant:Good day!"),
    2: ([(5, "assistant", "Yes?"), (2, "user", "Hi"), (None, "system", "Be kind.")], (2, 0, 0, 1, 0, 3, "KKK"), "system:Be kind.\nuser:Hi\nassistant:Yes?"),
    3: ([(0, "user", "One."), (0, "user", "One."), (1, "user", "Two."), (2, None, None)], (0, 1, 1, 0, 3, 11, "KDRD"), "user:One.\nassistant:Two."),
    4: ([(3, "system", " \t\n")], (0, 1, 0, 0, 0, 4, "D"), None),
    None: ([(0, "user", "x" * 200_000 + ".\n")], (0, 0, 0, 0, 0, 3, "KI"), "user:" + "x" * 200_000 + ".\n\nassistant:"),
}


@pytest.fixture(scope="module")
def given(spark):
    rows = [(c, *row, "other") for c, (turns, *_) in CASES.items() for row in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def test_faults_edits_and_repaired_rows(given):
    audits = conversations.audit(given)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {c: want for c, (_, want, _) in CASES.items()}
    rows = conversations.repaired(given, audits)
    found = {r.conv_id: r.sha256 for r in conversations.digests(rows).collect()}
    assert found == {c: hashlib.sha256(text.encode()).hexdigest() for c, (*_, text) in CASES.items() if text is not None}
    third = sorted((r.position, r.edit, r.role, r.text) for r in rows.where("conv_id = 3").collect())
    assert third == [(0, "K", "user", "One."), (1, "R", "assistant", "Two.")]


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    audits = conversations.audit(nothing)
    assert audits.count() == 0 and conversations.digests(conversations.repaired(nothing, audits)).count() == 0
