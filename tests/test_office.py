"""Office saves equal a one-by-one replay, on the stored log and on made-up ones in
which few names, phones and rows are taken, changed and freed again and again."""

import datetime as dt
import decimal
import json
import random

import pytest

from souq.functions.text import JS_WHITESPACE_CHARS
from souq.plans import office
from souq.session import stored
from souq.sources.schemas import SCHEMAS
from souq.sources.snapshot import Snapshot

ONE = {one: table for table, one in office.TABLES.items()}
UNIQUE = {"branches": ("name",), "staff": ("role", "phone"), "currencies": ("name",)}
NEEDED = {"branches": ("name", "phone", "address"), "staff": ("name", "phone"), "currencies": ("name",), "stores": ("name", "url")}


def rate_of(value):
    try:
        return decimal.Decimal(str(value).strip())
    except decimal.InvalidOperation:
        return decimal.Decimal(-1)


def replay(log, tables):
    """Outcome per seq, and what each table holds afterwards."""
    rows = {name: {r["id"]: dict(r) for r in given} for name, given in tables.items()}
    out = {}
    for call in sorted(log, key=lambda c: c["seq"]):
        if call["seq"] in out:
            continue
        table = rows[ONE[call["kind"].split("_")[0]]]
        name = ONE[call["kind"].split("_")[0]]
        a = {k: v.strip(JS_WHITESPACE_CHARS) if isinstance(v, str) and k != "id" else v for k, v in json.loads(call["args"]).items()}
        given = a.get("id")
        if call["kind"].endswith("_delete"):
            out[call["seq"]] = ("deleted" if table.pop(given, None) else "ignored", None)
            continue
        if given is not None and given not in table:
            out[call["seq"]] = ("ignored", None)
            continue
        same = [i for i, r in table.items() if name != "stores" and i != given and all(r[c] == a.get(c) for c in UNIQUE[name])]
        reason = None
        if any(not a.get(c) for c in NEEDED[name]):
            reason = "required"
        elif name == "currencies" and rate_of(a.get("rate")) < 0:
            reason = "rate"
        elif same and name != "currencies":
            reason = "taken"
        if reason:
            out[call["seq"]] = ("rejected", reason)
            continue
        target = given or (same[0] if same else f"new {call['seq']}")
        out[call["seq"]] = ("updated" if target in table else "inserted", None)
        table.setdefault(target, {}).update({c: a.get(c) for c in ("name", "phone", "role", "url") if c in SCHEMAS[name].names})
    return out, {name: sorted((r["name"], r.get("phone") or "") for r in table.values()) for name, table in rows.items()}


def check(office_log, tables):
    log = [r.asDict() for r in office_log.collect()]
    given = {name: [r.asDict() for r in table.collect()] for name, table in tables.items()}
    outcomes, left = replay(log, given)
    r = office.apply_office_saves(office_log, tables)
    assert {x.seq: (x.outcome, x.reason) for x in r["result"].collect()} == outcomes
    for name in office.TABLES:
        rows = [x.asDict() for x in r[name].collect()]
        assert sorted((x["name"], x.get("phone") or "") for x in rows) == left[name]
        assert not any("password" in x.get("payload", "") or x["created_at"] is None for x in rows)
    return outcomes


def test_stored_log(spark, sf001):
    s = Snapshot(spark, sf001)
    outcomes = check(s.office_log, {name: s[name] for name in office.TABLES})
    assert {o for o, _ in outcomes.values()} == {"inserted", "updated", "deleted", "ignored", "rejected"}


@pytest.mark.parametrize("seed", [3])
def test_made_up_log(spark, seed):
    r = random.Random(seed)
    ts = dt.datetime(2024, 1, 1)
    tables = {}
    for name in office.TABLES:
        rows = [{"id": f"{name}{i}", "name": f"n{i}", "phone": f"{i}", "role": "delivery", "status": "new", "rate": decimal.Decimal(1), "url": "u", "category": "c", "is_active": True,
                 "payload": '{"password":"made-up","x":1}', "created_at": ts, "updated_at": ts} for i in range(4)]
        tables[name] = spark.createDataFrame([tuple(x.get(f) for f in SCHEMAS[name].names) for x in rows], SCHEMAS[name])
    log = []
    for seq in range(300):
        kind = r.choice(office.KINDS)
        name = ONE[kind.split("_")[0]]
        args = {"id": r.choice([f"{name}{r.randrange(5)}", None])} if kind in ("branch_save",) or kind.endswith("_delete") else {}
        if not kind.endswith("_delete"):
            args |= {"name": r.choice(["n0", " n1\t", "n2", "n3", "n4", "n5", None]), "phone": r.choice(["0", "1", "2 ", "3", "4", " "]), "address": "here", "role": r.choice(["delivery", "employee"]),
                     "rate": r.choice([1, "2.5", -1, "abc"]), "url": r.choice(["u", ""]), "password": "made-up"}
        log.append((seq, ts, kind, None, json.dumps(args)))
    check(spark.createDataFrame([*log, *log[:9]], SCHEMAS["office_log"]), tables)


def test_a_long_chain_takes_no_more_steps(spark, monkeypatch):
    """Each branch takes the name that the one before has just given up, so every call hangs on all earlier ones."""
    ts = dt.datetime(2024, 1, 1)
    steps = []
    monkeypatch.setattr(office, "stored", lambda df: steps.append(1) or stored(df))

    def run(n):
        steps.clear()
        rows = [(f"b{i:02}", f"n{i:02}", "1", "active", "{}", ts, ts) for i in range(n)]
        tables = {name: spark.createDataFrame(rows if name == "branches" else [], SCHEMAS[name]) for name in office.TABLES}
        log = [(i, ts, "branch_save", None, json.dumps({"id": f"b{i:02}", "name": f"n{i - 1:02}" if i else "free", "phone": "1", "address": "here"})) for i in range(n)]
        result = office.apply_office_saves(spark.createDataFrame(log, SCHEMAS["office_log"]), tables)["result"]
        assert {r.outcome for r in result.collect()} == {"updated"}
        return len(steps)

    assert run(30) == run(3)
