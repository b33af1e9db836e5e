"""Set-based change jobs equal a one-by-one replay of the change log in seq order.

Each replay below is a plain Python loop over the calls, applying the rules
call by call to in-memory copies of the sf0.01 tables, which is how the shop
applied them.  The Spark jobs compute the same results with aggregates,
windows and joins.
"""

import decimal
import json

from souq.functions.text import JS_WHITESPACE_CHARS
from souq.plans import changes
from souq.sources.snapshot import Snapshot
from tests.compare import duck

D = decimal.Decimal
BLOCKING = {"delivered", "cancelled", "cancelled_by_customer"}


def js_strip(s):
    return s.strip(JS_WHITESPACE_CHARS) if s is not None else None


def _calls(con, *kinds):
    marks = ", ".join(f"'{k}'" for k in kinds)
    rows = con.execute(
        f"SELECT DISTINCT seq, ts, kind, token_hash, args FROM change_log WHERE kind IN ({marks}) ORDER BY seq").fetchall()
    return [(seq, ts, kind, token, json.loads(args)) for seq, ts, kind, token, args in rows]


def _sessions(con):
    out = {}
    for token, customer, expires in con.execute("SELECT token_hash, customer_id, expires_at FROM portal_sessions").fetchall():
        out[token] = (customer, expires)
    return out


def _requester(sessions, token, ts):
    if token in sessions and sessions[token][1] > ts:
        return sessions[token][0]
    return None


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_order_change_batch_equals_replay(spark, sf001):
    con = duck(sf001)
    orders = {}
    for oid, cid, status, payload in con.execute("SELECT id, customer_id, status, payload FROM shop_orders").fetchall():
        settled = json.loads(payload).get("isSettled") is True
        orders[oid] = {"customer_id": cid, "status": status, "settled": settled, "touched": False, "ts": None}
    sessions = _sessions(con)
    for seq, ts, kind, token, args in _calls(con, "status_update", "cancel_order", "collection"):
        oid = args.get("order_id")
        o = orders.get(oid)
        if kind == "status_update":
            status = args.get("status")
            if o is None or not isinstance(status, str):
                continue
            o.update(status=js_strip(status), touched=True, ts=ts)
        elif kind == "collection":
            if o is None:
                continue
            collected = args.get("collected")
            o.update(settled=collected is True, touched=True, ts=ts)
        else:
            who = _requester(sessions, token, ts)
            if who and o and o["customer_id"] == who and o["status"] not in BLOCKING:
                o.update(status="cancelled_by_customer", touched=True, ts=ts)
    want = sorted((oid, o["status"], o["settled"], _naive(o["ts"])) for oid, o in orders.items() if o["touched"])
    s = Snapshot(spark, sf001)
    got = sorted(tuple(r) for r in changes.order_change_batch(s.shop_orders, s.change_log, s.portal_sessions)["result"]
                 .select("order_id", "status", "settled", "updated_at").collect())
    assert got == want


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return D(str(value))
    if isinstance(value, str):
        try:
            return D(js_strip(value))
        except decimal.InvalidOperation:
            return None
    return None


def _option(value):
    if not isinstance(value, str):
        return None
    t = value.strip(" ")
    return t or None


def _digits(s):
    return "".join(ch for ch in (s or "") if "0" <= ch <= "9")


def test_account_saves_equal_replay(spark, sf001):
    con = duck(sf001)
    stored_phone = {}
    stored_code = {}
    ids = set()
    for cid, phone, code in con.execute("SELECT id, phone, customer_code FROM customers").fetchall():
        ids.add(cid)
        stored_phone.setdefault(phone, set()).add(cid)
        if code is not None:
            stored_code.setdefault(code, set()).add(cid)
    claimed_phone, claimed_code = {}, {}
    want = {}
    for seq, ts, kind, token, args in _calls(con, "account_upsert"):
        given = args.get("customer_id")
        phone = _digits(args.get("phone") if isinstance(args.get("phone"), str) else None)
        name = (args.get("name") or "").strip(" ") if isinstance(args.get("name"), str) else ""
        code = (args.get("customer_code") or "").strip(" ") if isinstance(args.get("customer_code"), str) else ""
        target = given if given is not None else f"new-{seq}"
        if phone == "" or name == "":
            reason = "required"
        elif given is not None and given not in ids:
            reason = "unknown"
        elif (stored_phone.get(phone, set()) - {target}) or claimed_phone.get(phone, target) != target:
            reason = "phone_taken"
        elif code and ((stored_code.get(code, set()) - {target}) or claimed_code.get(code, target) != target):
            reason = "code_taken"
        else:
            reason = None
            claimed_phone.setdefault(phone, target)
            if code:
                claimed_code.setdefault(code, target)
        outcome = "rejected" if reason else ("inserted" if given is None else "updated")
        want[seq] = (outcome, reason)
    s = Snapshot(spark, sf001)
    got = {r["seq"]: (r["outcome"], r["reason"])
           for r in changes.upsert_customer_accounts(s.customers, s.change_log)["result"].collect()}
    assert got == want
