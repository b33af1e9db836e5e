"""Identity groups against a brute-force union-find over the same links."""

import re

from souq.plans import identity, identity_sql
from souq.sources.snapshot import Snapshot
from tests.compare import duck


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_groups_equal_union_find(spark, sf0001):
    con = duck(sf0001)
    customers = con.execute("SELECT id, phone FROM customers").fetchall()
    parent = {cid: cid for cid, _ in customers}

    def union(a, b):
        ra, rb = _find(parent, a), _find(parent, b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_digits = {}
    for cid, phone in customers:
        d = re.sub(r"[^0-9]", "", phone or "")
        if d:
            by_digits.setdefault(d, []).append(cid)
    for ids in by_digits.values():
        for other in ids[1:]:
            union(ids[0], other)
    owners = {}
    for cid, oid, _ in con.execute(identity_sql.ATTRIBUTE_ORDERS_GUARDED_SQL).fetchall():
        owners.setdefault(oid, []).append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            union(ids[0], other)
    roots = {cid: _find(parent, cid) for cid in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    want = {cid: (r, sizes[r]) for cid, r in roots.items()}

    s = Snapshot(spark, sf0001)
    got = {r["customer_id"]: (r["group_id"], r["group_size"])
           for r in identity.customer_identity_groups(s.customers, s.shop_orders).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())
