"""Approximate reports stay within their stated error of the exact answers."""

from souq.plans import orders, orders_sql
from souq.sources.snapshot import Snapshot
from tests.compare import duck


def test_branch_reach_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(f"""
        WITH {orders_sql.ORDER_FACTS_CTE}
        SELECT b.name, count(DISTINCT nullif({orders_sql.digits('f.customer_phone')}, ''))
        FROM branches b LEFT JOIN order_facts f ON f.branch = b.name GROUP BY b.name""").fetchall())
    s = Snapshot(spark, sf001)
    got = {r["branch"]: r["reach"] for r in orders.approx_branch_reach(s.shop_orders, s.branches).collect()}
    assert got.keys() == exact.keys()
    for branch, n in exact.items():
        if n == 0:
            assert got[branch] == 0
        else:
            assert abs(got[branch] - n) <= 0.05 * n, branch


def test_amount_quantiles_within_one_percent_of_rank(spark, sf001):
    con = duck(sf001)
    amounts = {}
    for branch, amount in con.execute(f"""
            WITH {orders_sql.ORDER_FACTS_CTE}
            SELECT f.branch, f.amount FROM order_facts f JOIN branches b ON b.name = f.branch""").fetchall():
        amounts.setdefault(branch, []).append(amount)
    s = Snapshot(spark, sf001)
    rows = orders.order_amount_quantiles(s.shop_orders, s.branches).collect()
    assert {r["branch"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["branch"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (r["branch"], q)
