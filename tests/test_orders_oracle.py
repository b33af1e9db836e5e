"""Order reports against their DuckDB reference SQL over the sf0.01 tables."""

import pytest

from souq.plans import orders, orders_sql
from souq.sources.snapshot import Snapshot
from tests.compare import assert_same_rows

CASES = [
    ("order_facts", lambda s: orders.order_facts(s.shop_orders), orders_sql.ORDER_FACTS_SQL),
    ("branch_ledger", lambda s: orders.branch_ledger(s.shop_orders, s.branches), orders_sql.BRANCH_LEDGER_SQL),
    ("courier_ledger", lambda s: orders.courier_ledger(s.shop_orders, s.staff, s.settlement_reports),
     orders_sql.COURIER_LEDGER_SQL),
    ("classify_statuses", lambda s: orders.classify_statuses(s.shop_orders), orders_sql.CLASSIFY_STATUSES_SQL),
    ("branch_order_detail", lambda s: orders.branch_order_detail(s.shop_orders, s.customers, s.branches),
     orders_sql.BRANCH_ORDER_DETAIL_SQL),
    ("work_queues", lambda s: orders.work_queues(s.shop_orders, s.staff), orders_sql.WORK_QUEUES_SQL),
    ("staff_roster", lambda s: orders.staff_roster(s.staff), orders_sql.STAFF_ROSTER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(Snapshot(spark, sf001)), sf001, sql)
