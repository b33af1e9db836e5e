"""Management reports against their reference SQL, and cases made up for the tests."""

import datetime as dt
import decimal

import pytest

from souq import jobs
from souq.plans import reports_sql
from tests.compare import assert_same_rows

REPORTS = ["repeat_customers", "monthly_sales", "uncollected_cash_aging", "order_count_comparison", "reply_times", "bought_together",
           "suggested_products", "checkout_check", "delivery_times", "cash_reversals"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, getattr(reports_sql, name.upper() + "_SQL"))


def _most_rows(node) -> int:
    """The most rows that any step of an executed plan put out."""
    rows = node.metrics().get("numOutputRows")
    inner = [getattr(node, name)() for kind, name in (("AdaptiveSparkPlanExec", "executedPlan"), ("QueryStageExec", "plan")) if node.getClass().getSimpleName().endswith(kind)]
    children = node.children()
    below = [*inner, *[children.apply(i) for i in range(children.size())]]
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, below)])
