"""Order facts and the cash-reconciliation reports built on them.

The back office keeps order value, branch, courier and cash state inside the
order's JSON payload.  ``order_facts`` turns that into typed columns once;
every ledger and operations report is an aggregation or join over those
facts.  Branch and courier tables are small and fixed-size, so they are
broadcast after a size check; order-side work is aggregated map-side first so
a branch that takes a third of all orders is pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions import json as J
from souq.functions.memo import per_application
from souq.functions import money, status
from souq.functions.text import digits, first_truthy, js_trim
from souq.operators.joins import bounded_broadcast, salted_join


def zero() -> Column:
    return F.lit(0).cast(J.MONEY)


# Payload keys the order reports read.
ORDER_KEYS = money.KEYS + (
    "id", "assignedBranch", "assignedDelivery", "isSettled", "branchFinancialStatus", "customerName",
    "customerPhone", "phone", "address", "details", "productName", "notes", "date", "createdAt", "branchCollectDate",
)


def order_view(orders: DataFrame) -> DataFrame:
    """Stored order columns plus every payload field the reports read.

    The payload is parsed once; fields a caller does not select are pruned by
    the optimizer.
    """
    parsed = J.Doc("_o_").attach(orders, "payload", ORDER_KEYS)
    return parsed.select(*_order_view_columns())


@per_application
def _order_view_columns() -> list[Column]:
    d = J.Doc("_o_")
    settled = d.truthy("isSettled")
    return [
        F.col("id").alias("order_id"),
        "legacy_id",
        "customer_id",
        "customer_phone",
        "status",
        "payload",
        "created_at",
        "updated_at",
        money.ledger_amount(d).alias("amount"),
        money.ledger_amount_bad(d).alias("amount_bad"),
        money.statement_amount(d).alias("statement_amount"),
        js_trim(F.coalesce(d.truthy_text("id"), first_truthy("legacy_id", "id"))).alias("label"),
        F.coalesce(js_trim(d.text("assignedBranch")), F.lit("")).alias("branch"),
        F.coalesce(js_trim(d.text("assignedDelivery")), F.lit("")).alias("courier"),
        settled.alias("settled"),
        d.is_true("isSettled").alias("settled_true"),
        (settled | F.coalesce(d.text("branchFinancialStatus") == status.REMITTED, F.lit(False))).alias("collected"),
        d.text("customerName").alias("p_customer_name"),
        d.text("customerPhone").alias("p_customer_phone"),
        d.text("phone").alias("p_phone"),
        d.text("address").alias("p_address"),
        d.text("details").alias("p_details"),
        d.text("productName").alias("p_product_name"),
        d.string("productName").alias("p_product_name_str"),
        d.text("notes").alias("p_notes"),
        d.truthy_text("date").alias("p_date"),
        d.truthy_text("createdAt").alias("p_created_at"),
        d.truthy_text("id").alias("p_id"),
        d.text("branchCollectDate").alias("p_collect_date"),
        d.text("currency").alias("p_currency"),
    ]


def order_facts(orders: DataFrame) -> DataFrame:
    """Typed fact table: amounts, label, branch, courier, settled and collected."""
    return order_view(orders).select(
        "order_id", "amount", "amount_bad", "statement_amount", "label", "branch", "courier", "settled", "collected"
    )


def with_customer(view: DataFrame, customers: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Left-join each order to the customer named by its customer_id.

    ``cols`` maps customer columns to output names.  The customer with a tenth
    of all orders is a hot key: its orders are salted across tasks.
    """
    right = customers.select(F.col("id").alias("_cust_id"), *[F.col(c).alias(a) for c, a in cols.items()])
    return salted_join(view, right, "customer_id", "_cust_id", "order_id", how="left").drop("_cust_id")


def branch_totals(facts: DataFrame) -> DataFrame:
    """Per assigned branch name; unknown names are dropped later by the join."""
    return facts.groupBy("branch").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("amount").alias("total"),
        F.sum(F.when(F.col("collected"), F.col("amount"))).alias("collected"),
    )


def branch_ledger(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Shipments, value, collected and remaining per branch; every branch listed."""
    totals = branch_totals(order_facts(orders))
    b = bounded_broadcast(branches.select(F.col("name").alias("b_name"), F.col("phone").alias("b_phone")))
    joined = b.join(totals, F.col("b_name") == F.col("branch"), "left")
    total = F.coalesce(F.col("total"), zero()).cast(J.MONEY)
    collected = F.coalesce(F.col("collected"), zero()).cast(J.MONEY)
    return joined.select(
        F.col("b_name").alias("branch"),
        F.col("b_phone").alias("phone"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
        total.alias("total"),
        collected.alias("collected"),
        (total - collected).cast(J.MONEY).alias("remaining"),
    )


def settlement_amounts(settlements: DataFrame) -> DataFrame:
    """(delivery_name untrimmed, amount, created_at) per settlement report of any type."""
    d = J.Doc("_s_")
    return d.attach(settlements, "payload", ["deliveryName", "amount"]).select(
        d.text("deliveryName").alias("delivery_name"),
        F.coalesce(d.number("amount"), F.lit(0)).alias("amount"),
        "created_at",
    )


def couriers(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("role") == "delivery")


def courier_ledger(orders: DataFrame, staff: DataFrame, settlements: DataFrame) -> DataFrame:
    """Open shipments and their value per delivery staff row, plus settled money.

    remaining equals total: settled money is reported, not subtracted.
    """
    facts = order_facts(orders).where(~F.col("settled"))
    open_totals = facts.groupBy("courier").agg(
        F.count(F.lit(1)).alias("open_shipments"), F.sum("amount").alias("open_total")
    )
    settled = settlement_amounts(settlements).where(F.col("delivery_name").isNotNull()).groupBy("delivery_name").agg(
        F.sum("amount").alias("settled")
    )
    c = bounded_broadcast(couriers(staff).select("id", "name", "phone"))
    joined = c.join(open_totals, c["name"] == open_totals["courier"], "left").join(
        settled, c["name"] == settled["delivery_name"], "left"
    )
    total = F.coalesce(F.col("open_total"), zero()).cast(J.MONEY)
    return joined.select(
        F.col("id").alias("staff_id"),
        F.col("name").alias("courier"),
        F.col("phone"),
        F.coalesce(F.col("open_shipments"), F.lit(0)).cast("bigint").alias("open_shipments"),
        total.alias("total"),
        F.coalesce(F.round(F.col("settled"), 2), zero()).cast(J.MONEY).alias("settled"),
        total.alias("remaining"),
    )


def _display_customer(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "customer_name", F.coalesce(js_trim(first_truthy("c_name", "p_customer_name")), F.lit(""))
    ).withColumn("customer_phone_shown", F.coalesce(js_trim(first_truthy("c_phone", "customer_phone")), F.lit("")))


def branch_order_detail(orders: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """The order lines behind each branch ledger row."""
    b = bounded_broadcast(branches.select(F.col("name").alias("b_name")))
    view = order_view(orders).join(b, F.col("branch") == F.col("b_name"), "inner")
    view = _display_customer(with_customer(view, customers, {"name": "c_name", "phone": "c_phone"}))
    return view.select(
        F.col("b_name").alias("branch"),
        "order_id",
        "label",
        "customer_name",
        F.col("customer_phone_shown").alias("customer_phone"),
        "amount",
        "status",
        "collected",
    )


def courier_open_orders(orders: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Unsettled order lines per delivery staff row, with their branch."""
    c = bounded_broadcast(couriers(staff).select(F.col("id").alias("staff_id"), F.col("name").alias("s_name")))
    view = order_view(orders).where(~F.col("settled")).join(c, F.col("courier") == F.col("s_name"), "inner")
    view = _display_customer(with_customer(view, customers, {"name": "c_name", "phone": "c_phone"}))
    return view.select(
        "staff_id",
        F.col("s_name").alias("courier"),
        "order_id",
        "label",
        "customer_name",
        F.col("customer_phone_shown").alias("customer_phone"),
        "amount",
        "status",
        F.when(F.col("branch") == "", "---").otherwise(F.col("branch")).alias("branch"),
    )


def order_register(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its customer's display fields, falling back to the payload."""
    view = with_customer(
        order_view(orders), customers, {"name": "c_name", "phone": "c_phone", "address": "c_address"}
    )

    def shown(*cols):
        return F.coalesce(js_trim(first_truthy(*cols)), F.lit(""))

    return view.select(
        "order_id",
        "customer_id",
        "label",
        shown("c_name", "p_customer_name").alias("name"),
        shown("c_phone", "customer_phone").alias("phone"),
        shown("c_address", "p_address").alias("address"),
        shown("p_details", "p_product_name", "p_notes").alias("details"),
        "amount",
        "branch",
        "courier",
        "status",
        "created_at",
    )


def work_queues(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Per branch and courier account, the orders assigned to its name; plus one
    shared employee queue holding every order."""
    actors = bounded_broadcast(
        staff.where(F.col("role").isin("branch", "delivery")).select(
            F.col("role").alias("a_role"),
            F.col("id").alias("staff_id"),
            first_truthy("name", "phone").alias("a_name"),
        )
    )
    facts = order_view(orders).select("order_id", "branch", "courier")
    assigned = facts.select(
        "order_id",
        F.explode(
            F.array(
                F.struct(F.lit("branch").alias("role"), F.col("branch").alias("name")),
                F.struct(F.lit("delivery").alias("role"), F.col("courier").alias("name")),
            )
        ).alias("a"),
    )
    queued = assigned.join(
        actors, (F.col("a.role") == F.col("a_role")) & (F.col("a.name") == F.col("a_name")), "inner"
    ).select(F.col("a_role").alias("role"), "staff_id", "order_id")
    shared = facts.select(F.lit("employee").alias("role"), F.lit(None).cast("string").alias("staff_id"), "order_id")
    return queued.unionByName(shared)


def staff_roster(staff: DataFrame, role: str = "delivery") -> DataFrame:
    """Staff of one role, whatever their status, without secrets."""
    return staff.where(F.col("role") == role).select(
        F.col("id").alias("staff_id"),
        "name",
        "phone",
        "status",
        F.coalesce(J.text(J.parse("payload"), "address"), F.lit("")).alias("address"),
        "created_at",
    )


def classify_statuses(orders: DataFrame) -> DataFrame:
    """Orders per stored status with each completion rule's verdict and a class."""
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    s = F.col("status")
    return counts.select(
        "status",
        "orders",
        status.completed_portal(s).alias("portal"),
        status.completed_admin(s).alias("admin"),
        status.completed_arabic_exact(s).alias("arabic_exact"),
        status.completed_arabic_contains(s).alias("arabic_contains"),
        status.status_class(s).alias("status_class"),
    )


def approx_branch_reach(orders: DataFrame, branches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer phones per branch (HyperLogLog++), exact shipments."""
    view = order_view(orders).select("branch", digits("customer_phone").alias("d"))
    reach = view.groupBy("branch").agg(
        F.approx_count_distinct(F.when(F.col("d") != "", F.col("d")), rsd).alias("reach"),
        F.count(F.lit(1)).alias("shipments"),
    )
    b = bounded_broadcast(branches.select(F.col("name").alias("b_name")))
    return b.join(reach, F.col("b_name") == F.col("branch"), "left").select(
        F.col("b_name").alias("branch"),
        F.coalesce(F.col("reach"), F.lit(0)).cast("double").alias("reach"),
        F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
    )


def order_amount_quantiles(orders: DataFrame, branches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ledger amounts per branch."""
    b = bounded_broadcast(branches.select(F.col("name").alias("b_name")))
    facts = order_facts(orders).join(b, F.col("branch") == F.col("b_name"), "inner")
    q = facts.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "branch", "n", F.col("q")[0].cast(J.MONEY).alias("p50"), F.col("q")[1].cast(J.MONEY).alias("p90")
    )


def courier_cash_position(orders: DataFrame, staff: DataFrame, settlements: DataFrame) -> DataFrame:
    """Cash each courier still holds: open order value minus money settled in reports.

    The courier ledger reports settled money beside the open value without
    subtracting it; this is the subtracted figure, per delivery staff row.
    """
    ledger = courier_ledger(orders, staff, settlements)
    return ledger.select(
        "staff_id", "courier", "phone", "open_shipments", F.col("total").alias("open_value"), "settled",
        (F.col("total") - F.col("settled")).cast(J.MONEY).alias("cash_position"),
    )


def branch_collection_days(orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Cash collected per branch and UTC day of collection.

    Orders belong to branches as in the branch ledger; an order counts on the
    day of its payload's collection date when it is collected and that date
    reads as a timestamp.  One row per (branch, day) with orders and amount.
    """
    b = bounded_broadcast(branches.select(F.col("name").alias("b_name")))
    view = order_view(orders).select(
        "branch", "amount", "collected", F.to_date(F.col("p_collect_date").try_cast("timestamp")).alias("day"))
    days = view.where(F.col("collected") & F.col("day").isNotNull()).groupBy("branch", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(J.MONEY).alias("amount"))
    return days.join(b, F.col("branch") == F.col("b_name"), "left_semi")
