"""Legacy documents, settings and snapshot round trips on hand-built rows.

The documents below are made up for the tests.
"""

import json
import os

from pyspark.sql import functions as F

from souq import jobs
from souq.plans import legacy, quality
from souq.sources.snapshot import Snapshot, is_published
from tests import golden


def _docs(spark, writes):
    return golden.change_log(spark, [(seq, "doc_write", None, {"key": key, "value": value}) for seq, key, value in writes])


def test_flatten_customer_documents(spark):
    log = _docs(spark, [
        (1, "adminCustomersList", [
            {"name": "Old", "phone": " 0770 111 ", "dbId": "x", "orders": [{"legacyId": "#1"}, {"price": "$5"}]},
            {"name": "Blank", "phone": "  ", "mobile": "", "orders": [{"id": "#9"}]},
            {"full_name": "Mobile", "mobile": "0780\t222", "balance": "abc", "z": 1, "a": {"k": None}},
        ]),
        (2, "adminCustomersList", [{"name": "New", "phone": "0770111", "email": "", "status": "blocked", "balance": 12.5}]),
    ])
    r = legacy.flatten_customer_documents(log)
    rows = {x["phone"]: x for x in r["customers"].collect()}
    assert set(rows) == {"0770111", "0780222"}
    assert (rows["0770111"]["name"], rows["0770111"]["status"], str(rows["0770111"]["balance"])) == ("New", "blocked", "12.50")
    assert rows["0770111"]["email"] is None
    assert rows["0780222"]["name"] == "Mobile" and str(rows["0780222"]["balance"]) == "0.00"
    payload = rows["0780222"]["payload"]
    assert list(json.loads(payload)) == sorted(json.loads(payload)) and "orders" not in payload
    orders = {x["legacy_id"]: x for x in r["orders"].collect()}
    assert set(orders) == {"#1", "0770111-1"}
    assert orders["0770111-1"]["status"] == "new"


def test_directory_keys_and_report_numbers(spark):
    log = _docs(spark, [
        (1, "employeesList", [{"name": "E", "phone": "07 1"}, {"name": "Nobody", "phone": " "}]),
        (2, "branchList", [{"branchName": "  North "}, {"name": ""}]),
        (3, "branchSettlementReports", [{"reportId": "R1", "type": "delivery"}, {"note": "a"}, {"note": "b"}]),
        (4, "deliveryList", [{"name": "D", "mobile": "071"}]),
    ])
    got = {(r["kind"], r["natural_key"]): (r["name"], r["status"], r["report_type"])
           for r in legacy.import_directory_documents(log).collect()}
    assert got == {
        ("staff", "employee:071"): ("E", "active", None),
        ("staff", "delivery:071"): ("D", "active", None),
        ("branch", "North"): ("North", "active", None),
        ("settlement", "R1"): ("", "active", "delivery"),
        ("settlement", "report-0"): ("", "active", "branch"),
        ("settlement", "report-1"): ("", "active", "branch"),
    }


def test_snapshot_write_round_trip(spark, sf0001, scratch):
    s = Snapshot(spark, sf0001)
    names = ("customers", "shop_orders", "messages")
    out = os.path.join(scratch, "snap")
    parts = quality.snapshot_write(spark, {n: s[n] for n in names}, out)
    assert is_published(spark, out)
    back = Snapshot(spark, out)
    for name in names:
        before = s[name]
        after = back[name].select(*before.columns)
        assert after.schema == before.schema
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    months = {r["part"]: r["row_count"] for r in parts.where(F.col("table_name") == "shop_orders").collect()}
    assert sum(months.values()) == s.shop_orders.count() and all(len(m) == 7 for m in months)


def test_exported_documents_are_json_objects(spark, sf0001, scratch):
    jobs.nest_customer_documents(spark, sf0001, f"{scratch}/customers")
    jobs.export_directory_documents(spark, sf0001, f"{scratch}/directory")
    nested = [json.loads(r.value) for r in spark.read.text(f"{scratch}/customers/customer_documents.json").collect()]
    orders = [o for d in nested for o in d["orders"]]
    assert orders and all(isinstance(o, dict) and o["dbId"] for o in orders)
    listed = [json.loads(r.value) for r in spark.read.text(f"{scratch}/directory/directory_documents.json").collect()]
    assert listed and all(isinstance(d["document"], dict) and "password" not in d["document"] for d in listed)
