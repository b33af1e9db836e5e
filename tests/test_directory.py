"""Directory lists loaded into their tables.  All rows and passwords are made up for the test."""

import datetime as dt
import json

from souq.plans import legacy
from souq.sources.schemas import SCHEMAS

THEN, NOW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def table(spark, name, *rows):
    return spark.createDataFrame([tuple({"created_at": THEN, "updated_at": THEN, "payload": "{}", **r}.get(f) for f in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def test_lists_are_upserted_by_their_natural_keys(spark):
    writes = {
        1: ("employeesList", [{"phone": " 1 2", "name": "Old"}, {"name": "no phone"}, {"mobile": "7", "temporary_password": "t"}]),
        2: ("employeesList", [{"phone": "12", "name": "Sara", "status": "away", "password": "p"}]),
        3: ("deliveryList", [{"phone": "12", "name": "Sara drives"}]),
        4: ("branchList", [{"branchName": " North ", "phone": "5"}, {"name": " "}, {"name": "South"}]),
        5: ("branchSettlementReports", [{"id": "r1", "type": "delivery"}, {"amount": 3}, {"amount": 4}]),
    }
    log = spark.createDataFrame([(seq, NOW, "doc_write", None, None, json.dumps({"key": k, "value": v})) for seq, (k, v) in writes.items()], SCHEMAS["change_log"])
    staff = table(spark, "staff", {"id": "s1", "role": "employee", "phone": "12", "name": "S", "status": "active", "payload": '{"password":"p"}'},
                  {"id": "s2", "role": "admin", "phone": "12", "name": "Boss", "status": "active", "payload": '{"password":"p","address":"here"}'})
    branches = table(spark, "branches", {"id": "b1", "name": "North", "phone": "4", "status": "closed"})
    reports = table(spark, "settlement_reports", {"id": "x", "legacy_id": None, "report_type": "branch"}, {"id": "y", "legacy_id": "report-1", "report_type": "courier"})
    r = legacy.load_directory(legacy.directory_rows(log), staff, branches, reports)
    people = {(x.role, x.phone): x for x in r["staff"].collect()}
    assert {k: (x.name, x.status) for k, x in people.items()} == {
        ("employee", "12"): ("Sara", "away"), ("employee", "7"): ("", "active"), ("delivery", "12"): ("Sara drives", "active"), ("admin", "12"): ("Boss", "active")}
    assert people["employee", "12"].id == "s1" and people["employee", "12"].created_at == THEN and people["employee", "12"].updated_at == NOW
    assert not any("password" in x.payload for x in people.values()) and json.loads(people["admin", "12"].payload) == {"address": "here"}
    assert {(x.name, x.phone, x.status, x.id == "b1") for x in r["branches"].collect()} == {("North", "5", "active", True), ("South", None, "active", False)}
    assert {(x.legacy_id, x.report_type, x.id in "xy") for x in r["settlement_reports"].collect()} == {
        (None, "branch", True), ("report-1", "branch", True), ("report-0", "branch", False), ("r1", "delivery", False)}
    again = legacy.load_directory(legacy.directory_rows(log), r["staff"], r["branches"], r["settlement_reports"])
    assert all({tuple(x) for x in again[n].collect()} == {tuple(x) for x in r[n].collect()} for n in r)
