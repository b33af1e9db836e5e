"""Runnable jobs: each reads a snapshot directory and returns its result.

Every job has the signature ``job(spark, snapshot, out=None)``.  ``snapshot``
is a directory of ``<table>.parquet`` datasets.  When ``out`` is given the job
also writes its result and the next versions of the tables it changes as a
new published snapshot there (never overwriting) and returns the written
result.
"""

from __future__ import annotations


import uuid

from pyspark.sql import DataFrame, SparkSession

from souq.plans import catalog, changes, close, customers, identity, intake, legacy, merging, office, orders, quality, reports, signups
from souq.session import checkpoint_dir
from souq.sources.snapshot import Snapshot, read_table, table_path, write_outputs
from souq.streaming import jobs as streams


def _finish(spark: SparkSession, out: str | None, name: str, result: DataFrame,
            tables: dict[str, DataFrame] | None = None, partition_by: dict | None = None) -> DataFrame:
    if not out:
        return result
    write_outputs(spark, out, {name: result, **(tables or {})}, partition_by)
    return spark.read.parquet(f"{out.rstrip('/')}/{name}.parquet")


# --- cash reconciliation ----------------------------------------------------

def order_facts(spark, snapshot, out=None):
    """Typed facts per order: amounts, label, branch, courier, settled, collected."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "order_facts", orders.order_facts(s.shop_orders))


def branch_ledger(spark, snapshot, out=None):
    """Cash per branch: shipments, value, collected and remaining; every branch listed."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "branch_ledger", orders.branch_ledger(s.shop_orders, s.branches))


def courier_ledger(spark, snapshot, out=None):
    """Per courier: open shipments and value, plus settled money (remaining = total)."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "courier_ledger", orders.courier_ledger(s.shop_orders, s.staff, s.settlement_reports))


def branch_order_detail(spark, snapshot, out=None):
    """Order lines behind each branch ledger row."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "branch_order_detail", orders.branch_order_detail(s.shop_orders, s.customers, s.branches))


def courier_open_orders(spark, snapshot, out=None):
    """Unsettled order lines behind each courier ledger row, with their branch."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "courier_open_orders", orders.courier_open_orders(s.shop_orders, s.customers, s.staff))


def order_register(spark, snapshot, out=None):
    """Every order with its customer's display fields, amount, branch and courier."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "order_register", orders.order_register(s.shop_orders, s.customers))


def work_queues(spark, snapshot, out=None):
    """Orders queued for each branch and courier account, plus the shared employee queue."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "work_queues", orders.work_queues(s.shop_orders, s.staff))


def staff_roster(spark, snapshot, out=None, role: str = "delivery"):
    """Staff of one role whatever their status, without secrets."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "staff_roster", orders.staff_roster(s.staff, role))


def classify_statuses(spark, snapshot, out=None):
    """Orders per stored status with each completion rule's verdict and a display class."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "classify_statuses", orders.classify_statuses(s.shop_orders))


def approx_branch_reach(spark, snapshot, out=None):
    """Estimated distinct customer phones per branch (HyperLogLog), exact shipments."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "approx_branch_reach", orders.approx_branch_reach(s.shop_orders, s.branches))


def order_amount_quantiles(spark, snapshot, out=None):
    """Approximate median and 90th percentile order value per branch."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "order_amount_quantiles", orders.order_amount_quantiles(s.shop_orders, s.branches))


def courier_cash_position(spark, snapshot, out=None):
    """Per courier: open order value minus settled money."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "courier_cash_position",
                   orders.courier_cash_position(s.shop_orders, s.staff, s.settlement_reports))


def branch_collection_days(spark, snapshot, out=None):
    """Per branch and day: collected orders and their value."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "branch_collection_days", orders.branch_collection_days(s.shop_orders, s.branches))


# --- identity ---------------------------------------------------------------

def attribute_orders_portal(spark, snapshot, out=None):
    """Order owners by id or equal phone digits, empty digits included."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_orders_portal", identity.attribute_orders(s.shop_orders, s.customers, "portal"))


def attribute_orders_payload(spark, snapshot, out=None):
    """Order owners as in the portal rule, with payload phone fallbacks."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_orders_payload", identity.attribute_orders(s.shop_orders, s.customers, "payload"))


def attribute_orders_guarded(spark, snapshot, out=None):
    """Order owners by id or equal non-empty phone digits, with payload fallbacks."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_orders_guarded", identity.attribute_orders(s.shop_orders, s.customers, "guarded"))


def attribute_orders_raw(spark, snapshot, out=None):
    """Order owners by id or identical raw phone text."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_orders_raw", identity.attribute_orders(s.shop_orders, s.customers, "raw"))


def attribute_orders_best(spark, snapshot, out=None):
    """At most one owner per order: by id, else the newest customer with equal digits."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_orders_best", identity.attribute_orders_best(s.shop_orders, s.customers))


def orphan_orders(spark, snapshot, out=None):
    """Orders belonging to nobody by id or whitespace-free phone."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "orphan_orders", identity.orphan_orders(s.shop_orders, s.customers))


def resolve_accounts(spark, snapshot, out=None):
    """Each signed-up account's customer: by account id, else by phone digits."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "resolve_accounts", identity.resolve_accounts(s.change_log, s.customers))


def match_contact_list(spark, snapshot, out=None):
    """Order-request phones matched to active customers as login does."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "match_contact_list", identity.match_contact_list(s.change_log, s.customers))


def screen_duplicate_phones(spark, snapshot, out=None):
    """New-account saves split by whether their phone digits are taken."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "screen_duplicate_phones", identity.screen_duplicate_phones(s.change_log, s.customers))


def attribute_requests(spark, snapshot, out=None):
    """Customer calls tagged with the customer of a session valid at call time."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "attribute_requests", identity.attribute_requests(s.change_log, s.portal_sessions))


# --- customer views ---------------------------------------------------------

def customer_order_counts(spark, snapshot, out=None):
    """Total and completed orders per customer under the admin rules."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "customer_order_counts", customers.customer_order_counts(s.customers, s.shop_orders))


def customer_value(spark, snapshot, out=None):
    """Per customer: value of owned orders by status class."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "customer_value", customers.customer_value(s.customers, s.shop_orders))


def loyalty_progress(spark, snapshot, out=None):
    """Portal loyalty meter per customer."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "loyalty_progress", customers.loyalty_progress(s.customers, s.shop_orders))


def loyalty_eligible(spark, snapshot, out=None):
    """Customers with at least five Arabic-delivered orders linked by id."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "loyalty_eligible", customers.loyalty_eligible(s.customers, s.shop_orders))


def reward_totals(spark, snapshot, out=None):
    """Sum and count of rewards per customer."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "reward_totals", customers.reward_totals(s.customers, s.rewards))


def customer_statement(spark, snapshot, out=None):
    """Statement lines and one total line per customer."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "customer_statement", customers.customer_statement(s.customers, s.shop_orders))


def customer_360(spark, snapshot, out=None):
    """Portal document per active customer with ordered order, message and reward ids."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "customer_360",
                   customers.customer_360(s.customers, s.shop_orders, s.messages, s.rewards))


def recent_orders(spark, snapshot, out=None):
    """Each customer's three newest orders under the admin ownership rule."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "recent_orders", customers.recent_orders(s.customers, s.shop_orders))


def notification_feed(spark, snapshot, out=None):
    """Portal notification list per customer."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "notification_feed", customers.notification_feed(s.customers, s.messages))


def customer_directory(spark, snapshot, out=None):
    """Admin customer directory row per customer."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "customer_directory", customers.customer_directory(s.customers))


def redacted_customers(spark, snapshot, out=None):
    """Customer rows without password hash or account id."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "redacted_customers", customers.redacted_customers(s.customers))


def activity_log(spark, snapshot, out=None):
    """Messages and rewards with the customer's name, else its id."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "activity_log", customers.activity_log(s.messages, s.rewards, s.customers))


def portal_documents(spark, snapshot, out=None):
    """Portal summary per active customer; with ``out`` it also writes the full
    documents (ordered order, message and reward lists) as JSON."""
    s = Snapshot(spark, snapshot)
    summary = customers.portal_documents(s.customers, s.shop_orders, s.messages, s.rewards)
    if out:
        docs = customers.customer_360(s.customers, s.shop_orders, s.messages, s.rewards).join(summary, "customer_id")
        docs.write.mode("errorifexists").json(f"{out.rstrip('/')}/portal_documents.json")
    return _finish(spark, out, "portal_documents", summary)


# --- catalog, carts, settings ----------------------------------------------

def active_catalog(spark, snapshot, out=None):
    """Active products in storefront order."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "active_catalog", catalog.active_catalog(s.products))


def search_catalog(spark, snapshot, out=None):
    """Requested product names matched to active products by literal substring."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "search_catalog", catalog.search_catalog(s.products, s.shop_orders))


def upsert_products(spark, snapshot, out=None):
    """Product saves applied to the catalog, last write per code wins."""
    s = Snapshot(spark, snapshot)
    nxt = catalog.upsert_products(s.products, s.change_log)
    result = nxt.select("code", "name", "price", "old_price", "price_label", "image", "stock_quantity", "is_active",
                        "currency", "description", "updated_at")
    return _finish(spark, out, "upsert_products", result,
                   {"products": nxt.select(*read_table(spark, snapshot, "products").columns)})


def merge_cart_adds(spark, snapshot, out=None):
    """Add-to-cart calls merged into active carts, with rejects and next tables."""
    s = Snapshot(spark, snapshot)
    r = catalog.merge_cart_adds(s.change_log, s.portal_sessions, s.carts, s.cart_items, s.products)
    return _finish(spark, out, "merge_cart_adds", r["lines"],
                   {"rejects": r["rejects"], "carts": r["carts"], "cart_items": r["cart_items"]})


def cart_contents(spark, snapshot, out=None):
    """Each customer's active cart lines with product details."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "cart_contents", catalog.cart_contents(s.carts, s.cart_items, s.products))


def settings_snapshot(spark, snapshot, out=None):
    """Current shop settings and content blocks."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "settings_snapshot", catalog.settings_snapshot(s.change_log))


# --- order and customer changes --------------------------------------------

def apply_status_updates(spark, snapshot, out=None):
    """Latest status change per order applied."""
    s = Snapshot(spark, snapshot)
    r = changes.apply_status_updates(s.shop_orders, s.change_log)
    return _finish(spark, out, "apply_status_updates", r["result"], {"shop_orders": r["shop_orders"]})


def apply_cancellations(spark, snapshot, out=None):
    """Customer cancellations with the English-only guard; outcome per request."""
    s = Snapshot(spark, snapshot)
    r = changes.apply_cancellations(s.shop_orders, s.change_log, s.portal_sessions)
    return _finish(spark, out, "apply_cancellations", r["result"], {"shop_orders": r["shop_orders"], "rejects": r["rejects"]})


def apply_collections(spark, snapshot, out=None):
    """Cash collections patched into order payloads."""
    s = Snapshot(spark, snapshot)
    r = changes.apply_collections(s.shop_orders, s.change_log)
    return _finish(spark, out, "apply_collections", r["result"], {"shop_orders": r["shop_orders"]})


def order_change_batch(spark, snapshot, out=None):
    """Status, cancellation and collection calls folded per order in seq order."""
    s = Snapshot(spark, snapshot)
    r = changes.order_change_batch(s.shop_orders, s.change_log, s.portal_sessions)
    return _finish(spark, out, "order_change_batch", r["result"], {"shop_orders": r["shop_orders"], "rejects": r["rejects"]})


def apply_address_changes(spark, snapshot, out=None):
    """Customers' own address changes, last per customer wins."""
    s = Snapshot(spark, snapshot)
    r = changes.apply_address_changes(s.customers, s.change_log, s.portal_sessions)
    return _finish(spark, out, "apply_address_changes", r["result"], {"customers": r["customers"], "rejects": r["rejects"]})


def append_messages(spark, snapshot, out=None):
    """Portal messages appended after session, ownership and blank checks."""
    s = Snapshot(spark, snapshot)
    r = changes.append_messages(s.messages, s.change_log, s.portal_sessions, s.shop_orders)
    return _finish(spark, out, "append_messages", r["result"], {"messages": r["messages"], "rejects": r["rejects"]})


def append_rewards(spark, snapshot, out=None):
    """Reward grants appended for known customers."""
    s = Snapshot(spark, snapshot)
    r = changes.append_rewards(s.rewards, s.change_log, s.customers)
    return _finish(spark, out, "append_rewards", r["result"], {"rewards": r["rewards"]})


def upsert_customer_accounts(spark, snapshot, out=None):
    """Back-office account saves: inserts, updates and rejects."""
    s = Snapshot(spark, snapshot)
    r = changes.upsert_customer_accounts(s.customers, s.change_log)
    return _finish(spark, out, "upsert_customer_accounts", r["result"], {"customers": r["customers"], "rejects": r["rejects"]})


def cascade_delete_customers(spark, snapshot, out=None):
    """Blocked customers deleted with everything that depends on them."""
    s = Snapshot(spark, snapshot)
    r = changes.cascade_delete_customers({name: s[name] for name in changes.DELETE_ORDER})
    return _finish(spark, out, "cascade_delete_customers", r["deleted"], {n: r[n] for n in changes.DELETE_ORDER})


# --- intake, signups, identity groups ----------------------------------------

def validate_intake(spark, snapshot, out=None):
    """Required-field checks of account saves, signups and order requests."""
    s = Snapshot(spark, snapshot)
    checks = intake.validate_intake(s.change_log)
    return _finish(spark, out, "validate_intake", checks, {
        "valid": checks.where("valid"), "rejects": checks.where("NOT valid")})


def normalize_order_requests(spark, snapshot, out=None):
    """Order-request submissions as orders with the order page's defaults."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "normalize_order_requests", intake.normalize_order_requests(s.change_log))


def attach_order_requests(spark, snapshot, out=None):
    """Order requests attached to customers or grouped into new ones."""
    s = Snapshot(spark, snapshot)
    r = intake.attach_order_requests(s.change_log, s.customers)
    return _finish(spark, out, "attach_order_requests", r["result"],
                   {"new_orders": r["orders"], "new_customers": r["customers"]})


def backfill_codes(spark, snapshot, out=None, width: int = 8):
    """Repeatable codes for customers without one, with collision flags."""
    s = Snapshot(spark, snapshot)
    r = intake.backfill_codes(s.customers, width)
    return _finish(spark, out, "backfill_codes", r["result"], {"customers": r["customers"]})


def standardize_phones(spark, snapshot, out=None):
    """Phone key table per customer with holder counts."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "standardize_phones", intake.standardize_phones(s.customers))


def expire_sessions(spark, snapshot, out=None, as_of=intake.DEFAULT_AS_OF):
    """Portal sessions kept by the retention pass, flagged live or not."""
    s = Snapshot(spark, snapshot)
    kept = intake.expire_sessions(s.portal_sessions, as_of)
    return _finish(spark, out, "expire_sessions", kept,
                   {"portal_sessions": s.portal_sessions.join(kept.select("token_hash"), "token_hash", "left_semi")})


def customer_identity_groups(spark, snapshot, out=None):
    """Groups of customer records that are probably one person."""
    s = Snapshot(spark, snapshot)
    checkpoint_dir(spark)
    return _finish(spark, out, "customer_identity_groups", identity.customer_identity_groups(s.customers, s.shop_orders))


def provision_profiles(spark, snapshot, out=None, mode: str = "overwrite"):
    """One profile per signed-up account from its signup metadata."""
    s = Snapshot(spark, snapshot)
    r = signups.provision_profiles(signups.signups(s.change_log), mode)
    result = r["profiles"].select("account_id", "full_name", "phone", "email", "country", "address", "role")
    return _finish(spark, out, "provision_profiles", result, {"profiles": r["profiles"], "rejects": r["rejects"]})


def link_signups(spark, snapshot, out=None):
    """Phone signups linked to the oldest customer with the same digits, or inserted."""
    s = Snapshot(spark, snapshot)
    r = signups.link_signups(s.change_log, s.customers, s.shop_orders)
    return _finish(spark, out, "link_signups", r["result"], {"customers": r["customers"], "shop_orders": r["shop_orders"]})


def signup_intake(spark, snapshot, out=None):
    """Whole signup job: validate, provision profiles, link or create customers."""
    s = Snapshot(spark, snapshot)
    r = signups.signup_intake(s.change_log, s.customers, s.shop_orders)
    return _finish(spark, out, "signup_intake", r["result"], {
        "profiles": r["profiles"], "customers": r["customers"], "shop_orders": r["shop_orders"],
        "quarantine": r["quarantine"]})


CLOSED_TABLES = ("change_log", "portal_sessions", "customers", "shop_orders", "products", "carts", "cart_items", "messages", "rewards")


def apply_change_log(spark, snapshot, out=None):
    """Nightly close: the whole change log applied to every table, in log order."""
    s = Snapshot(spark, snapshot)
    r = close.apply_change_log({name: s[name] for name in CLOSED_TABLES})
    return _finish(spark, out, "apply_change_log", r.pop("result"), r)


def customer_history(spark, snapshot, out=None):
    """Every version of each customer's name, phone, email and address."""
    s = Snapshot(spark, snapshot)
    events = close.customer_events({name: s[name] for name in ("change_log", "customers", "portal_sessions")})["events"]
    return _finish(spark, out, "customer_history", close.customer_history(s.customers, events))


def merge_duplicate_customers(spark, snapshot, out=None):
    """Customers with the same phone digits merged into the oldest, with all they own."""
    s = Snapshot(spark, snapshot)
    r = merging.merge_duplicate_customers({name: s[name] for name in ("customers", *merging.OWNED, "cart_items")})
    return _finish(spark, out, "merge_duplicate_customers", r.pop("result"), r)


def apply_office_saves(spark, snapshot, out=None):
    """Admins' saves and deletions of branches, staff, currencies and stores."""
    s = Snapshot(spark, snapshot)
    r = office.apply_office_saves(s.office_log, {name: s[name] for name in office.TABLES})
    return _finish(spark, out, "apply_office_saves", r.pop("result"), r)


# --- legacy migration -------------------------------------------------------

def flatten_customer_documents(spark, snapshot, out=None):
    """Legacy customer documents flattened into customer and order rows."""
    s = Snapshot(spark, snapshot)
    r = legacy.flatten_customer_documents(s.change_log)
    result = r["customers"].select("phone", "name", "email", "country", "address", "status", "balance", "payload")
    return _finish(spark, out, "flatten_customer_documents", result, {"orders": r["orders"]})


def import_directory_documents(spark, snapshot, out=None):
    """Legacy staff, branch and settlement lists loaded into their tables by natural keys."""
    s = Snapshot(spark, snapshot)
    tables = legacy.load_directory(legacy.directory_rows(s.change_log), s.staff, s.branches, s.settlement_reports)
    return _finish(spark, out, "import_directory_documents", legacy.import_directory_documents(s.change_log), tables)


def consolidate_legacy_records(spark, snapshot, out=None):
    """Duplicate legacy customer documents collapsed per phone."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "consolidate_legacy_records", legacy.consolidate_legacy_records(s.change_log))


def rekey_legacy_orders(spark, snapshot, out=None):
    """Unique keys for legacy order ids shared by several customers."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "rekey_legacy_orders", legacy.rekey_legacy_orders(s.change_log))


def merge_legacy_customers(spark, snapshot, out=None):
    """Legacy customers upserted on raw phone with a shallow payload merge."""
    s = Snapshot(spark, snapshot)
    docs = legacy.customer_docs(s.change_log)
    r = legacy.merge_legacy_customers(s.customers, legacy.flatten_customers(docs))
    return _finish(spark, out, "merge_legacy_customers", r["result"], {"customers": r["customers"]})


def merge_legacy_orders(spark, snapshot, out=None):
    """Legacy orders upserted on legacy id for customers found by exact phone."""
    s = Snapshot(spark, snapshot)
    r = legacy.merge_legacy_orders(s.shop_orders, s.customers, legacy.incoming_orders(legacy.customer_docs(s.change_log)))
    return _finish(spark, out, "merge_legacy_orders", r["result"], {"shop_orders": r["shop_orders"], "dropped": r["dropped"]})


def reconcile_load(spark, snapshot, out=None):
    """Legacy keys missing after a load, and phones stored in another format."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "reconcile_load", legacy.reconcile_load(s.change_log, s.customers, s.shop_orders))


def legacy_import(spark, snapshot, out=None):
    """Whole legacy migration with insert, update and skip counts."""
    s = Snapshot(spark, snapshot)
    r = legacy.legacy_import(s.change_log, s.customers, s.shop_orders)
    if not out:
        return r["result"]
    write_outputs(spark, out, {"customers": r["customers"], "shop_orders": r["shop_orders"]})
    imported = Snapshot(spark, out)
    report = legacy.reconcile_load(s.change_log, imported.customers, imported.shop_orders)
    write_outputs(spark, f"{out.rstrip('/')}/_report", {"legacy_import": r["result"], "reconcile_load": report})
    return spark.read.parquet(table_path(f"{out.rstrip('/')}/_report", "legacy_import"))


def nest_customer_documents(spark, snapshot, out=None):
    """One nested document per customer with its orders oldest first."""
    s = Snapshot(spark, snapshot)
    r = legacy.nest_customer_documents(s.customers, s.shop_orders)
    if out:
        r["documents"].write.mode("errorifexists").json(f"{out.rstrip('/')}/customer_documents.json")
    return _finish(spark, out, "nest_customer_documents", r["result"])


def export_directory_documents(spark, snapshot, out=None):
    """Employee, courier, branch and settlement documents without secrets."""
    s = Snapshot(spark, snapshot)
    if out:
        legacy.export_documents_json(s.staff, s.branches, s.settlement_reports).write.mode("errorifexists").json(
            f"{out.rstrip('/')}/directory_documents.json")
    return _finish(spark, out, "export_directory_documents",
                   legacy.export_directory_documents(s.staff, s.branches, s.settlement_reports))


# --- snapshots and quality --------------------------------------------------

def snapshot_load(spark, snapshot, out=None):
    """Typed load of every table with bad-row counts."""
    r = quality.snapshot_load(spark, snapshot)
    if out:
        write_outputs(spark, f"{out.rstrip('/')}/_quarantine", r["quarantine"])
    return _finish(spark, out, "snapshot_load", r["result"])


WRITTEN_TABLES = ("customers", "shop_orders", "staff", "branches", "settlement_reports", "products", "carts",
                  "cart_items", "messages", "rewards", "portal_sessions")


def snapshot_write(spark, snapshot, out=None):
    """Write and publish every listed table and count the rows of its parts; without
    ``out``, the new snapshot goes to the shared folder for intermediate data."""
    s = Snapshot(spark, snapshot)
    tables = {name: s[name] for name in WRITTEN_TABLES}
    return quality.snapshot_write(spark, tables, out or f"{checkpoint_dir(spark)}/snapshot-{uuid.uuid4().hex}")


def snapshot_diff(spark, snapshot, out=None):
    """Orders whose display signature changes when status updates apply."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "snapshot_diff", quality.snapshot_diff(s.shop_orders, s.change_log))


def change_feed_audit(spark, snapshot, out=None):
    """Delivery count and lateness per change-log call."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "change_feed_audit", quality.change_feed_audit(s.change_log))


def ordered_listing(spark, snapshot, out=None):
    """Newest-first position of every row in the back-office listings."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "ordered_listing", quality.ordered_listing({n: s[n] for n in quality.LISTED_TABLES}))


def audit_constraints(spark, snapshot, out=None):
    """Every violated not-null, check, unique and foreign-key rule."""
    s = Snapshot(spark, snapshot)
    names = ("customers", "shop_orders", "staff", "branches", "settlement_reports", "products", "carts", "cart_items",
             "messages", "rewards", "portal_sessions")
    return _finish(spark, out, "audit_constraints", quality.audit_constraints({n: s[n] for n in names}))


def scoped_extract(spark, snapshot, out=None):
    """Rows each viewer may read under the row policies."""
    s = Snapshot(spark, snapshot)
    names = quality.STAFF_TABLES + ("carts", "cart_items")
    return _finish(spark, out, "scoped_extract", quality.scoped_extract({n: s[n] for n in names}),
                   {"staff_viewers": quality.staff_viewers(s.staff)})


def ledger_refresh(spark, snapshot, out=None):
    """Apply collection calls, then report both ledgers from the updated orders."""
    s = Snapshot(spark, snapshot)
    updated = changes.apply_collections(s.shop_orders, s.change_log)["shop_orders"]
    if not out:
        return orders.branch_ledger(updated, s.branches)
    write_outputs(spark, out, {"shop_orders": updated})
    fresh = Snapshot(spark, out)
    report = f"{out.rstrip('/')}/_ledgers"
    write_outputs(spark, report, {
        "branch_ledger": orders.branch_ledger(fresh.shop_orders, s.branches),
        "courier_ledger": orders.courier_ledger(fresh.shop_orders, s.staff, s.settlement_reports),
    })
    return spark.read.parquet(table_path(report, "branch_ledger"))


# --- management reports -------------------------------------------------------

def repeat_customers(spark, snapshot, out=None):
    """Customers whose orders span several months."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "repeat_customers", reports.repeat_customers(s.customers, s.shop_orders))


def monthly_sales(spark, snapshot, out=None):
    """Orders and value per month and currency, for each branch and over all."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "monthly_sales", reports.monthly_sales(s.shop_orders))


def uncollected_cash_aging(spark, snapshot, out=None, as_of: str = reports.DEFAULT_AS_OF):
    """Uncollected order value per branch and courier by age."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "uncollected_cash_aging", reports.uncollected_cash_aging(s.shop_orders, s.branches, as_of))


def courier_day_ledger(spark, snapshot, out=None):
    """Per courier and day: orders handed over, cash collected and money settled."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "courier_day_ledger",
                   reports.courier_day_ledger(s.shop_orders, s.staff, s.settlement_reports, s.change_log))


def order_count_comparison(spark, snapshot, out=None):
    """Each customer's order counts under the rules in use, and where they differ."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "order_count_comparison", reports.order_count_comparison(s.customers, s.shop_orders))


def reply_times(spark, snapshot, out=None):
    """The first back-office reply after each customer message."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "reply_times", reports.reply_times(s.messages))


def bought_together(spark, snapshot, out=None):
    """Product pairs in the same ordered carts."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "bought_together", reports.bought_together(s.carts, s.cart_items))


def suggested_products(spark, snapshot, out=None):
    """Ten products per customer that most often go with what it has ordered."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "suggested_products", reports.suggested_products(s.carts, s.cart_items, s.products))


def checkout_check(spark, snapshot, out=None):
    """Lines of active carts with wrong prices, withdrawn products or too little stock marked."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "checkout_check", reports.checkout_check(s.carts, s.cart_items, s.products))


def delivery_times(spark, snapshot, out=None):
    """Time from placing to hand-over per branch and courier."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "delivery_times", reports.delivery_times(s.shop_orders, s.change_log))


def cash_reversals(spark, snapshot, out=None):
    """Cash booked as collected and later taken back, and by whom."""
    s = Snapshot(spark, snapshot)
    return _finish(spark, out, "cash_reversals", reports.cash_reversals(s.shop_orders, s.change_log))


# --- streams ------------------------------------------------------------------

def stream_cart_state(spark, snapshot, out=None):
    """Streaming cart state; ``out`` keeps checkpoint and state so a restart resumes."""
    return streams.stream_cart_state(spark, snapshot, out)


def stream_order_changes(spark, snapshot, out=None):
    """Streaming order-change job; resumes from ``out``."""
    return streams.stream_order_changes(spark, snapshot, out)


def stream_ledgers(spark, snapshot, out=None):
    """Streaming ledgers refreshed per batch; resumes from ``out``."""
    return streams.stream_ledgers(spark, snapshot, out)


def stream_signups(spark, snapshot, out=None):
    """Streaming signup linking in seq order; resumes from ``out``."""
    return streams.stream_signups(spark, snapshot, out)


def stream_document_sync(spark, snapshot, out=None):
    """Streaming document write-behind; resumes from ``out``."""
    return streams.stream_document_sync(spark, snapshot, out)
