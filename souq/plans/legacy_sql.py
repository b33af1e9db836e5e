"""Reference SQL (DuckDB dialect) for the legacy document jobs."""

from souq.plans.identity_sql import ATTRIBUTE_ORDERS_BEST_SQL
from souq.plans.orders_sql import WS, js_trim, truthy


def _t(doc: str, key: str) -> tuple[str, str]:
    return f"json_type({doc}, '$.{key}')", f"json_extract_string({doc}, '$.{key}')"


def _first_truthy(doc: str, *keys: str) -> str:
    parts = [f"CASE WHEN {truthy(*_t(doc, k))} THEN {_t(doc, k)[1]} END" for k in keys]
    return f"coalesce({', '.join(parts)})"


CUSTOMER_DOCS_CTE = f"""
w AS (
  SELECT DISTINCT seq, args FROM change_log
  WHERE kind = 'doc_write' AND json_extract_string(args, '$.key') = 'adminCustomersList'
    AND json_type(args, '$.value') = 'ARRAY'
),
d AS (
  SELECT seq, generate_subscripts(json_extract(args, '$.value[*]'), 1) AS pos,
         unnest(json_extract(args, '$.value[*]')) AS item
  FROM w
),
docs AS (
  SELECT seq, pos, item,
    coalesce(regexp_replace({_first_truthy('item', 'phone', 'mobile')}, '{WS}+', '', 'g'), '') AS phone
  FROM d
)"""

REKEY_LEGACY_ORDERS_SQL = f"""
WITH {CUSTOMER_DOCS_CTE},
o AS (
  SELECT phone, unnest(json_extract(item, '$.orders[*]')) AS o FROM docs
  WHERE phone <> '' AND json_type(item, '$.orders') = 'ARRAY'
),
orig AS (
  SELECT DISTINCT phone, {_first_truthy('o', 'legacyId', 'id', 'orderId')} AS original FROM o
),
b AS (SELECT phone, original, regexp_replace(original, '^#', '') AS base FROM orig WHERE original IS NOT NULL),
c AS (SELECT base, count(DISTINCT phone) AS n FROM b GROUP BY base)
SELECT b.original, b.phone, CASE WHEN c.n > 1 THEN b.base || '-' || b.phone ELSE b.base END AS new_legacy_id
FROM b JOIN c ON c.base = b.base
"""

CONSOLIDATE_LEGACY_RECORDS_SQL = f"""
WITH {CUSTOMER_DOCS_CTE},
v AS (
  SELECT phone, seq, pos,
    {js_trim("coalesce(" + _first_truthy('item', 'name', 'full_name') + ", '')")} AS n,
    {js_trim("coalesce(" + _first_truthy('item', 'address') + ", '')")} AS a,
    CASE WHEN json_type(item, '$.orders') = 'ARRAY' THEN json_array_length(item, '$.orders') ELSE 0 END AS k
  FROM docs WHERE phone <> ''
)
SELECT phone, count(*) AS documents,
  coalesce(arg_min(n, (seq, pos)) FILTER (WHERE n <> ''), '') AS name,
  coalesce(arg_min(a, (seq, pos)) FILTER (WHERE a <> ''), '') AS address,
  coalesce(list_sort(list_distinct(list(n) FILTER (WHERE n <> ''))), []::VARCHAR[]) AS legacy_names,
  coalesce(list_sort(list_distinct(list(a) FILTER (WHERE a <> ''))), []::VARCHAR[]) AS legacy_addresses,
  CAST(sum(k) AS BIGINT) AS orders
FROM v GROUP BY phone
"""

IMPORT_DIRECTORY_DOCUMENTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT seq, args, json_extract_string(args, '$.key') AS k FROM change_log
  WHERE kind = 'doc_write' AND json_type(args, '$.value') = 'ARRAY'
    AND json_extract_string(args, '$.key') IN ('employeesList', 'deliveryList', 'branchList', 'branchSettlementReports')
),
d AS (
  SELECT seq, k, generate_subscripts(json_extract(args, '$.value[*]'), 1) AS pos,
         unnest(json_extract(args, '$.value[*]')) AS item
  FROM w
),
e AS (
  SELECT seq, pos, item,
    CASE WHEN k IN ('employeesList', 'deliveryList') THEN 'staff' WHEN k = 'branchList' THEN 'branch'
         ELSE 'settlement' END AS kind,
    CASE k WHEN 'employeesList' THEN 'employee' WHEN 'deliveryList' THEN 'delivery' END AS role,
    coalesce(regexp_replace({_first_truthy('item', 'phone', 'mobile')}, '{WS}+', '', 'g'), '') AS ph,
    {js_trim(_first_truthy('item', 'name', 'branchName'))} AS bname,
    {_first_truthy('item', 'id', 'reportId')} AS sid
  FROM d
),
n AS (
  SELECT *, sum(CASE WHEN kind = 'settlement' AND sid IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY seq ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS idless
  FROM e
),
r AS (
  SELECT seq, pos, kind,
    CASE WHEN kind = 'staff' THEN CASE WHEN ph <> '' THEN role || ':' || ph END
         WHEN kind = 'branch' THEN nullif(bname, '')
         ELSE coalesce(sid, 'report-' || CAST(idless AS VARCHAR)) END AS natural_key,
    CASE WHEN kind = 'branch' THEN bname ELSE coalesce(json_extract_string(item, '$.name'), '') END AS name,
    coalesce({_first_truthy('item', 'status')}, 'active') AS status,
    CASE WHEN kind = 'settlement' THEN coalesce({_first_truthy('item', 'type')}, 'branch') END AS report_type
  FROM n
)
SELECT kind, natural_key, arg_max(name, (seq, pos)) AS name, arg_max(status, (seq, pos)) AS status,
       arg_max_null(report_type, (seq, pos)) AS report_type
FROM r WHERE natural_key IS NOT NULL GROUP BY kind, natural_key
"""


def _doc_keys(typed: list[str]) -> str:
    extra = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN ['{c}'] ELSE []::VARCHAR[] END" for c in typed)
    return (f"list_sort(list_distinct(list_concat(list_filter(coalesce(json_keys(payload), []::VARCHAR[]), "
            f"lambda k: k NOT IN ('password', 'temporary_password')), {extra})))")


EXPORT_DIRECTORY_DOCUMENTS_SQL = f"""
SELECT role AS kind, id, coalesce(name, json_extract_string(payload, '$.name')) AS name,
       coalesce(phone, json_extract_string(payload, '$.phone')) AS phone,
       {_doc_keys(['name', 'phone', 'status', 'role'])} AS keys
FROM staff WHERE role IN ('employee', 'delivery')
UNION ALL
SELECT 'branch', id, coalesce(name, json_extract_string(payload, '$.name')),
       coalesce(phone, json_extract_string(payload, '$.phone')), {_doc_keys(['name', 'phone', 'status'])}
FROM branches
UNION ALL
SELECT 'settlement', id, json_extract_string(payload, '$.name'), json_extract_string(payload, '$.phone'),
       {_doc_keys(['report_type', 'legacy_id'])}
FROM settlement_reports
"""

NEST_CUSTOMER_DOCUMENTS_SQL = f"""
WITH best AS ({ATTRIBUTE_ORDERS_BEST_SQL}),
l AS (
  SELECT b.customer_id, list(b.order_id ORDER BY o.created_at, b.order_id) AS order_ids, count(*) AS n
  FROM best b JOIN shop_orders o ON o.id = b.order_id WHERE b.customer_id IS NOT NULL GROUP BY 1
)
SELECT c.id AS customer_id, c.phone, c.name, coalesce(l.order_ids, []::VARCHAR[]) AS order_ids,
       CAST(coalesce(l.n, 0) AS BIGINT) AS order_count
FROM customers c LEFT JOIN l ON l.customer_id = c.id
"""

RECONCILE_LOAD_SQL = f"""
WITH {CUSTOMER_DOCS_CTE},
phones AS (SELECT DISTINCT phone FROM docs WHERE phone <> ''),
oldest AS (
  SELECT regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS dd, arg_min(id, (created_at, id)) AS cid
  FROM customers GROUP BY 1
),
customer_checks AS (
  SELECT CASE WHEN o.cid IS NULL THEN 'customer_missing' ELSE 'phone_differs' END AS check_name,
         p.phone AS expected_key, o.cid AS customer_id
  FROM phones p LEFT JOIN oldest o ON o.dd = regexp_replace(p.phone, '[^0-9]', '', 'g')
  WHERE p.phone NOT IN (SELECT phone FROM customers WHERE phone IS NOT NULL)
),
nested AS (
  SELECT phone, generate_subscripts(json_extract(item, '$.orders[*]'), 1) - 1 AS opos,
         unnest(json_extract(item, '$.orders[*]')) AS o
  FROM docs WHERE phone <> '' AND json_type(item, '$.orders') = 'ARRAY'
),
keyed AS (
  SELECT phone, opos, {_first_truthy('o', 'legacyId', 'id', 'orderId')} AS original FROM nested
),
based AS (SELECT *, regexp_replace(original, '^#', '') AS base FROM keyed),
shared AS (SELECT base, count(DISTINCT phone) AS n FROM based WHERE original IS NOT NULL GROUP BY base),
ids AS (
  SELECT DISTINCT CASE WHEN b.original IS NULL THEN b.phone || '-' || CAST(b.opos AS VARCHAR)
                       WHEN s.n > 1 THEN b.base || '-' || b.phone ELSE b.base END AS legacy_id
  FROM based b LEFT JOIN shared s ON s.base = b.base
)
SELECT check_name, expected_key, customer_id FROM customer_checks
UNION ALL
SELECT 'order_missing', legacy_id, CAST(NULL AS VARCHAR) FROM ids
WHERE legacy_id NOT IN (SELECT legacy_id FROM shop_orders WHERE legacy_id IS NOT NULL)
"""

MERGE_LEGACY_ORDERS_SQL = f"""
WITH {CUSTOMER_DOCS_CTE},
nested AS (
  SELECT seq, pos, phone, generate_subscripts(json_extract(item, '$.orders[*]'), 1) - 1 AS opos,
         unnest(json_extract(item, '$.orders[*]')) AS o
  FROM docs WHERE phone <> '' AND json_type(item, '$.orders') = 'ARRAY'
),
keyed AS (
  SELECT seq, pos, opos, phone, {_first_truthy('o', 'legacyId', 'id', 'orderId')} AS original,
         coalesce({_first_truthy('o', 'status')}, 'new') AS status
  FROM nested
),
based AS (SELECT *, regexp_replace(original, '^#', '') AS base FROM keyed),
shared AS (SELECT base, count(DISTINCT phone) AS n FROM based WHERE original IS NOT NULL GROUP BY base),
ids AS (
  SELECT b.*, CASE WHEN b.original IS NULL THEN b.phone || '-' || CAST(b.opos AS VARCHAR)
                   WHEN s.n > 1 THEN b.base || '-' || b.phone ELSE b.base END AS legacy_id
  FROM based b LEFT JOIN shared s ON s.base = b.base
),
last AS (
  SELECT legacy_id, arg_max(phone, (seq, pos, opos)) AS phone, arg_max(status, (seq, pos, opos)) AS status
  FROM ids GROUP BY legacy_id
),
owner AS (SELECT phone, arg_min(id, (created_at, id)) AS cid FROM customers GROUP BY phone)
SELECT l.legacy_id,
  CASE WHEN l.legacy_id IN (SELECT legacy_id FROM shop_orders WHERE legacy_id IS NOT NULL) THEN 'updated'
       ELSE 'inserted' END AS outcome,
  o.cid AS customer_id, l.status
FROM last l JOIN owner o ON o.phone = l.phone
"""
