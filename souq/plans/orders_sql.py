"""Reference SQL (DuckDB dialect) for the order reports.

Each constant states what one job returns, over tables registered as views
under their stored names.  Tests run the constant and the Spark job over the
same tables and compare the rows.  JSON truthiness, trimming and amount
parsing are spelled out with DuckDB's JSON and regex functions.
"""

# Surrounding whitespace as a browser's trim() sees it.
WS = r"[\s\x0B\p{Z}\x{FEFF}]"


def js_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def truthy(t: str, s: str) -> str:
    """JavaScript truthiness from a json_type and json_extract_string pair."""
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN false WHEN {t} = 'BOOLEAN' THEN {s} = 'true' "
        f"WHEN {t} = 'VARCHAR' THEN {s} <> '' WHEN {t} IN ('OBJECT', 'ARRAY') THEN true "
        f"ELSE coalesce(TRY_CAST({s} AS DOUBLE) <> 0, false) END)"
    )


def digits(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"


ORDER_FACTS_CTE = f"""
facts_raw AS (
  SELECT id, legacy_id, customer_id, customer_phone, status, created_at, payload,
    json_type(payload, '$.numericPrice') AS np_t, json_extract_string(payload, '$.numericPrice') AS np_s,
    json_type(payload, '$.price') AS pr_t, json_extract_string(payload, '$.price') AS pr_s,
    json_type(payload, '$.currency') AS cu_t, json_extract_string(payload, '$.currency') AS cu_s,
    json_type(payload, '$.id') AS pid_t, json_extract_string(payload, '$.id') AS pid_s,
    json_extract_string(payload, '$.assignedBranch') AS br_s,
    json_extract_string(payload, '$.assignedDelivery') AS co_s,
    json_type(payload, '$.isSettled') AS st_t, json_extract_string(payload, '$.isSettled') AS st_s,
    json_extract_string(payload, '$.branchFinancialStatus') AS fs_s
  FROM shop_orders
),
facts_num AS (
  SELECT *,
    (np_t IS NOT NULL AND np_t <> 'NULL') AS np_present,
    CASE WHEN np_t = 'VARCHAR' THEN TRY_CAST({js_trim('np_s')} AS DECIMAL(38,10))
         WHEN np_t NOT IN ('VARCHAR', 'BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN TRY_CAST(np_s AS DECIMAL(38,10))
    END AS np_num,
    TRY_CAST(regexp_replace(coalesce(pr_s, ''), '[^0-9.]', '', 'g') AS DECIMAL(38,10)) AS pr_num,
    CASE WHEN {truthy('pr_t', 'pr_s')} THEN pr_s
         WHEN np_t IS NOT NULL AND np_t <> 'NULL'
           THEN coalesce(CASE WHEN {truthy('cu_t', 'cu_s')} THEN cu_s END, '$') || np_s
         ELSE '$0.00' END AS shown_price
  FROM facts_raw
),
order_facts AS (
  SELECT id AS order_id,
    CAST(round(CASE WHEN np_present THEN coalesce(np_num, 0) ELSE coalesce(pr_num, 0) END, 2) AS DECIMAL(18,2)) AS amount,
    coalesce((np_present AND np_num IS NULL AND {js_trim('np_s')} <> '')
      OR (NOT np_present AND pr_t IS NOT NULL AND pr_t <> 'NULL' AND {js_trim('pr_s')} <> '' AND pr_num IS NULL), false)
      AS amount_bad,
    CAST(round(coalesce(TRY_CAST(regexp_extract(regexp_replace(shown_price, '[^0-9.]', '', 'g'),
      '^([0-9]+(\\.[0-9]+)?|\\.[0-9]+)', 1) AS DECIMAL(38,10)), 0), 2) AS DECIMAL(18,2)) AS statement_amount,
    {js_trim("CASE WHEN " + truthy('pid_t', 'pid_s') + " THEN pid_s WHEN coalesce(legacy_id, '') <> '' THEN legacy_id ELSE id END")} AS label,
    coalesce({js_trim('br_s')}, '') AS branch,
    coalesce({js_trim('co_s')}, '') AS courier,
    {truthy('st_t', 'st_s')} AS settled,
    {truthy('st_t', 'st_s')} OR coalesce(fs_s = 'تم التوريد للخزينة', false) AS collected,
    status, customer_id, customer_phone, created_at
  FROM facts_num
)"""

ORDER_FACTS_SQL = f"""
WITH {ORDER_FACTS_CTE}
SELECT order_id, amount, amount_bad, statement_amount, label, branch, courier, settled, collected FROM order_facts
"""

BRANCH_LEDGER_SQL = f"""
WITH {ORDER_FACTS_CTE},
totals AS (
  SELECT branch, count(*) AS shipments, sum(amount) AS total,
         sum(CASE WHEN collected THEN amount ELSE 0 END) AS collected
  FROM order_facts GROUP BY branch
)
SELECT b.name AS branch, b.phone,
       CAST(coalesce(t.shipments, 0) AS BIGINT) AS shipments,
       CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(t.collected, 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(t.total, 0) - coalesce(t.collected, 0) AS DECIMAL(18,2)) AS remaining
FROM branches b LEFT JOIN totals t ON t.branch = b.name
"""

COURIER_LEDGER_SQL = f"""
WITH {ORDER_FACTS_CTE},
open AS (
  SELECT courier, count(*) AS n, sum(amount) AS total FROM order_facts WHERE NOT settled GROUP BY courier
),
settled AS (
  SELECT json_extract_string(payload, '$.deliveryName') AS name,
         sum(coalesce(CASE json_type(payload, '$.amount')
               WHEN 'VARCHAR' THEN TRY_CAST({js_trim("json_extract_string(payload, '$.amount')")} AS DECIMAL(38,10))
               WHEN 'BOOLEAN' THEN NULL WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
               ELSE TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38,10)) END, 0)) AS amount
  FROM settlement_reports GROUP BY 1
)
SELECT s.id AS staff_id, s.name AS courier, s.phone,
       CAST(coalesce(o.n, 0) AS BIGINT) AS open_shipments,
       CAST(coalesce(o.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(round(coalesce(st.amount, 0), 2) AS DECIMAL(18,2)) AS settled,
       CAST(coalesce(o.total, 0) AS DECIMAL(18,2)) AS remaining
FROM staff s LEFT JOIN open o ON o.courier = s.name LEFT JOIN settled st ON st.name = s.name
WHERE s.role = 'delivery'
"""

CLASSIFY_STATUSES_SQL = f"""
SELECT status, count(*) AS orders,
  lower(status) IN ('delivered', 'completed', 'تم التسليم', 'مكتمل') OR contains(lower(status), 'تسليم') AS portal,
  lower({js_trim('status')}) IN ('delivered', 'completed', 'مكتمل', 'تم التسليم') AS admin,
  status IN ('تم التسليم', 'تم التوصيل') AS arabic_exact,
  contains(status, 'تم التسليم') OR contains(status, 'تم التوصيل') AS arabic_contains,
  CASE WHEN contains(status, 'تسليم') OR contains(status, 'توصيل') THEN 'delivered'
       WHEN contains(status, 'ملغي') OR contains(status, 'رفض') THEN 'cancelled'
       WHEN contains(status, 'شحن') OR contains(status, 'توزيع') OR contains(status, 'مخزن') THEN 'in_transit'
       ELSE 'other' END AS status_class
FROM shop_orders GROUP BY status
"""

BRANCH_ORDER_DETAIL_SQL = f"""
WITH {ORDER_FACTS_CTE}
SELECT b.name AS branch, f.order_id, f.label,
  coalesce({js_trim("CASE WHEN coalesce(c.name, '') <> '' THEN c.name ELSE nullif(json_extract_string(o.payload, '$.customerName'), '') END")}, '') AS customer_name,
  coalesce({js_trim("CASE WHEN coalesce(c.phone, '') <> '' THEN c.phone ELSE nullif(f.customer_phone, '') END")}, '') AS customer_phone,
  f.amount, f.status, f.collected
FROM order_facts f JOIN branches b ON b.name = f.branch
JOIN shop_orders o ON o.id = f.order_id
LEFT JOIN customers c ON c.id = f.customer_id
"""

WORK_QUEUES_SQL = f"""
WITH {ORDER_FACTS_CTE},
actors AS (
  SELECT role, id, CASE WHEN coalesce(name, '') <> '' THEN name ELSE phone END AS aname
  FROM staff WHERE role IN ('branch', 'delivery')
)
SELECT a.role, a.id AS staff_id, f.order_id FROM order_facts f JOIN actors a ON a.role = 'branch' AND a.aname = f.branch
UNION ALL
SELECT a.role, a.id, f.order_id FROM order_facts f JOIN actors a ON a.role = 'delivery' AND a.aname = f.courier
UNION ALL
SELECT 'employee', NULL, order_id FROM order_facts
"""

STAFF_ROSTER_SQL = """
SELECT id AS staff_id, name, phone, status, coalesce(json_extract_string(payload, '$.address'), '') AS address, created_at
FROM staff WHERE role = 'delivery'
"""

COURIER_OPEN_ORDERS_SQL = f"""
WITH {ORDER_FACTS_CTE}
SELECT s.id AS staff_id, s.name AS courier, f.order_id, f.label,
  coalesce({js_trim("CASE WHEN coalesce(c.name, '') <> '' THEN c.name ELSE nullif(json_extract_string(o.payload, '$.customerName'), '') END")}, '') AS customer_name,
  coalesce({js_trim("CASE WHEN coalesce(c.phone, '') <> '' THEN c.phone ELSE nullif(f.customer_phone, '') END")}, '') AS customer_phone,
  f.amount, f.status, CASE WHEN f.branch = '' THEN '---' ELSE f.branch END AS branch
FROM order_facts f JOIN staff s ON s.role = 'delivery' AND s.name = f.courier AND NOT f.settled
JOIN shop_orders o ON o.id = f.order_id
LEFT JOIN customers c ON c.id = f.customer_id
"""

ORDER_REGISTER_SQL = f"""
WITH {ORDER_FACTS_CTE}
SELECT f.order_id, f.customer_id, f.label,
  coalesce({js_trim("coalesce(nullif(c.name, ''), nullif(json_extract_string(o.payload, '$.customerName'), ''))")}, '') AS name,
  coalesce({js_trim("coalesce(nullif(c.phone, ''), nullif(o.customer_phone, ''))")}, '') AS phone,
  coalesce({js_trim("coalesce(nullif(c.address, ''), nullif(json_extract_string(o.payload, '$.address'), ''))")}, '') AS address,
  coalesce({js_trim("coalesce(nullif(json_extract_string(o.payload, '$.details'), ''), nullif(json_extract_string(o.payload, '$.productName'), ''), nullif(json_extract_string(o.payload, '$.notes'), ''))")}, '') AS details,
  f.amount, f.branch, f.courier, o.status, o.created_at
FROM order_facts f JOIN shop_orders o ON o.id = f.order_id
LEFT JOIN customers c ON c.id = o.customer_id
"""

COURIER_CASH_POSITION_SQL = f"""
WITH ledger AS ({COURIER_LEDGER_SQL})
SELECT staff_id, courier, phone, open_shipments, total AS open_value, settled,
       CAST(total - settled AS DECIMAL(18,2)) AS cash_position
FROM ledger
"""

BRANCH_COLLECTION_DAYS_SQL = f"""
WITH {ORDER_FACTS_CTE},
d AS (
  SELECT f.branch, f.amount,
    CAST(TRY_CAST(json_extract_string(o.payload, '$.branchCollectDate') AS TIMESTAMPTZ) AS DATE) AS day
  FROM order_facts f JOIN shop_orders o ON o.id = f.order_id
  WHERE f.collected
)
SELECT branch, day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM d WHERE day IS NOT NULL AND branch IN (SELECT name FROM branches)
GROUP BY branch, day
"""

LEDGER_REFRESH_SQL = f"""
WITH {ORDER_FACTS_CTE},
ch AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'collection'),
c AS (
  SELECT json_extract_string(args, '$.order_id') AS order_id, seq,
    CASE WHEN json_type(args, '$.collected') = 'BOOLEAN' THEN json_extract_string(args, '$.collected') = 'true' END
      AS collected
  FROM ch
),
l AS (SELECT order_id, arg_max_null(collected, seq) AS collected FROM c
      WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY 1),
f AS (
  SELECT o.branch, o.amount,
    CASE WHEN l.order_id IS NOT NULL THEN coalesce(l.collected, false) ELSE o.collected END AS collected
  FROM order_facts o LEFT JOIN l ON l.order_id = o.order_id
),
totals AS (
  SELECT branch, count(*) AS shipments, sum(amount) AS total,
         sum(CASE WHEN collected THEN amount ELSE 0 END) AS collected
  FROM f GROUP BY branch
)
SELECT b.name AS branch, b.phone,
       CAST(coalesce(t.shipments, 0) AS BIGINT) AS shipments,
       CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(t.collected, 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(t.total, 0) - coalesce(t.collected, 0) AS DECIMAL(18,2)) AS remaining
FROM branches b LEFT JOIN totals t ON t.branch = b.name
"""
