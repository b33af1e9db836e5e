"""Reference SQL (DuckDB dialect) for the customer views."""

from souq.plans.identity_sql import ATTRIBUTE_ORDERS_GUARDED_SQL, ATTRIBUTE_ORDERS_PORTAL_SQL, ATTRIBUTE_ORDERS_RAW_SQL
from souq.plans.orders_sql import ORDER_FACTS_CTE, js_trim, truthy

CUSTOMER_ORDER_COUNTS_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_GUARDED_SQL}),
agg AS (
  SELECT p.customer_id, count(*) AS total_orders,
    count(*) FILTER (WHERE lower({js_trim('o.status')}) IN ('delivered', 'completed', 'مكتمل', 'تم التسليم')) AS completed_orders
  FROM pairs p JOIN shop_orders o ON o.id = p.order_id GROUP BY p.customer_id
)
SELECT c.id AS customer_id, CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(a.completed_orders, 0) AS BIGINT) AS completed_orders
FROM customers c LEFT JOIN agg a ON a.customer_id = c.id
"""

LOYALTY_PROGRESS_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_PORTAL_SQL}),
agg AS (
  SELECT p.customer_id, count(*) FILTER (WHERE lower(o.status) IN ('delivered', 'completed', 'تم التسليم', 'مكتمل')
                                         OR contains(lower(o.status), 'تسليم')) AS completed
  FROM pairs p JOIN shop_orders o ON o.id = p.order_id GROUP BY p.customer_id
), n AS (
  SELECT c.id AS customer_id, CAST(coalesce(a.completed, 0) AS BIGINT) AS completed
  FROM customers c LEFT JOIN agg a ON a.customer_id = c.id
)
SELECT customer_id, completed, CAST(completed % 5 AS INTEGER) AS step,
       completed > 0 AND completed % 5 = 0 AS eligible,
       CAST(CASE WHEN completed > 0 AND completed % 5 = 0 THEN 100 ELSE 20 * (completed % 5) END AS INTEGER) AS progress
FROM n
"""

LOYALTY_ELIGIBLE_SQL = """
SELECT c.id AS customer_id, c.name, count(*) AS completed
FROM customers c JOIN shop_orders o ON o.customer_id = c.id
WHERE o.status IN ('تم التسليم', 'تم التوصيل')
GROUP BY c.id, c.name HAVING count(*) >= 5
"""

REWARD_TOTALS_SQL = """
SELECT c.id AS customer_id, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(18,2)) AS reward_total,
       count(r.id) AS reward_count
FROM customers c LEFT JOIN rewards r ON r.customer_id = c.id GROUP BY c.id
"""

RECENT_ORDERS_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_GUARDED_SQL}),
ranked AS (
  SELECT p.customer_id, o.id AS order_id, o.legacy_id, o.status,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY o.created_at DESC, o.id ASC) AS position
  FROM pairs p JOIN shop_orders o ON o.id = p.order_id
)
SELECT customer_id, CAST(position AS INTEGER) AS position, order_id,
       substr({js_trim("coalesce(nullif(legacy_id, ''), order_id)")}, 1, 18) AS label, status
FROM ranked WHERE position <= 3
"""

REDACTED_CUSTOMERS_SQL = """
SELECT id, name, phone, email, country, address, status, balance, customer_code, payload, created_at, updated_at
FROM customers
"""

EXPIRE_SESSIONS_SQL = """
SELECT token_hash, customer_id, expires_at, expires_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AS live
FROM portal_sessions WHERE expires_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

ACTIVE_CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS position, id, code, name, price, old_price, price_label,
       old_price_label, regexp_replace(image, '^/+', '') AS image, description, currency, stock_quantity
FROM products WHERE is_active
"""

CART_CONTENTS_SQL = """
SELECT k.customer_id,
  CAST(row_number() OVER (PARTITION BY k.customer_id ORDER BY i.created_at DESC, i.id) AS INTEGER) AS position,
  i.id AS item_id, p.id AS product_id, p.code, p.name, p.image, p.price_label, i.quantity, i.unit_price,
  i.color, i.size, i.weight
FROM carts k JOIN cart_items i ON i.cart_id = k.id JOIN products p ON p.id = i.product_id
WHERE k.status = 'active' AND k.customer_id IS NOT NULL
"""

ORDERED_LISTING_SQL = """
SELECT 'customers' AS table_name, id, row_number() OVER (ORDER BY created_at DESC, id) AS position, created_at FROM customers
UNION ALL SELECT 'shop_orders', id, row_number() OVER (ORDER BY created_at DESC, id), created_at FROM shop_orders
UNION ALL SELECT 'staff', id, row_number() OVER (ORDER BY created_at DESC, id), created_at FROM staff
UNION ALL SELECT 'branches', id, row_number() OVER (ORDER BY created_at DESC, id), created_at FROM branches
UNION ALL SELECT 'settlement_reports', id, row_number() OVER (ORDER BY created_at DESC, id), created_at FROM settlement_reports
"""

CHANGE_FEED_AUDIT_SQL = """
WITH calls AS (
  SELECT seq, any_value(kind) AS kind, any_value(ts) AS ts, count(*) AS deliveries FROM change_log GROUP BY seq
), prev AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM calls
)
SELECT seq, kind, ts, deliveries, coalesce(ts < prev_max, false) AS late,
  CAST(CASE WHEN ts < prev_max THEN floor((epoch_us(prev_max) - epoch_us(ts)) / 1000000) ELSE 0 END AS BIGINT)
    AS lateness_seconds
FROM prev
"""


def _num(t: str, s: str) -> str:
    """A JSON number or numeric string as a decimal, NULL otherwise."""
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST({js_trim(s)} AS DECIMAL(38,10)) "
            f"WHEN {t} IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN NULL "
            f"ELSE TRY_CAST({s} AS DECIMAL(38,10)) END)")


def _j(key: str, doc: str = "payload") -> tuple[str, str]:
    return f"json_type({doc}, '$.{key}')", f"json_extract_string({doc}, '$.{key}')"


CUSTOMER_DIRECTORY_SQL = f"""
SELECT id AS customer_id,
  coalesce(nullif(customer_code, ''), CASE WHEN {truthy(*_j('code'))} THEN {_j('code')[1]} END, '') AS code,
  name, phone,
  concat_ws(' / ', nullif(country, ''), CASE WHEN {truthy(*_j('state'))} THEN {_j('state')[1]} END) AS region,
  address,
  CAST(trunc(CASE WHEN {_j('completedOrders')[0]} IS NOT NULL AND {_j('completedOrders')[0]} <> 'NULL'
                  THEN {_num(*_j('completedOrders'))}
                  WHEN {_j('completed_orders')[0]} IS NOT NULL AND {_j('completed_orders')[0]} <> 'NULL'
                  THEN {_num(*_j('completed_orders'))}
                  ELSE 0 END) AS BIGINT) AS completed,
  CAST(trunc(CASE WHEN {truthy(*_j('usageCount'))} THEN {_num(*_j('usageCount'))} ELSE 0 END) AS BIGINT) AS usage,
  CAST(CASE WHEN json_type(payload, '$.rewardsLog') = 'ARRAY' THEN json_array_length(payload, '$.rewardsLog') ELSE 0 END
       AS INTEGER) AS reward_log,
  balance > 0 AS balance_eligible
FROM customers
"""

ACTIVITY_LOG_SQL = """
SELECT 'message' AS entry, m.id AS entry_id, m.customer_id, coalesce(nullif(c.name, ''), m.customer_id) AS customer_label,
       m.body, CAST(NULL AS DECIMAL(12,2)) AS amount, m.created_at
FROM messages m LEFT JOIN customers c ON c.id = m.customer_id
UNION ALL
SELECT 'reward', r.id, r.customer_id, coalesce(nullif(c.name, ''), r.customer_id), coalesce(r.note, ''), r.amount, r.created_at
FROM rewards r LEFT JOIN customers c ON c.id = r.customer_id
"""

CUSTOMER_STATEMENT_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_RAW_SQL}),
{ORDER_FACTS_CTE},
lines AS (
  SELECT p.customer_id, 'order' AS line_type, o.id AS order_id,
    coalesce(nullif(o.legacy_id, ''), nullif(json_extract_string(o.payload, '$.id'), ''), o.id) AS label,
    coalesce(CASE WHEN {truthy(*_j('date'))} THEN {_j('date')[1]} END,
             CASE WHEN {truthy(*_j('createdAt'))} THEN {_j('createdAt')[1]} END,
             strftime(o.created_at, '%Y-%m-%dT%H:%M:%S')
               || CASE WHEN epoch_us(o.created_at) % 1000000 <> 0
                       THEN '.' || rtrim(lpad(CAST(epoch_us(o.created_at) % 1000000 AS VARCHAR), 6, '0'), '0')
                       ELSE '' END
               || '+00:00') AS order_date,
    CASE WHEN o.status = '' THEN 'قيد المعالجة' ELSE o.status END AS status,
    f.statement_amount AS amount
  FROM pairs p JOIN shop_orders o ON o.id = p.order_id JOIN order_facts f ON f.order_id = o.id
)
SELECT customer_id, line_type, order_id, label, order_date, status,
  CASE WHEN contains(status, 'تسليم') OR contains(status, 'توصيل') THEN 'delivered'
       WHEN contains(status, 'ملغي') OR contains(status, 'رفض') THEN 'cancelled'
       WHEN contains(status, 'شحن') OR contains(status, 'توزيع') OR contains(status, 'مخزن') THEN 'in_transit'
       ELSE 'other' END AS status_class,
  amount
FROM lines
UNION ALL
SELECT customer_id, 'total', NULL, NULL, NULL, NULL, NULL, CAST(sum(amount) AS DECIMAL(18,2)) FROM lines GROUP BY customer_id
"""

CUSTOMER_VALUE_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_GUARDED_SQL}),
{ORDER_FACTS_CTE},
v AS (
  SELECT p.customer_id, f.amount,
    CASE WHEN contains(f.status, 'تسليم') OR contains(f.status, 'توصيل') THEN 'delivered'
         WHEN contains(f.status, 'ملغي') OR contains(f.status, 'رفض') THEN 'cancelled'
         WHEN contains(f.status, 'شحن') OR contains(f.status, 'توزيع') OR contains(f.status, 'مخزن') THEN 'in_transit'
         ELSE 'other' END AS cls
  FROM pairs p JOIN order_facts f ON f.order_id = p.order_id
),
agg AS (
  SELECT customer_id, count(*) AS orders, sum(amount) AS total,
    sum(amount) FILTER (WHERE cls = 'delivered') AS d, sum(amount) FILTER (WHERE cls = 'cancelled') AS c,
    sum(amount) FILTER (WHERE cls = 'in_transit') AS t, sum(amount) FILTER (WHERE cls = 'other') AS o
  FROM v GROUP BY customer_id
)
SELECT c.id AS customer_id, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(a.total, 0) AS DECIMAL(18,2)) AS value_total,
  CAST(coalesce(a.d, 0) AS DECIMAL(18,2)) AS value_delivered,
  CAST(coalesce(a.c, 0) AS DECIMAL(18,2)) AS value_cancelled,
  CAST(coalesce(a.t, 0) AS DECIMAL(18,2)) AS value_in_transit,
  CAST(coalesce(a.o, 0) AS DECIMAL(18,2)) AS value_other
FROM customers c LEFT JOIN agg a ON a.customer_id = c.id
"""

CUSTOMER_360_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_PORTAL_SQL}),
o AS (
  SELECT p.customer_id, list(p.order_id ORDER BY s.created_at DESC, p.order_id) AS order_ids
  FROM pairs p JOIN shop_orders s ON s.id = p.order_id GROUP BY 1
),
m AS (SELECT customer_id, list(id ORDER BY created_at, id) AS message_ids FROM messages GROUP BY 1),
r AS (SELECT customer_id, list(id ORDER BY created_at DESC, id) AS reward_ids FROM rewards GROUP BY 1)
SELECT c.id AS customer_id, c.name, c.phone, c.address, c.customer_code,
  coalesce(o.order_ids, []::VARCHAR[]) AS order_ids, coalesce(m.message_ids, []::VARCHAR[]) AS message_ids,
  coalesce(r.reward_ids, []::VARCHAR[]) AS reward_ids
FROM customers c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN m ON m.customer_id = c.id
LEFT JOIN r ON r.customer_id = c.id
WHERE c.status = 'active'
"""

PORTAL_DOCUMENTS_SQL = f"""
WITH pairs AS ({ATTRIBUTE_ORDERS_PORTAL_SQL}),
o AS (
  SELECT p.customer_id, count(*) AS orders,
    count(*) FILTER (WHERE lower(s.status) IN ('delivered', 'completed', 'تم التسليم', 'مكتمل')
                     OR contains(lower(s.status), 'تسليم')) AS completed
  FROM pairs p JOIN shop_orders s ON s.id = p.order_id GROUP BY 1
),
m AS (SELECT customer_id, count(*) AS messages, count(*) FILTER (WHERE sender <> 'customer') AS staff_messages
      FROM messages GROUP BY 1),
r AS (SELECT customer_id, sum(amount) AS reward_total FROM rewards GROUP BY 1),
base AS (
  SELECT c.id AS customer_id,
    coalesce(nullif(c.customer_code, ''), CASE WHEN {truthy(*_j('code', 'c.payload'))} THEN {_j('code', 'c.payload')[1]} END, '') AS code,
    CASE WHEN json_type(c.payload, '$.notifications') = 'ARRAY' THEN json_array_length(c.payload, '$.notifications')
         ELSE 0 END AS notes,
    CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.completed, 0) AS BIGINT) AS completed,
    CAST(coalesce(r.reward_total, 0) AS DECIMAL(18,2)) AS reward_total,
    CAST(coalesce(m.messages, 0) AS BIGINT) AS messages, coalesce(m.staff_messages, 0) AS staff_messages
  FROM customers c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN m ON m.customer_id = c.id
  LEFT JOIN r ON r.customer_id = c.id
  WHERE c.status = 'active'
)
SELECT customer_id, code, orders, completed, completed > 0 AND completed % 5 = 0 AS eligible,
  CAST(CASE WHEN completed > 0 AND completed % 5 = 0 THEN 100 ELSE 20 * (completed % 5) END AS INTEGER) AS progress,
  reward_total, messages, CAST(notes + staff_messages AS BIGINT) AS notices
FROM base
"""

NOTIFICATION_FEED_SQL = f"""
WITH arr AS (
  SELECT id, json_extract(payload, '$.notifications[*]') AS items FROM customers
  WHERE json_type(payload, '$.notifications') = 'ARRAY'
),
notes AS (
  SELECT id AS customer_id, generate_subscripts(items, 1) AS k, unnest(items) AS item FROM arr
),
rows AS (
  SELECT customer_id, 0 AS part, CAST(k AS BIGINT) AS k, '' AS tie,
    CASE WHEN json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$')
         WHEN {truthy("json_type(item, '$.body')", "json_extract_string(item, '$.body')")}
           THEN json_extract_string(item, '$.body')
         ELSE json_extract_string(item, '$.message') END AS body,
    CASE WHEN json_type(item) <> 'VARCHAR' THEN TRY_CAST(json_extract_string(item, '$.created_at') AS TIMESTAMPTZ) END
      AS created_at
  FROM notes
  UNION ALL
  SELECT customer_id, 1, epoch_us(created_at), id, body, created_at FROM messages WHERE sender <> 'customer'
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY part, k, tie) AS INTEGER) AS position,
       body, created_at
FROM rows
"""
