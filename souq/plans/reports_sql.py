"""Reference SQL (DuckDB dialect) for the management reports."""

from souq.plans.customers_sql import CUSTOMER_ORDER_COUNTS_SQL
from souq.plans.identity_sql import ATTRIBUTE_ORDERS_BEST_SQL, ATTRIBUTE_ORDERS_GUARDED_SQL
from souq.plans.orders_sql import ORDER_FACTS_CTE, js_trim

_COMPLETED = f"lower({js_trim('status')}) IN ('delivered', 'completed', 'مكتمل', 'تم التسليم')"

REPEAT_CUSTOMERS_SQL = f"""
SELECT p.customer_id, min(strftime(o.created_at, '%Y-%m')) AS first_month, max(strftime(o.created_at, '%Y-%m')) AS last_month,
       count(DISTINCT strftime(o.created_at, '%Y-%m')) AS active_months, count(*) AS orders
FROM ({ATTRIBUTE_ORDERS_GUARDED_SQL}) p JOIN shop_orders o ON o.id = p.order_id
GROUP BY p.customer_id HAVING count(DISTINCT strftime(o.created_at, '%Y-%m')) >= 2
"""

MONTHLY_SALES_SQL = f"""
WITH {ORDER_FACTS_CTE}, sales AS (
  SELECT strftime(f.created_at, '%Y-%m') AS month, f.branch, f.amount, f.status,
         coalesce(nullif(json_extract_string(o.payload, '$.currency'), ''), '$') AS currency
  FROM order_facts f JOIN shop_orders o ON o.id = f.order_id
)
SELECT month, CASE WHEN grouping(branch) = 0 THEN 'branch' ELSE 'all' END AS level, branch, currency, count(*) AS orders,
       sum(amount) AS value, count(*) FILTER ({_COMPLETED}) AS completed_orders,
       coalesce(sum(amount) FILTER ({_COMPLETED}), 0) AS completed_value
FROM sales GROUP BY GROUPING SETS ((month, branch, currency), (month, currency))
"""

UNCOLLECTED_CASH_AGING_SQL = f"""
WITH {ORDER_FACTS_CTE}, owed AS (
  SELECT *, floor(epoch(TIMESTAMP '2025-01-01' - CAST(created_at AS TIMESTAMP)) / 86400) AS days
  FROM order_facts WHERE NOT collected AND branch IN (SELECT name FROM branches)
)
SELECT branch, courier, count(*) AS orders, sum(amount) AS outstanding,
       coalesce(sum(amount) FILTER (days <= 30), 0) AS days_0_30, coalesce(sum(amount) FILTER (days > 30 AND days <= 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (days > 60 AND days <= 90), 0) AS days_61_90, coalesce(sum(amount) FILTER (days > 90), 0) AS days_over_90,
       min(created_at) AS oldest
FROM owed GROUP BY branch, courier
"""

_WITHOUT_BLANKS = "regexp_replace({}, '[\\s\\x0B\\p{{Z}}\\x{{FEFF}}]+', '', 'g')".format

ORDER_COUNT_COMPARISON_SQL = f"""
WITH listed AS ({CUSTOMER_ORDER_COUNTS_SQL}),
by_id AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (status IN ('تم التسليم', 'تم التوصيل')) AS done FROM shop_orders GROUP BY customer_id
),
shown AS (SELECT id, CASE WHEN status = '' THEN json_extract_string(payload, '$.status') ELSE status END AS status FROM shop_orders),
best AS (
  SELECT b.customer_id, count(*) AS n, count(*) FILTER (contains(s.status, 'تم التسليم') OR contains(s.status, 'تم التوصيل')) AS done
  FROM ({ATTRIBUTE_ORDERS_BEST_SQL}) b JOIN shown s ON s.id = b.order_id GROUP BY b.customer_id
),
newest AS (SELECT {_WITHOUT_BLANKS('phone')} AS k, arg_min(id, (-epoch_us(created_at), id)) AS cid FROM customers GROUP BY k),
document AS (
  SELECT coalesce(c.id, w.cid) AS customer_id, count(*) AS n FROM shop_orders o LEFT JOIN customers c ON c.id = o.customer_id
  LEFT JOIN newest w ON w.k = {_WITHOUT_BLANKS('o.customer_phone')} GROUP BY 1
),
counts AS (
  SELECT l.customer_id, l.total_orders AS list_orders, l.completed_orders AS list_completed, coalesce(i.n, 0) AS id_orders,
         coalesce(i.done, 0) AS id_completed, coalesce(b.n, 0) AS best_orders, coalesce(b.done, 0) AS best_completed, coalesce(d.n, 0) AS document_orders
  FROM listed l LEFT JOIN by_id i USING (customer_id) LEFT JOIN best b USING (customer_id) LEFT JOIN document d USING (customer_id)
)
SELECT *, NOT (list_orders = id_orders AND id_orders = best_orders AND best_orders = document_orders) AS counts_differ,
       (id_completed >= 5) <> (best_completed >= 5) AS reward_differs
FROM counts
"""

REPLY_TIMES_SQL = """
SELECT m.id AS message_id, m.customer_id, m.created_at, min(r.created_at) AS reply_at,
       CAST(floor((epoch_us(min(r.created_at)) - epoch_us(m.created_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM messages m LEFT JOIN messages r ON r.customer_id = m.customer_id AND r.sender IN ('staff', 'admin') AND r.created_at > m.created_at
WHERE m.sender = 'customer' GROUP BY m.id, m.customer_id, m.created_at
"""

BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT i.cart_id, i.product_id FROM cart_items i JOIN carts c ON c.id = i.cart_id WHERE c.status = 'ordered'),
n AS (SELECT product_id, count(*) AS baskets FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.cart_id = b.cart_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, p.baskets, x.baskets AS baskets_a, y.baskets AS baskets_b,
       p.baskets * (SELECT count(DISTINCT cart_id) FROM lines) / (x.baskets * y.baskets) AS lift
FROM pairs p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""

SUGGESTED_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT i.cart_id, i.product_id, c.customer_id FROM cart_items i JOIN carts c ON c.id = i.cart_id WHERE c.status = 'ordered'),
owned AS (SELECT DISTINCT customer_id, product_id FROM lines WHERE customer_id IS NOT NULL),
pairs AS (
  SELECT a.product_id AS p, b.product_id AS q, count(*) AS n FROM lines a JOIN lines b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id
  WHERE b.product_id IN (SELECT id FROM products WHERE is_active) GROUP BY 1, 2
),
scores AS (SELECT o.customer_id, q, sum(n) AS score FROM owned o JOIN pairs ON p = o.product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, q) AS position FROM scores
  WHERE (customer_id, q) NOT IN (SELECT (customer_id, product_id) FROM owned)
)
SELECT customer_id, position, q AS product_id, CAST(score AS BIGINT) AS score FROM ranked WHERE position <= 10
"""

CHECKOUT_CHECK_SQL = """
WITH lines AS (
  SELECT i.*, c.customer_id, sum(i.quantity) OVER (PARTITION BY i.product_id) AS wanted FROM cart_items i JOIN carts c ON c.id = i.cart_id WHERE c.status = 'active'
)
SELECT l.id AS item_id, cart_id, customer_id, product_id, quantity, unit_price, p.price AS catalog_price, coalesce(unit_price <> p.price, false) AS price_differs,
       NOT coalesce(p.is_active, false) AS unavailable, CAST(wanted AS BIGINT) AS wanted, coalesce(wanted > p.stock_quantity, false) AS short
FROM lines l LEFT JOIN products p ON p.id = l.product_id
"""

DELIVERY_TIMES_SQL = f"""
WITH {ORDER_FACTS_CTE}, handed AS (
  SELECT json_extract_string(args, '$.order_id') AS order_id, json_extract_string(args, '$.status') AS status, ts FROM change_log WHERE kind = 'status_update'
),
times AS (
  SELECT f.order_id, branch, courier, CAST(floor((epoch_us(min(ts)) - epoch_us(f.created_at)) / 1000000) AS BIGINT) AS seconds
  FROM order_facts f JOIN (SELECT order_id, ts FROM handed WHERE {_COMPLETED}) h ON h.order_id = f.order_id AND ts >= f.created_at
  GROUP BY f.order_id, branch, courier, f.created_at
)
SELECT branch, courier, count(*) AS orders, quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds, max(seconds) AS slowest_seconds
FROM times GROUP BY branch, courier
"""

CASH_REVERSALS_SQL = f"""
WITH {ORDER_FACTS_CTE}, calls AS (
  SELECT DISTINCT seq, ts, actor_id, json_extract_string(args, '$.order_id') AS order_id, json_extract(args, '$.collected') = 'true' AS booked
  FROM change_log WHERE kind = 'collection'
),
known AS (
  SELECT c.*, f.branch, f.courier, f.amount, coalesce(lag(booked) OVER w, f.collected) AS before, lag(seq) OVER w IS NULL AS first,
         lag(ts) OVER w AS booked_at, max(CASE WHEN booked THEN seq END) OVER (PARTITION BY c.order_id) AS last_booked
  FROM calls c JOIN order_facts f USING (order_id) WINDOW w AS (PARTITION BY c.order_id ORDER BY seq)
)
SELECT k.seq, k.ts AS reversed_at, k.actor_id, k.order_id, k.branch, k.courier, k.amount,
       CASE WHEN first THEN CAST(TRY_CAST(json_extract_string(o.payload, '$.branchCollectDate') AS TIMESTAMPTZ) AS TIMESTAMP) ELSE booked_at END AS collected_at,
       coalesce(last_booked > seq, false) AS collected_again
FROM known k JOIN shop_orders o ON o.id = k.order_id WHERE before AND NOT coalesce(booked, false)
"""
