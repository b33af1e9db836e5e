"""Reference SQL (DuckDB dialect) for intake checks, catalog search and change application."""

from souq.plans.orders_sql import digits, js_trim
from souq.sources.schemas import JSON_COLUMN, REQUIRED


def _arg(key: str) -> str:
    return f"json_extract_string(args, '$.{key}')"


VALIDATE_INTAKE_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, kind, args FROM change_log WHERE kind IN ('account_upsert', 'signup', 'order_request')),
r AS (
  SELECT seq, kind, CASE
    WHEN kind = 'account_upsert' AND coalesce({js_trim(_arg('name'))}, '') = '' THEN 'name'
    WHEN kind = 'account_upsert' AND {digits(_arg('phone'))} = '' THEN 'phone'
    WHEN kind = 'signup' AND coalesce({js_trim(_arg('raw_user_meta_data.full_name'))}, '') = '' THEN 'name'
    WHEN kind = 'signup' AND coalesce({js_trim("coalesce(nullif(" + _arg('phone') + ", ''), nullif(" + _arg('raw_user_meta_data.phone') + ", ''))")}, '') = '' THEN 'phone'
    WHEN kind = 'signup' AND coalesce({js_trim(_arg('raw_user_meta_data.address'))}, '') = '' THEN 'address'
    WHEN kind = 'order_request' AND coalesce({js_trim(_arg('url'))}, '') = '' THEN 'url'
  END AS reason
  FROM ch
)
SELECT seq, kind, reason IS NULL AS valid, reason FROM r
"""


def _trimmed(key: str) -> str:
    return js_trim(f"coalesce({_arg(key)}, '')")


NORMALIZE_ORDER_REQUESTS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, args FROM change_log WHERE kind = 'order_request'),
r AS (
  SELECT seq, ts, coalesce({_arg('name')}, '') AS name, coalesce({_arg('phone')}, '') AS phone,
    coalesce({_arg('address')}, '') AS address, {_trimmed('url')} AS url, {_trimmed('color')} AS color,
    {_trimmed('size')} AS size, {_trimmed('quantity')} AS quantity, {_trimmed('notes')} AS notes
  FROM ch
)
SELECT seq, name, phone, address, url,
  CASE WHEN color = '' THEN 'غير محدد' ELSE color END AS color,
  CASE WHEN size = '' THEN 'غير محدد' ELSE size END AS size,
  CASE WHEN quantity = '' THEN '1' ELSE quantity END AS quantity,
  notes, '$0.00' AS price, 'قيد المعالجة' AS status, ts AS created_at
FROM r WHERE url <> ''
"""

BACKFILL_CODES_SQL = f"""
WITH g AS (
  SELECT id AS customer_id, 'CUS-' || upper(substr(md5(id), 1, 8)) AS code FROM customers
  WHERE customer_code IS NULL OR {js_trim('customer_code')} = ''
),
all_codes AS (
  SELECT code FROM g
  UNION ALL SELECT customer_code FROM customers WHERE NOT (customer_code IS NULL OR {js_trim('customer_code')} = '')
),
n AS (SELECT code, count(*) AS k FROM all_codes GROUP BY code)
SELECT g.customer_id, g.code, n.k > 1 AS collides FROM g JOIN n ON n.code = g.code
"""

SEARCH_CATALOG_SQL = f"""
WITH t AS (
  SELECT DISTINCT lower({js_trim("json_extract_string(payload, '$.productName')")}) AS term FROM shop_orders
  WHERE json_type(payload, '$.productName') = 'VARCHAR'
)
SELECT t.term, p.id AS product_id, p.code
FROM t JOIN products p ON p.is_active AND (contains(lower(p.name), t.term) OR contains(lower(p.code), t.term))
WHERE t.term <> ''
"""

APPLY_STATUS_UPDATES_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, args FROM change_log WHERE kind = 'status_update'),
u AS (SELECT {_arg('order_id')} AS order_id, {js_trim(_arg('status'))} AS st, seq, ts FROM ch),
k AS (SELECT u.* FROM u JOIN shop_orders o ON o.id = u.order_id WHERE u.st IS NOT NULL),
l AS (SELECT order_id, arg_max(st, seq) AS st, arg_max(ts, seq) AS ts FROM k GROUP BY 1)
SELECT o.id AS order_id, coalesce(l.st, o.status) AS status, coalesce(l.ts, o.updated_at) AS updated_at
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
"""

APPLY_COLLECTIONS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, args FROM change_log WHERE kind = 'collection'),
c AS (
  SELECT {_arg('order_id')} AS order_id,
    CASE WHEN json_type(args, '$.collected') = 'BOOLEAN' THEN {_arg('collected')} = 'true' END AS collected, seq, ts
  FROM ch
),
k AS (SELECT c.* FROM c JOIN shop_orders o ON o.id = c.order_id),
l AS (SELECT order_id, arg_max_null(collected, seq) AS collected, arg_max(ts, seq) AS ts FROM k GROUP BY 1)
SELECT order_id, collected AS is_settled,
  CASE WHEN collected THEN 'تم التوريد للخزينة' ELSE 'معلق' END AS financial_status,
  CASE WHEN collected THEN strftime(ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' END AS collect_date,
  ts AS updated_at
FROM l
"""

APPLY_ADDRESS_CHANGES_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, token_hash, args FROM change_log WHERE kind = 'address_change'),
a AS (
  SELECT ch.seq, ch.ts, s.customer_id, trim(coalesce({_arg('address')}, ''), ' ') AS address
  FROM ch JOIN portal_sessions s ON s.token_hash = ch.token_hash AND s.expires_at > ch.ts
)
SELECT customer_id, arg_max(address, seq) AS address, arg_max(ts, seq) AS updated_at FROM a GROUP BY customer_id
"""

APPEND_REWARDS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, actor_id, args FROM change_log WHERE kind = 'reward_grant'),
g AS (
  SELECT seq, {_arg('customer_id')} AS customer_id,
    CASE WHEN json_type(args, '$.amount') IS NULL OR json_type(args, '$.amount') = 'NULL' THEN 0
         WHEN json_type(args, '$.amount') = 'VARCHAR' THEN TRY_CAST({js_trim(_arg('amount'))} AS DECIMAL(38,10))
         WHEN json_type(args, '$.amount') IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN NULL
         ELSE TRY_CAST({_arg('amount')} AS DECIMAL(38,10)) END AS amount,
    CASE WHEN {js_trim(_arg('note'))} <> '' THEN {_arg('note')} END AS note
  FROM ch
)
SELECT g.seq, g.customer_id, c.id IS NOT NULL AS accepted,
  CASE WHEN c.id IS NOT NULL THEN CAST(round(g.amount, 2) AS DECIMAL(12,2)) END AS amount,
  CASE WHEN c.id IS NOT NULL THEN g.note END AS note
FROM g LEFT JOIN customers c ON c.id = g.customer_id
"""

APPEND_MESSAGES_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, token_hash, args FROM change_log WHERE kind = 'send_message'),
m AS (
  SELECT ch.seq, s.customer_id,
    CASE WHEN json_type(ch.args, '$.order_id') IS NOT NULL AND json_type(ch.args, '$.order_id') <> 'NULL'
         THEN json_extract_string(ch.args, '$.order_id') END AS order_id,
    trim(coalesce(json_extract_string(ch.args, '$.body'), ''), ' ') AS body
  FROM ch LEFT JOIN portal_sessions s ON s.token_hash = ch.token_hash AND s.expires_at > ch.ts
),
r AS (
  SELECT m.*, CASE
    WHEN customer_id IS NULL THEN 'session'
    WHEN order_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM shop_orders o WHERE o.id = m.order_id AND o.customer_id = m.customer_id) THEN 'order'
    WHEN body = '' THEN 'blank' END AS reason
  FROM m
)
SELECT seq, customer_id, order_id, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN body END AS body
FROM r
"""

APPLY_CANCELLATIONS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, token_hash, args FROM change_log WHERE kind = 'cancel_order'),
r AS (
  SELECT ch.seq, {_arg('order_id')} AS order_id, s.customer_id AS requester
  FROM ch LEFT JOIN portal_sessions s ON s.token_hash = ch.token_hash AND s.expires_at > ch.ts
),
e AS (
  SELECT r.*, coalesce(r.requester IS NOT NULL AND o.id IS NOT NULL AND o.customer_id = r.requester
                       AND o.status NOT IN ('delivered', 'cancelled', 'cancelled_by_customer'), false) AS eligible
  FROM r LEFT JOIN shop_orders o ON o.id = r.order_id
),
f AS (SELECT order_id, min(seq) AS first_seq FROM e WHERE eligible GROUP BY 1)
SELECT e.seq, e.order_id, e.requester AS customer_id, coalesce(e.eligible AND e.seq = f.first_seq, false) AS accepted
FROM e LEFT JOIN f ON f.order_id = e.order_id
"""


def _num_arg(key: str, target: str) -> str:
    t = f"json_type(args, '$.{key}')"
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST({js_trim(_arg(key))} AS {target}) "
            f"WHEN {t} IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN NULL "
            f"WHEN {t} IS NULL THEN NULL ELSE TRY_CAST({_arg(key)} AS {target}) END)")


UPSERT_PRODUCTS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, args FROM change_log WHERE kind = 'product_upsert'),
c AS (
  SELECT seq, ts, {_arg('code')} AS code, {_arg('name')} AS name,
    {_num_arg('price', 'DECIMAL(12,2)')} AS price, {_num_arg('old_price', 'DECIMAL(12,2)')} AS old_price,
    {_arg('price_label')} AS price_label, {_arg('image')} AS image,
    {_num_arg('stock_quantity', 'INTEGER')} AS stock_quantity,
    CASE WHEN json_type(args, '$.is_active') = 'BOOLEAN' THEN {_arg('is_active')} = 'true' END AS is_active,
    row_number() OVER (PARTITION BY {_arg('code')} ORDER BY seq DESC) AS rn
  FROM ch WHERE {_arg('code')} IS NOT NULL
),
l AS (SELECT * FROM c WHERE rn = 1)
SELECT coalesce(p.code, l.code) AS code,
  CASE WHEN l.seq IS NOT NULL THEN l.name ELSE p.name END AS name,
  CASE WHEN l.seq IS NOT NULL THEN l.price ELSE p.price END AS price,
  CASE WHEN l.seq IS NOT NULL THEN l.old_price ELSE p.old_price END AS old_price,
  CASE WHEN l.seq IS NOT NULL THEN l.price_label ELSE p.price_label END AS price_label,
  CASE WHEN l.seq IS NOT NULL THEN l.image ELSE p.image END AS image,
  CASE WHEN l.seq IS NOT NULL THEN l.stock_quantity ELSE p.stock_quantity END AS stock_quantity,
  CASE WHEN l.seq IS NOT NULL THEN l.is_active ELSE p.is_active END AS is_active,
  CASE WHEN p.code IS NOT NULL THEN p.currency ELSE 'IQD' END AS currency,
  p.description,
  CASE WHEN l.seq IS NOT NULL THEN l.ts ELSE p.updated_at END AS updated_at
FROM products p FULL OUTER JOIN l ON l.code = p.code
"""

CASCADE_DELETE_CUSTOMERS_SQL = f"""
WITH dc AS (SELECT id FROM customers WHERE lower({js_trim('status')}) = 'blocked'),
dor AS (SELECT id FROM shop_orders WHERE customer_id IN (SELECT id FROM dc)),
dk AS (SELECT id FROM carts WHERE customer_id IN (SELECT id FROM dc))
SELECT 'customers' AS table_name, id FROM dc
UNION ALL SELECT 'shop_orders', id FROM dor
UNION ALL SELECT DISTINCT 'messages', id FROM messages
  WHERE customer_id IN (SELECT id FROM dc) OR order_id IN (SELECT id FROM dor)
UNION ALL SELECT 'rewards', id FROM rewards WHERE customer_id IN (SELECT id FROM dc)
UNION ALL SELECT 'portal_sessions', token_hash FROM portal_sessions WHERE customer_id IN (SELECT id FROM dc)
UNION ALL SELECT 'carts', id FROM dk
UNION ALL SELECT 'cart_items', id FROM cart_items WHERE cart_id IN (SELECT id FROM dk)
"""

ATTACH_ORDER_REQUESTS_SQL = f"""
WITH req AS ({NORMALIZE_ORDER_REQUESTS_SQL}),
r AS (SELECT seq, phone, CASE WHEN {js_trim('name')} = '' THEN 'عميل غير معروف' ELSE name END AS rn FROM req),
m AS (
  SELECT r.seq, c.id, c.created_at FROM r JOIN customers c
    ON (r.phone <> '' AND c.phone = r.phone) OR c.name = r.rn
),
best AS (SELECT seq, arg_min(id, (created_at, id)) AS cid FROM m GROUP BY seq)
SELECT r.seq, b.cid AS customer_id,
  CASE WHEN b.cid IS NULL THEN CASE WHEN r.phone <> '' THEN 'phone:' || r.phone ELSE 'name:' || r.rn END END
    AS new_customer_key
FROM r LEFT JOIN best b ON b.seq = r.seq
"""

SNAPSHOT_DIFF_SQL = f"""
WITH after AS ({APPLY_STATUS_UPDATES_SQL})
SELECT o.id AS order_id, 'changed' AS change, o.status AS status_before, a.status AS status_after
FROM shop_orders o JOIN after a ON a.order_id = o.id
WHERE o.status IS DISTINCT FROM a.status
"""

_WRITTEN = ("customers", "staff", "branches", "settlement_reports", "products", "carts", "cart_items", "messages",
            "rewards", "portal_sessions")

SNAPSHOT_WRITE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '' AS part, count(*) AS row_count FROM {t}" for t in _WRITTEN]
    + ["SELECT 'shop_orders', strftime(created_at, '%Y-%m'), count(*) FROM shop_orders GROUP BY 2"]
)

SCOPED_EXTRACT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'staff' AS viewer_kind, CAST(NULL AS VARCHAR) AS viewer_id, '{t}' AS table_name, id AS row_id FROM {t}"
     for t in ("customers", "shop_orders", "staff", "branches", "settlement_reports", "messages", "rewards")]
    + ["SELECT 'customer', auth_user_id, 'customers', id FROM customers WHERE auth_user_id IS NOT NULL",
       "SELECT 'customer', c.auth_user_id, 'shop_orders', o.id FROM shop_orders o JOIN customers c ON c.id = o.customer_id "
       "WHERE c.auth_user_id IS NOT NULL",
       "SELECT 'customer', user_id, 'carts', id FROM carts WHERE user_id IS NOT NULL",
       "SELECT 'customer', k.user_id, 'cart_items', i.id FROM cart_items i JOIN carts k ON k.id = i.cart_id "
       "WHERE k.user_id IS NOT NULL"]
)


def _option(key: str) -> str:
    return (f"CASE WHEN json_type(args, '$.{key}') = 'VARCHAR' "
            f"THEN nullif(trim({_arg(key)}, ' '), '') END")


STREAM_CART_STATE_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, ts, token_hash, args FROM change_log WHERE kind = 'cart_add'),
a AS (
  SELECT ch.seq, s.customer_id, {_arg('product_id')} AS product_id,
    {_num_arg('quantity', 'DECIMAL(38,10)')} AS q, {_num_arg('unit_price', 'DECIMAL(12,2)')} AS price,
    {_option('color')} AS color, {_option('size')} AS size, {_option('weight')} AS weight
  FROM ch LEFT JOIN portal_sessions s ON s.token_hash = ch.token_hash AND s.expires_at > ch.ts
),
ok AS (
  SELECT * FROM a
  WHERE customer_id IS NOT NULL AND q IS NOT NULL AND q = floor(q) AND q >= 1
    AND price IS NOT NULL AND price >= 0 AND product_id IN (SELECT id FROM products)
)
SELECT customer_id, product_id, color, size, weight, CAST(sum(CAST(q AS BIGINT)) AS BIGINT) AS quantity,
       arg_max(price, seq) AS unit_price
FROM ok GROUP BY customer_id, product_id, color, size, weight
"""

STREAM_DOCUMENT_SYNC_SQL = """
WITH w AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'doc_write'),
r AS (
  SELECT seq, json_extract_string(args, '$.key') AS doc_key,
    CASE WHEN json_extract_string(args, '$.key') = 'adminCustomersList' THEN 'customers'
         WHEN json_extract_string(args, '$.key') IN ('employeesList', 'deliveryList', 'branchList',
                                                     'branchSettlementReports') THEN 'directory'
         WHEN json_extract_string(args, '$.key') IN ('loggedInUser', 'selectedCustomerPhone', 'selectedCustomerName',
              'isEmployeeViewing', 'isAdminViewing', 'viewingCustomerIndex', 'viewedBy', 'loggedBranchName',
              'loggedDeliveryName') THEN 'ignored'
         ELSE 'setting' END AS route,
    CASE WHEN json_type(args, '$.value') = 'ARRAY' THEN json_array_length(args, '$.value') ELSE 0 END AS n
  FROM w
)
SELECT seq, doc_key, route, CAST(CASE WHEN route IN ('customers', 'directory') THEN n ELSE 0 END AS INTEGER) AS items
FROM r
"""

_ACCEPTED_ADDS_CTE = f"""
ch AS (SELECT DISTINCT seq, ts, token_hash, args FROM change_log WHERE kind = 'cart_add'),
a AS (
  SELECT ch.seq, s.customer_id, {_arg('product_id')} AS product_id,
    {_num_arg('quantity', 'DECIMAL(38,10)')} AS q, {_num_arg('unit_price', 'DECIMAL(12,2)')} AS price,
    {_option('color')} AS color, {_option('size')} AS size, {_option('weight')} AS weight
  FROM ch LEFT JOIN portal_sessions s ON s.token_hash = ch.token_hash AND s.expires_at > ch.ts
),
ok AS (
  SELECT * FROM a
  WHERE customer_id IS NOT NULL AND q IS NOT NULL AND q = floor(q) AND q >= 1
    AND price IS NOT NULL AND price >= 0 AND product_id IN (SELECT id FROM products)
)"""

MERGE_CART_ADDS_SQL = f"""
WITH {_ACCEPTED_ADDS_CTE},
adds AS (
  SELECT customer_id, product_id, color, size, weight, sum(CAST(q AS BIGINT)) AS q, arg_max(price, seq) AS price
  FROM ok GROUP BY customer_id, product_id, color, size, weight
),
act AS (
  SELECT id AS cart_id, customer_id FROM carts
  WHERE status = 'active' AND customer_id IN (SELECT customer_id FROM ok)
),
ex AS (
  SELECT a.customer_id, i.product_id, i.color, i.size, i.weight, i.quantity, i.unit_price
  FROM cart_items i JOIN act a ON a.cart_id = i.cart_id
)
SELECT coalesce(ex.customer_id, adds.customer_id) AS customer_id, coalesce(ex.product_id, adds.product_id) AS product_id,
  coalesce(ex.color, adds.color) AS color, coalesce(ex.size, adds.size) AS size, coalesce(ex.weight, adds.weight) AS weight,
  CAST(coalesce(ex.quantity, 0) + coalesce(adds.q, 0) AS INTEGER) AS quantity,
  CAST(CASE WHEN adds.q IS NOT NULL THEN adds.price ELSE ex.unit_price END AS DECIMAL(12,2)) AS unit_price
FROM ex FULL OUTER JOIN adds
  ON ex.customer_id = adds.customer_id AND ex.product_id = adds.product_id
 AND ex.color IS NOT DISTINCT FROM adds.color AND ex.size IS NOT DISTINCT FROM adds.size
 AND ex.weight IS NOT DISTINCT FROM adds.weight
"""

def _link_rules(source: str) -> str:
    """Signup linking over a CTE ``x0(seq, account_id, phone, d)`` defined in ``source``."""
    return f"""
WITH {source},
claimed AS (SELECT {digits('phone')} AS d, arg_min(id, (created_at, id)) AS cid FROM customers GROUP BY 1),
x AS (SELECT x0.*, c.cid FROM x0 LEFT JOIN claimed c ON c.d = x0.d),
clash AS (SELECT DISTINCT x.seq FROM x JOIN customers k ON k.phone = x.phone AND k.id <> x.cid),
fresh AS (SELECT d, min(seq) AS first_seq FROM x WHERE phone IS NOT NULL AND cid IS NULL GROUP BY d),
o AS (
  SELECT x.*, f.first_seq, CASE
    WHEN x.phone IS NULL THEN 'skipped'
    WHEN x.cid IS NOT NULL AND x.seq IN (SELECT seq FROM clash) THEN 'rejected'
    WHEN x.cid IS NOT NULL THEN 'linked'
    WHEN x.seq = f.first_seq THEN 'inserted'
    ELSE 'linked' END AS outcome
  FROM x LEFT JOIN fresh f ON f.d = x.d
),
owned AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT seq, account_id, outcome,
  CASE WHEN outcome = 'linked' THEN coalesce(cid, 'customer-' || md5('signup:' || CAST(first_seq AS VARCHAR))) END
    AS customer_id,
  CAST(CASE WHEN outcome = 'linked' THEN coalesce(w.n, 0) ELSE 0 END AS BIGINT) AS orders_rephoned
FROM o LEFT JOIN owned w ON w.customer_id = o.cid
"""


_SIGNUPS = f"""sig AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'signup'),
x0 AS (SELECT seq, {_arg('id')} AS account_id, {_arg('phone')} AS phone, {digits(_arg('phone'))} AS d FROM sig)"""

LINK_SIGNUPS_SQL = _link_rules(_SIGNUPS)

_SIGNUP_CHECKS = f"""v AS ({VALIDATE_INTAKE_SQL}),
sig AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'signup'),
typed AS (
  SELECT sig.seq, {_arg('id')} AS account_id, {_arg('phone')} AS phone, v.reason FROM sig JOIN v ON v.seq = sig.seq
),
owner AS (
  SELECT phone, arg_min(account_id, seq) AS owner FROM typed
  WHERE reason IS NULL AND account_id IS NOT NULL AND phone IS NOT NULL GROUP BY phone
),
checked AS (
  SELECT typed.*, (typed.reason IS NULL AND typed.account_id IS NOT NULL AND o.owner IS NOT NULL
                   AND o.owner <> typed.account_id) AS profile_rejected
  FROM typed LEFT JOIN owner o ON o.phone = typed.phone
),
x0 AS (SELECT seq, account_id, phone, {digits('phone')} AS d FROM checked WHERE reason IS NULL AND NOT profile_rejected)"""

SIGNUP_INTAKE_SQL = f"""
WITH linked AS ({_link_rules(_SIGNUP_CHECKS)}),
{_SIGNUP_CHECKS}
SELECT c.seq, c.account_id,
  CASE WHEN c.reason IS NOT NULL THEN 'invalid' WHEN c.profile_rejected THEN 'profile_rejected' ELSE l.outcome END
    AS outcome,
  c.reason, l.customer_id
FROM checked c LEFT JOIN linked l ON l.seq = c.seq
"""

ORDER_CHANGE_BATCH_SQL = f"""
WITH ch AS (
  SELECT DISTINCT seq, ts, kind, token_hash, args FROM change_log
  WHERE kind IN ('status_update', 'cancel_order', 'collection')
),
ev AS (
  SELECT ch.seq, ch.ts, ch.kind, {_arg('order_id')} AS order_id,
    CASE WHEN ch.kind = 'status_update' THEN {js_trim(_arg('status'))} END AS new_status,
    CASE WHEN ch.kind = 'collection' AND json_type(ch.args, '$.collected') = 'BOOLEAN'
         THEN {_arg('collected')} = 'true' END AS collected,
    s.customer_id AS requester
  FROM ch LEFT JOIN portal_sessions s
    ON ch.kind = 'cancel_order' AND s.token_hash = ch.token_hash AND s.expires_at > ch.ts
),
known AS (
  SELECT e.*, o.customer_id AS owner, o.status AS stored_status FROM ev e JOIN shop_orders o ON o.id = e.order_id
  WHERE NOT (e.kind = 'status_update' AND e.new_status IS NULL)
),
seg AS (
  SELECT *,
    max(CASE WHEN kind = 'status_update' THEN seq END)
      OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment,
    last_value(new_status IGNORE NULLS)
      OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg_status
  FROM known
),
cancels AS (
  SELECT *, coalesce(requester IS NOT NULL AND owner = requester
    AND coalesce(CASE WHEN segment IS NULL THEN stored_status ELSE seg_status END, '')
        NOT IN ('delivered', 'cancelled', 'cancelled_by_customer'), false) AS eligible
  FROM seg WHERE kind = 'cancel_order'
),
firsts AS (SELECT order_id, segment, min(seq) AS first_seq FROM cancels WHERE eligible GROUP BY ALL),
accepted AS (
  SELECT seq, ts, order_id, new_status AS set_status, NULL::BOOLEAN AS set_collected, false AS is_coll
  FROM seg WHERE kind = 'status_update'
  UNION ALL
  SELECT c.seq, c.ts, c.order_id, 'cancelled_by_customer', NULL, false FROM cancels c
  JOIN firsts f ON f.order_id = c.order_id AND f.segment IS NOT DISTINCT FROM c.segment AND f.first_seq = c.seq
  UNION ALL
  SELECT seq, ts, order_id, NULL, collected, true FROM seg WHERE kind = 'collection'
),
final AS (
  SELECT order_id,
    arg_max(set_status, seq) FILTER (WHERE set_status IS NOT NULL) AS f_status,
    max(seq) FILTER (WHERE is_coll) AS coll_seq,
    arg_max_null(set_collected, seq) FILTER (WHERE is_coll) AS f_collected,
    arg_max(ts, seq) AS f_ts
  FROM accepted GROUP BY order_id
)
SELECT f.order_id, coalesce(f.f_status, o.status) AS status,
  CASE WHEN f.coll_seq IS NOT NULL THEN coalesce(f.f_collected, false)
       ELSE coalesce(json_type(o.payload, '$.isSettled') = 'BOOLEAN' AND json_extract_string(o.payload, '$.isSettled') = 'true', false)
  END AS settled,
  f.f_ts AS updated_at
FROM final f JOIN shop_orders o ON o.id = f.order_id
"""


def _bad_rows(table: str) -> str:
    checks = [f"{c} IS NULL" for c in REQUIRED[table]]
    if table in JSON_COLUMN:
        c = JSON_COLUMN[table]
        checks.append(f"({c} IS NOT NULL AND NOT coalesce(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' END, false))")
    return " OR ".join(checks)


SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {_bad_rows(t)}) AS bad FROM {t}"
    for t in REQUIRED
)

# Holds where no signup asks for a phone that another account has given up; the
# replay of moves in tests/ covers that case.
PROVISION_PROFILES_SQL = f"""
WITH sig AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'signup'),
r AS (
  SELECT seq, {_arg('id')} AS account_id,
    coalesce({_arg('raw_user_meta_data.full_name')}, '') AS full_name, {_arg('phone')} AS phone,
    {_arg('email')} AS email,
    CASE WHEN {js_trim("coalesce(" + _arg('raw_user_meta_data.country') + ", '')")} = '' THEN 'العراق'
         ELSE {_arg('raw_user_meta_data.country')} END AS country,
    coalesce({_arg('raw_user_meta_data.address')}, '') AS address
  FROM sig WHERE {_arg('id')} IS NOT NULL
),
owner AS (SELECT phone, arg_min(account_id, seq) AS owner FROM r WHERE phone IS NOT NULL GROUP BY phone),
ok AS (SELECT r.* FROM r LEFT JOIN owner o ON o.phone = r.phone WHERE o.owner IS NULL OR o.owner = r.account_id)
SELECT account_id, arg_max_null(full_name, seq) AS full_name, arg_max_null(phone, seq) AS phone,
  arg_max_null(email, seq) AS email, arg_max_null(country, seq) AS country, arg_max_null(address, seq) AS address,
  'customer' AS role
FROM ok GROUP BY account_id
"""


def _blank_null(key: str) -> str:
    return f"nullif(trim({_arg(key)}, ' '), '')"


# Holds where no save that is refused for its code shares its phone with a later
# one; the replay of the saves in tests/ covers that case.
UPSERT_CUSTOMER_ACCOUNTS_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'account_upsert'),
t AS (
  SELECT seq,
    CASE WHEN json_type(args, '$.customer_id') IS NOT NULL AND json_type(args, '$.customer_id') <> 'NULL'
         THEN {_arg('customer_id')} END AS given_id,
    {digits(_arg('phone'))} AS phone, trim(coalesce({_arg('name')}, ''), ' ') AS name,
    {_blank_null('email')} AS email, {_blank_null('country')} AS country, {_blank_null('address')} AS address,
    {_blank_null('customer_code')} AS given_code
  FROM ch
),
u AS (
  SELECT t.*, coalesce(given_id, 'customer-' || md5(CAST(seq AS VARCHAR))) AS target,
    coalesce(given_code, 'CUS-' || upper(substr(md5('account:' || CAST(seq AS VARCHAR)), 1, 8))) AS code,
    given_id IS NULL OR given_id IN (SELECT id FROM customers) AS known
  FROM t
),
pre AS (
  SELECT u.*, CASE
    WHEN phone = '' OR name = '' THEN 'required'
    WHEN NOT known THEN 'unknown'
    WHEN EXISTS (SELECT 1 FROM customers k WHERE k.phone = u.phone AND k.id <> u.target) THEN 'phone_taken'
    WHEN EXISTS (SELECT 1 FROM customers k WHERE k.customer_code = u.code AND k.id <> u.target) THEN 'code_taken'
  END AS reason
  FROM u
),
phone_owner AS (SELECT phone, arg_min(target, seq) AS owner FROM pre WHERE reason IS NULL GROUP BY phone),
p2 AS (
  SELECT pre.* REPLACE (CASE WHEN pre.reason IS NULL AND po.owner <> pre.target THEN 'phone_taken' ELSE pre.reason END
                        AS reason)
  FROM pre LEFT JOIN phone_owner po ON po.phone = pre.phone
),
code_owner AS (SELECT code, arg_min(target, seq) AS owner FROM p2 WHERE reason IS NULL GROUP BY code),
p3 AS (
  SELECT p2.* REPLACE (CASE WHEN p2.reason IS NULL AND co.owner <> p2.target THEN 'code_taken' ELSE p2.reason END
                       AS reason)
  FROM p2 LEFT JOIN code_owner co ON co.code = p2.code
)
SELECT seq,
  CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN given_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
  reason, target AS customer_id, phone, name, email, country, address
FROM p3
"""
