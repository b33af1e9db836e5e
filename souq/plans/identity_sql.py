"""Reference SQL (DuckDB dialect) for ownership and identity queries.

The OR conditions are written as plain SQL joins; DuckDB evaluates them
directly, which makes these constants an independent statement of each rule.
"""

from souq.plans.orders_sql import digits, js_trim

_CONTACT = ("coalesce(nullif(o.customer_phone, ''), nullif(json_extract_string(o.payload, '$.customerPhone'), ''), "
            "nullif(json_extract_string(o.payload, '$.phone'), ''))")


def _pairs(cond: str) -> str:
    return f"""
SELECT c.id AS customer_id, o.id AS order_id,
       CASE WHEN bool_or(o.customer_id = c.id) THEN 'id' ELSE 'phone' END AS matched_by
FROM shop_orders o JOIN customers c ON {cond}
GROUP BY c.id, o.id
"""


ATTRIBUTE_ORDERS_PORTAL_SQL = _pairs(
    f"o.customer_id = c.id OR {digits('o.customer_phone')} = {digits('c.phone')}")

ATTRIBUTE_ORDERS_PAYLOAD_SQL = _pairs(f"o.customer_id = c.id OR {digits(_CONTACT)} = {digits('c.phone')}")

ATTRIBUTE_ORDERS_GUARDED_SQL = _pairs(
    f"(o.customer_id IS NOT NULL AND o.customer_id = c.id) OR "
    f"({digits(js_trim(_CONTACT))} <> '' AND {digits(js_trim(_CONTACT))} = {digits('c.phone')})")

ATTRIBUTE_ORDERS_RAW_SQL = _pairs("o.customer_id = c.id OR o.customer_phone = c.phone")

ATTRIBUTE_ORDERS_BEST_SQL = f"""
WITH newest AS (
  SELECT d, arg_min(id, (-epoch_us(created_at), id)) AS cid
  FROM (SELECT id, created_at, {digits('phone')} AS d FROM customers) GROUP BY d
)
SELECT o.id AS order_id, coalesce(c.id, n.cid) AS customer_id,
       CASE WHEN c.id IS NOT NULL THEN 'id' WHEN n.cid IS NOT NULL THEN 'phone' END AS matched_by
FROM shop_orders o
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN newest n ON n.d = {digits('o.customer_phone')}
"""

ORPHAN_ORDERS_SQL = """
SELECT o.id AS order_id, o.customer_id, o.customer_phone, o.status, o.created_at
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE
      regexp_replace(c.phone, '[\\s\\x0B\\p{Z}\\x{FEFF}]+', '', 'g')
    = regexp_replace(o.customer_phone, '[\\s\\x0B\\p{Z}\\x{FEFF}]+', '', 'g'))
"""

ATTRIBUTE_REQUESTS_SQL = """
WITH calls AS (
  SELECT DISTINCT seq, kind, ts, token_hash FROM change_log
  WHERE token_hash IS NOT NULL AND kind IN ('cart_add', 'address_change', 'send_message', 'cancel_order')
)
SELECT k.seq, k.kind, s.customer_id, s.customer_id IS NOT NULL AS valid
FROM calls k LEFT JOIN portal_sessions s ON s.token_hash = k.token_hash AND s.expires_at > k.ts
"""

STANDARDIZE_PHONES_SQL = f"""
WITH k AS (
  SELECT id AS customer_id, {digits('phone')} AS digits,
    CASE country WHEN 'العراق' THEN '964' WHEN 'تركيا' THEN '90' WHEN 'السعودية' THEN '966'
                 WHEN 'الإمارات' THEN '971' END AS country_code
  FROM customers
), i AS (
  SELECT *, CASE WHEN country_code IS NULL OR starts_with(regexp_replace(digits, '^0+', ''), country_code)
                 THEN regexp_replace(digits, '^0+', '')
                 ELSE country_code || regexp_replace(digits, '^0+', '') END AS international
  FROM k
)
SELECT customer_id, digits, country_code, international,
  CASE WHEN country_code IS NOT NULL AND starts_with(international, country_code)
       THEN substr(international, length(country_code) + 1) ELSE international END AS national,
  count(*) OVER (PARTITION BY digits) AS digits_holders,
  count(*) OVER (PARTITION BY international) AS international_holders
FROM i
"""

_OLDEST_BY_DIGITS = f"""SELECT {digits('phone')} AS dd, arg_min(id, (created_at, id)) AS cid FROM customers"""

RESOLVE_ACCOUNTS_SQL = f"""
WITH sig AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'signup'),
s AS (
  SELECT json_extract_string(args, '$.id') AS account_id, arg_max(args, seq) AS args
  FROM sig WHERE json_extract_string(args, '$.id') IS NOT NULL GROUP BY 1
),
d AS (
  SELECT account_id, {digits("json_extract_string(args, '$.phone')")} AS dp,
         {digits("json_extract_string(args, '$.raw_user_meta_data.phone')")} AS dm
  FROM s
),
oldest AS ({_OLDEST_BY_DIGITS} GROUP BY 1),
acct AS (SELECT auth_user_id, arg_min(id, (created_at, id)) AS cid FROM customers WHERE auth_user_id IS NOT NULL GROUP BY 1)
SELECT d.account_id, coalesce(a.cid, p.cid, m.cid) AS customer_id,
  CASE WHEN a.cid IS NOT NULL THEN 'account' WHEN p.cid IS NOT NULL THEN 'phone'
       WHEN m.cid IS NOT NULL THEN 'meta_phone' END AS matched_by
FROM d LEFT JOIN acct a ON a.auth_user_id = d.account_id
LEFT JOIN oldest p ON p.dd = d.dp AND d.dp <> ''
LEFT JOIN oldest m ON m.dd = d.dm AND d.dm <> ''
"""

MATCH_CONTACT_LIST_SQL = f"""
WITH contacts AS (
  SELECT DISTINCT json_extract_string(args, '$.phone') AS contact FROM change_log
  WHERE kind = 'order_request' AND json_type(args, '$.phone') = 'VARCHAR' AND json_extract_string(args, '$.phone') <> ''
),
act AS (SELECT {digits('phone')} AS dd, arg_min(id, (created_at, id)) AS cid FROM customers WHERE status = 'active' GROUP BY 1),
c AS (
  SELECT contact, {digits('contact')} AS d1,
    CASE WHEN regexp_replace(contact, '^0+', '') <> contact AND regexp_replace(contact, '^0+', '') <> ''
         THEN {digits("regexp_replace(contact, '^0+', '')")} END AS d2
  FROM contacts
)
SELECT c.contact, coalesce(a1.cid, a2.cid) AS customer_id,
  CASE WHEN a1.cid IS NOT NULL THEN 'as_written' WHEN a2.cid IS NOT NULL THEN 'zeros_stripped' END AS matched_on
FROM c LEFT JOIN act a1 ON a1.dd = c.d1 LEFT JOIN act a2 ON a2.dd = c.d2
"""

SCREEN_DUPLICATE_PHONES_SQL = f"""
WITH ch AS (SELECT DISTINCT seq, args FROM change_log WHERE kind = 'account_upsert'),
cand AS (
  SELECT seq, {digits(js_trim("json_extract_string(args, '$.phone')"))} AS digits,
         {js_trim("coalesce(json_extract_string(args, '$.name'), '')")} AS name
  FROM ch WHERE json_type(args, '$.customer_id') IS NULL OR json_type(args, '$.customer_id') = 'NULL'
),
newest AS (SELECT {digits('phone')} AS dd, arg_min(id, (-epoch_us(created_at), id)) AS cid FROM customers GROUP BY 1)
SELECT seq, digits, n.cid IS NOT NULL AS duplicate, n.cid AS existing_customer_id
FROM cand LEFT JOIN newest n ON n.dd = cand.digits WHERE name <> '' AND digits <> ''
"""
