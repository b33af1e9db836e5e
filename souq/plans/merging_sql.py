"""DuckDB statement of what merging duplicate customers returns."""

MERGED_CUSTOMERS_SQL = r"""
WITH c AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM customers),
g AS (
    SELECT *, first_value(id) OVER w AS survivor, count(*) OVER (PARTITION BY d) AS n
    FROM c WHERE d <> '' WINDOW w AS (PARTITION BY d ORDER BY created_at, id)),
dup AS (SELECT * FROM g WHERE n > 1),
filled AS (
    SELECT survivor AS customer_id, count(*) - 1 AS removed, sum(balance)::DECIMAL(18, 2) AS balance,
        {filled}
    FROM dup GROUP BY survivor),
o AS (SELECT survivor, count(*) AS n FROM shop_orders JOIN dup ON customer_id = dup.id GROUP BY 1),
m AS (SELECT survivor, count(*) AS n FROM messages JOIN dup ON customer_id = dup.id GROUP BY 1),
r AS (SELECT survivor, count(*) AS n FROM rewards JOIN dup ON customer_id = dup.id GROUP BY 1),
u AS (SELECT survivor, sum(quantity) AS n FROM cart_items JOIN carts ON cart_id = carts.id JOIN dup ON customer_id = dup.id
      WHERE carts.status = 'active' GROUP BY 1)
SELECT f.customer_id, removed, name, email, country, address, balance, coalesce(o.n, 0)::BIGINT AS orders, coalesce(m.n, 0)::BIGINT AS messages,
    coalesce(r.n, 0)::BIGINT AS rewards, coalesce(u.n, 0)::BIGINT AS cart_units
FROM filled f LEFT JOIN o ON o.survivor = f.customer_id LEFT JOIN m ON m.survivor = f.customer_id
LEFT JOIN r ON r.survivor = f.customer_id LEFT JOIN u ON u.survivor = f.customer_id
""".format(filled=", ".join(
    # Values that are null or only whitespace give way to the next oldest record's.
    f"""coalesce(first({c} ORDER BY created_at, id) FILTER (WHERE regexp_matches({c}, '[^\\s\\p{{Z}}]')), arg_min_null({c}, (created_at, id))) AS {c}"""
    for c in ("name", "email", "country", "address")))
