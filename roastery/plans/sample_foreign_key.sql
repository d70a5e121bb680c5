WITH t AS (SELECT CustomerId, row_number() OVER (ORDER BY CustomerId) AS k FROM (SELECT DISTINCT CustomerId FROM shop_customers))
, m AS (SELECT count(*) AS m FROM t)
, o AS (SELECT order_id,
               CAST(('0x' || substr(md5('42|link|' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u1,
               CAST(('0x' || substr(md5('42|pick|' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u2
        FROM (SELECT DISTINCT OrderId AS order_id FROM shop_orders))
SELECT o.order_id, t.CustomerId AS customer_id
FROM o, m LEFT JOIN t ON o.u1 < 0.3 AND t.k = CAST(floor(o.u2 * m.m) AS BIGINT) + 1
