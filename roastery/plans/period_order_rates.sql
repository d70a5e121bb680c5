WITH o AS (SELECT DISTINCT OrderId, OrderDate FROM shop_orders)
SELECT p.period, CAST(p.days AS BIGINT) AS days, count(o.OrderId) AS orders,
       CAST(count(o.OrderId) AS DOUBLE) / p.days AS orders_per_day
FROM (VALUES ('slow', 96), ('normal', 1000)) p(period, days)
LEFT JOIN o ON (p.period = 'slow' AND o.OrderDate BETWEEN DATE '2022-02-25' AND DATE '2022-05-31')
            OR (p.period = 'normal' AND o.OrderDate BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
                AND NOT o.OrderDate BETWEEN DATE '2022-02-25' AND DATE '2022-05-31')
GROUP BY p.period, p.days
