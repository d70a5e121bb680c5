WITH l AS (SELECT DISTINCT * FROM shop_order_details WHERE OrderId IN (SELECT OrderId FROM shop_orders))
, o AS (SELECT OrderId, count(DISTINCT OrderDetailId) AS lines, sum(coalesce(Quantity, 0)) AS units FROM l GROUP BY 1)
SELECT CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units, count(*) AS orders FROM o GROUP BY 1, 2
