WITH heads AS (
    SELECT DISTINCT OrderId, CustomerId FROM shop_orders
),
items AS (
    SELECT DISTINCT OrderId, ProductId FROM shop_order_details
    WHERE ProductId IS NOT NULL AND OrderId IN (SELECT OrderId FROM heads)
),
bought AS (
    SELECT DISTINCT CustomerId, ProductId
    FROM heads JOIN items USING (OrderId)
    WHERE CustomerId IN (SELECT CustomerId FROM shop_customers)
),
together AS (
    SELECT a.ProductId AS has, b.ProductId AS offer, count(*) AS baskets
    FROM items a JOIN items b ON a.OrderId = b.OrderId AND a.ProductId <> b.ProductId
    GROUP BY ALL
),
scored AS (
    SELECT CustomerId, offer, sum(baskets) AS score
    FROM bought JOIN together ON ProductId = has
    WHERE offer IN (SELECT ProductId FROM shop_products WHERE Price IS NOT NULL)
      AND (CustomerId, offer) NOT IN (SELECT (CustomerId, ProductId) FROM bought)
    GROUP BY ALL
)
SELECT CustomerId AS customer_id,
       CAST(row_number() OVER (PARTITION BY CustomerId ORDER BY score DESC, offer) AS INTEGER) AS offer_rank,
       offer AS product_id,
       CAST(score AS BIGINT) AS score
FROM scored
QUALIFY offer_rank <= 3
