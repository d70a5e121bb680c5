SELECT DISTINCT * FROM (
    SELECT 'line_without_order' AS "check", OrderDetailId AS id, OrderId AS ref_id FROM shop_order_details
    WHERE OrderId NOT IN (SELECT OrderId FROM shop_orders)
    UNION ALL
    SELECT 'line_unknown_product', OrderDetailId, ProductId FROM shop_order_details
    WHERE ProductId NOT IN (SELECT ProductId FROM shop_products)
    UNION ALL
    SELECT 'order_unknown_customer', OrderId, CustomerId FROM shop_orders
    WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM shop_customers)
    UNION ALL
    SELECT 'order_unknown_store', OrderId, StoreId FROM shop_orders
    WHERE StoreId IS NOT NULL AND StoreId NOT IN (SELECT StoreId FROM shop_stores)
    UNION ALL
    SELECT 'order_without_lines', OrderId, CAST(NULL AS BIGINT) FROM shop_orders
    WHERE OrderId NOT IN (SELECT OrderId FROM shop_order_details)
)
