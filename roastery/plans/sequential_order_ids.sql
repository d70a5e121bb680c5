SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) AS seq
FROM (SELECT DISTINCT OrderId AS order_id, OrderDate AS order_date FROM shop_orders)
