SELECT OrderDetailId AS order_detail_id, ProductId AS product_id, CAST(unit_no AS INT) AS unit_no
FROM (SELECT *, unnest(range(1, Quantity + 1)) AS unit_no FROM shop_order_details WHERE Quantity >= 1)
