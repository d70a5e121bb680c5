SELECT order_id,
       CAST(DATE '2022-01-01' + CAST(floor(CAST(('0x' || substr(md5('42|date|' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 * 1096) AS INT) AS DATE) AS assigned_date
FROM (SELECT DISTINCT OrderId AS order_id FROM shop_orders)
