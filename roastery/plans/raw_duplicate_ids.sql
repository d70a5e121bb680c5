SELECT 'shop_customers' AS table_name, CAST(CustomerId AS BIGINT) AS id, count(*) AS rows,
       count(DISTINCT (CustomerId, LevelOfDiscount, RegistrationDate)) AS versions
FROM shop_customers GROUP BY CustomerId HAVING count(*) > 1
UNION ALL
SELECT 'shop_products', ProductId, count(*), count(DISTINCT (ProductId, ProductName, ProductCategory, Price))
FROM shop_products GROUP BY ProductId HAVING count(*) > 1
UNION ALL
SELECT 'shop_stores', StoreId, count(*),
       count(DISTINCT (StoreId, StoreName, District, City, Address, Latitude, Longitude))
FROM shop_stores GROUP BY StoreId HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', OrderId, count(*),
       count(DISTINCT (OrderId, OrderDate, OrderType, CustomerId, StoreId, SubTotal, TotalAmount, DiscountApplied, DiscountAmount))
FROM shop_orders GROUP BY OrderId HAVING count(*) > 1
UNION ALL
SELECT 'shop_order_details', OrderDetailId, count(*), count(DISTINCT (OrderDetailId, OrderId, ProductId, Quantity))
FROM shop_order_details GROUP BY OrderDetailId HAVING count(*) > 1
