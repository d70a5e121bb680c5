WITH u AS (SELECT CustomerId AS customer_id,
               CAST(('0x' || substr(md5('42|level|' || CAST(CustomerId AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u
        FROM shop_customers)
SELECT customer_id, u,
       CASE WHEN u < 0.3 THEN 'None' WHEN u < 0.3 + 0.2 THEN '3%' WHEN u < 0.3 + 0.2 + 0.18 THEN '5%'
            WHEN u < 0.3 + 0.2 + 0.18 + 0.14 THEN '7%' WHEN u < 0.3 + 0.2 + 0.18 + 0.14 + 0.11 THEN '10%'
            ELSE '15%' END AS value
FROM u
