WITH items AS (FROM dishes UNION ALL BY NAME FROM commodities)
SELECT suppliers.id, suppliers.name,
       count(*) FILTER (cost < 500) AS low_price,
       count(*) FILTER (cost >= 500 AND cost <= 1000) AS medium_price,
       count(*) FILTER (cost > 1000) AS high_price
FROM suppliers LEFT JOIN items ON supplier_id = suppliers.id
GROUP BY ALL
