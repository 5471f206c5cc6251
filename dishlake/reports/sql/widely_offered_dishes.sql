SELECT name, count(DISTINCT supplier_id) AS supplier_count, sum(cost) / count(*) AS avg_cost
FROM dishes
GROUP BY name
HAVING supplier_count > 2
