SELECT name, count(*) AS supplier_count
FROM (SELECT DISTINCT name, supplier_id FROM dishes)
GROUP BY name
HAVING supplier_count = 1
