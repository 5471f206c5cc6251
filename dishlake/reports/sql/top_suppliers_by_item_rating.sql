WITH items AS (FROM dishes UNION ALL BY NAME FROM commodities),
rated AS (
    SELECT supplier_id AS id, sum(rating * 100)::BIGINT / (100 * count(*)) AS avg_rating,
           count(*) AS total_items
    FROM items
    GROUP BY supplier_id
)
SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers JOIN rated USING (id)
ORDER BY avg_rating DESC, id
LIMIT 3
