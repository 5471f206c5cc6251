WITH extremes AS (
    SELECT supplier_id, max(cost) AS max_price, min(cost) AS min_price FROM dishes GROUP BY 1
)
SELECT suppliers.* REPLACE (rating::DOUBLE AS rating), max_price - min_price AS price_difference,
       max_price, min_price
FROM extremes JOIN suppliers ON id = supplier_id
ORDER BY price_difference DESC, id
