WITH above AS (
    SELECT supplier_id, sum((rating * 100)::BIGINT) AS hundredths, count(*) AS menu_size
    FROM dishes
    GROUP BY supplier_id
    QUALIFY hundredths * sum(menu_size) OVER () > sum(hundredths) OVER () * menu_size
)
SELECT suppliers.* REPLACE (rating::DOUBLE AS rating),
       hundredths / (100 * menu_size) AS supplier_avg_rating
FROM above JOIN suppliers ON id = supplier_id
