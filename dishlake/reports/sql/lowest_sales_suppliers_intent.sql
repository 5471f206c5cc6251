WITH totals AS (
    SELECT supplier_id, sum(cost)::BIGINT AS sold
    FROM orders_composition JOIN dishes ON dishes.id = dish_id
    WHERE order_id IN (SELECT id FROM delivery_orders WHERE ordered_at >= TIMESTAMP '2024-11-30')
    GROUP BY supplier_id
)
SELECT suppliers.* REPLACE (rating::DOUBLE AS rating), coalesce(sold, 0) AS total_sales
FROM suppliers LEFT JOIN totals ON supplier_id = id
ORDER BY total_sales, id
LIMIT 5
