WITH counted AS (
    SELECT supplier_id, cost
    FROM orders_composition JOIN dishes ON dishes.id = dish_id
    WHERE order_id NOT IN (SELECT id FROM delivery_orders WHERE ordered_at < TIMESTAMP '2024-11-30')
    UNION ALL
    SELECT supplier_id, cost FROM dishes ANTI JOIN orders_composition ON dish_id = dishes.id
    UNION ALL
    SELECT suppliers.id, 0 FROM suppliers ANTI JOIN dishes ON supplier_id = suppliers.id
),
totals AS (SELECT supplier_id AS id, sum(cost)::BIGINT AS total_sales FROM counted GROUP BY 1)
SELECT * REPLACE (rating::DOUBLE AS rating)
FROM suppliers JOIN totals USING (id)
ORDER BY total_sales, id
LIMIT 5
