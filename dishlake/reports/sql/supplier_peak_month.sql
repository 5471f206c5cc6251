WITH peaks AS (
    SELECT supplier_id, date_trunc('month', ordered_at)::TIMESTAMP AS month, count(*) AS order_count
    FROM orders_composition
    JOIN delivery_orders ON delivery_orders.id = order_id AND year(ordered_at) = 2024
    JOIN dishes ON dishes.id = dish_id
    GROUP BY 1, 2
    QUALIFY order_count = max(order_count) OVER (PARTITION BY supplier_id)
)
SELECT suppliers.* REPLACE (rating::DOUBLE AS rating), month, order_count
FROM peaks JOIN suppliers ON id = supplier_id
