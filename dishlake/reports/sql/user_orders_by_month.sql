WITH monthly AS (
    SELECT user_id AS id, date_trunc('month', ordered_at)::TIMESTAMP AS month,
           count(*) AS orders_count
    FROM delivery_orders
    WHERE year(ordered_at) = 2024
    GROUP BY ALL
)
SELECT id, name, surname, month, orders_count
FROM monthly JOIN users USING (id)
ORDER BY id, month
