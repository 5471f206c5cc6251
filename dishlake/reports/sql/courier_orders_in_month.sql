WITH march AS (
    SELECT courier_id AS id, count(*) AS total_orders
    FROM delivery_orders
    WHERE date_trunc('month', ordered_at) = DATE '2024-03-01'
    GROUP BY courier_id
)
SELECT * REPLACE (rating::DOUBLE AS rating)
FROM couriers JOIN march USING (id)
