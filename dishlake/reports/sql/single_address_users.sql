WITH destinations AS (
    SELECT user_id AS id, count(DISTINCT target_address) AS delivery_addresses
    FROM delivery_orders
    GROUP BY user_id
)
FROM users JOIN destinations USING (id)
WHERE delivery_addresses = 1
