WITH recent AS (FROM delivery_orders WHERE ordered_at >= TIMESTAMP '2024-11-30'),
paid AS (SELECT id AS payment_id, payment_method, status AS payment_status FROM payments),
carried AS (
    SELECT id AS courier_id, name AS courier_name, rating::DOUBLE AS courier_rating FROM couriers
)
FROM recent
LEFT JOIN paid USING (payment_id)
LEFT JOIN carried USING (courier_id)
ORDER BY ordered_at DESC, id
