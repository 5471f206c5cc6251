SELECT courier_id, name AS courier_name, date_trunc('month', ordered_at)::TIMESTAMP AS month,
       count(*) AS total_orders
FROM delivery_orders JOIN couriers ON couriers.id = courier_id
WHERE ordered_at IS NOT NULL
GROUP BY ALL
