SELECT count(*) / nullif((SELECT count(*) FROM delivery_orders), 0) AS avg_positions_per_order
FROM orders_composition
WHERE order_id IN (SELECT id FROM delivery_orders)
