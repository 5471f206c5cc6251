WITH guests AS (SELECT id FROM users WHERE password_hash IS NULL),
cards AS (SELECT id FROM user_cards WHERE user_id IN (FROM guests)),
guest_orders AS (SELECT id FROM delivery_orders WHERE user_id IN (FROM guests))
SELECT 'users' AS table_name, id, 'deleted' AS action FROM guests
UNION ALL SELECT 'user_cards', id, 'deleted' FROM cards
UNION ALL SELECT 'delivery_orders', id, 'deleted' FROM guest_orders
UNION ALL SELECT 'user_addresses', id, 'deleted' FROM user_addresses WHERE user_id IN (FROM guests)
UNION ALL SELECT 'payments', id, 'cleared' FROM payments WHERE card_id IN (FROM cards)
UNION ALL
SELECT 'orders_composition', id, 'deleted'
FROM orders_composition
WHERE order_id IN (FROM guest_orders)
