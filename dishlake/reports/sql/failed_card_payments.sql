WITH failures AS (FROM payments WHERE status = 'failed')
SELECT card.id, card.user_id, card.card_number, failures.paid_at AS payment_time,
       failures.status AS payment_status, delivery_orders.id AS order_id
FROM delivery_orders
JOIN failures ON failures.id = delivery_orders.payment_id
JOIN user_cards AS card ON card.id = failures.card_id
