SELECT o.id AS order_id, payment_id, card_id, user_cards.user_id AS card_user_id,
       paid_at AS payment_time
FROM delivery_orders AS o
JOIN payments ON payments.id = payment_id AND payments.status = 'failed'
JOIN user_cards ON user_cards.id = card_id
