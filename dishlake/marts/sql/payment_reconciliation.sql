WITH matched AS (
    SELECT o.id AS order_id, o.payment_id, o.status, o.user_id, payments.id IS NOT NULL AS paid,
           payments.status AS outcome, user_cards.user_id AS owner,
           count(*) OVER (PARTITION BY o.payment_id) AS claims
    FROM delivery_orders AS o
    LEFT JOIN payments ON payments.id = o.payment_id
    LEFT JOIN user_cards ON user_cards.id = payments.card_id
)
SELECT 'unpaid_order' AS finding, order_id, payment_id FROM matched WHERE NOT paid
UNION ALL
SELECT 'shared_payment', order_id, payment_id FROM matched WHERE paid AND claims > 1
UNION ALL
SELECT 'delivered_but_failed', order_id, payment_id
FROM matched
WHERE status = 'delivered' AND outcome = 'failed'
UNION ALL
SELECT 'foreign_card', order_id, payment_id FROM matched WHERE owner <> user_id
UNION ALL
SELECT 'unclaimed_payment', NULL, id
FROM payments ANTI JOIN matched ON payment_id = id
WHERE status = 'successful'
