WITH marked AS (
    SELECT *,
           (courier_id IN (SELECT id FROM couriers WHERE rating < 2)) IS TRUE AS no_courier,
           (payment_id IN (SELECT id FROM payments WHERE status = 'failed')) IS TRUE AS no_payment,
           (discount_id IN (SELECT id FROM discounts WHERE NOT active)) IS TRUE AS no_discount
    FROM delivery_orders
)
SELECT id, if(no_courier, NULL, courier_id) AS courier_id,
       if(no_payment, NULL, payment_id) AS payment_id,
       if(no_discount, NULL, discount_id) AS discount_id,
       no_courier::INT + no_payment::INT + no_discount::INT AS cleared
FROM marked
WHERE cleared > 0
