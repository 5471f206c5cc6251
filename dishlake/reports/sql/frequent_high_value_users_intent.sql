WITH prices AS (
    SELECT order_id,
           coalesce((SELECT cost FROM dishes WHERE dishes.id = dish_id), 0)
           + coalesce((SELECT cost FROM commodities WHERE commodities.id = commodity_id), 0)
               AS price
    FROM orders_composition
),
habits AS (
    SELECT user_id AS id, count(DISTINCT order_id) AS order_count,
           sum(price) / count(DISTINCT order_id) AS avg_order_sum
    FROM prices JOIN delivery_orders ON delivery_orders.id = order_id
    GROUP BY user_id
    HAVING order_count > 3 AND sum(price) > 1000 * order_count
)
FROM users JOIN habits USING (id)
