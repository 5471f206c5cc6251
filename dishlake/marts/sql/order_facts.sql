WITH sales AS (
    -- include sales
),
contents AS (
    SELECT order_id, count(*) FILTER (is_dish) AS dishes, count(*) FILTER (NOT is_dish) AS others,
           count(DISTINCT supplier_id) AS suppliers, sum(cost)::BIGINT AS worth
    FROM sales
    GROUP BY order_id
)
SELECT o.id AS order_id, o.user_id, o.ordered_at, o.status,
       date_trunc('month', o.ordered_at)::TIMESTAMP AS month,
       ['night', 'morning', 'afternoon', 'evening'][coalesce(hour(o.ordered_at), 0) // 6 + 1]
           AS daypart,
       payments.payment_method, payments.status AS payment_status,
       (SELECT count(*) FROM orders_composition AS line WHERE line.order_id = o.id) AS line_count,
       coalesce(dishes, 0) AS dish_lines, coalesce(others, 0) AS commodity_lines,
       coalesce(suppliers, 0) AS supplier_count, coalesce(worth, 0) AS total
FROM delivery_orders AS o
LEFT JOIN payments ON payments.id = o.payment_id
LEFT JOIN contents ON contents.order_id = o.id
