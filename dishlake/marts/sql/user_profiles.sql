WITH sales AS (
    -- include sales
),
activity AS (
    SELECT users.id, count(o.id) AS order_count, min(ordered_at) AS first_order_at,
           max(ordered_at) AS last_order_at,
           count(DISTINCT date_trunc('month', ordered_at)) AS active_months,
           count(DISTINCT target_address) AS delivery_addresses,
           count(*) FILTER (ordered_at >= TIMESTAMP '2024-11-30') AS recent
    FROM users LEFT JOIN delivery_orders AS o ON o.user_id = users.id
    GROUP BY users.id
),
favourites AS (
    SELECT user_id AS id, supplier_id AS favourite_supplier_id
    FROM sales
    WHERE is_dish
    GROUP BY user_id, supplier_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, supplier_id) = 1
)
SELECT activity.id AS user_id,
       (SELECT count(*) FROM user_addresses AS a WHERE a.user_id = activity.id) AS address_count,
       (SELECT count(*) FROM user_cards AS c WHERE c.user_id = activity.id) AS card_count,
       order_count,
       (SELECT coalesce(sum(cost), 0)::BIGINT FROM sales WHERE sales.user_id = activity.id)
           AS total_spent,
       first_order_at, last_order_at, active_months, delivery_addresses, favourite_supplier_id,
       if(recent < 2, 'rare', if(recent <= 5, 'average', 'active')) AS user_category
FROM activity LEFT JOIN favourites USING (id)
