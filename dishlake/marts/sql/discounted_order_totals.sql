WITH sold AS (
    -- include sales
),
targets AS (
    -- include discount_targets
),
terms AS (
    -- include discount_terms
),
eligible AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, is_dish, item_id) - 1 AS units_before
    FROM sold JOIN targets USING (discount_id, is_dish, item_id)
    JOIN terms ON terms.id = discount_id
),
reductions AS (
    SELECT order_id, sum(cost) AS base,
           CASE
               WHEN NOT complete THEN 0
               WHEN discount_type = 'percentage' THEN sum(cost) * percentage // 100
               WHEN discount_type = 'const' THEN value
               ELSE sum(cost) FILTER (
                   must_by > 0 AND get_for_free > 0
                   AND units_before % nullif(must_by + get_for_free, 0) >= must_by
               )
           END AS wanted
    FROM eligible
    GROUP BY order_id, discount_type, complete, percentage, value
)
SELECT o.id AS order_id, o.discount_id,
       (SELECT coalesce(sum(cost), 0)::BIGINT FROM sold WHERE sold.order_id = o.id) AS list_total,
       coalesce(base, 0)::BIGINT AS eligible_total,
       greatest(least(coalesce(wanted, 0), eligible_total), 0)::BIGINT AS discount_amount,
       (SELECT coalesce(sum(cost), 0)::BIGINT FROM sold WHERE sold.order_id = o.id)
           - discount_amount AS total
FROM delivery_orders AS o LEFT JOIN reductions ON reductions.order_id = o.id
