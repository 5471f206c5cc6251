SELECT user_id,
       count(*) / count(DISTINCT coalesce(strftime(ordered_at, '%Y-%m'), 'undated'))
           AS avg_monthly_orders
FROM delivery_orders
GROUP BY user_id
