SELECT name, count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS all_dish_lines
FROM orders_composition JOIN dishes ON dishes.id = dish_id
GROUP BY name
QUALIFY 100 * line_count >= all_dish_lines
