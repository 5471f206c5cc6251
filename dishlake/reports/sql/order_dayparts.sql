SELECT *, ['night', 'morning', 'afternoon', 'evening'][coalesce(hour(ordered_at), 0) // 6 + 1]
              AS delivery_time_category
FROM delivery_orders
ORDER BY ordered_at NULLS LAST, id
