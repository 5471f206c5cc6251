WITH sales AS (
    -- include sales
),
visits AS (
    SELECT DISTINCT supplier_id, order_id, epoch(ordered_at::TIME) AS second
    FROM sales
    WHERE ordered_at IS NOT NULL
)
SELECT id AS supplier_id, count(order_id) AS order_count,
       count(*) FILTER (
           CASE
               WHEN work_time_start < work_time_end
                   THEN NOT (second >= work_time_start AND second < work_time_end)
               WHEN work_time_start > work_time_end
                   THEN NOT (second >= work_time_start OR second < work_time_end)
           END
       ) AS closed_orders
FROM suppliers LEFT JOIN visits ON visits.supplier_id = id
GROUP BY id
