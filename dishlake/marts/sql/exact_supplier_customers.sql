WITH sales AS (
    -- include sales
),
dated AS (SELECT *, date_trunc('month', ordered_at)::TIMESTAMP AS month FROM sales)
SELECT supplier_id, month, count(DISTINCT user_id) AS customers
FROM dated
WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY GROUPING SETS ((supplier_id, month), (supplier_id))
