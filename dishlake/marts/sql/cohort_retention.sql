WITH facts AS (
    -- include order_facts
),
dated AS (
    SELECT user_id, month, total, min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM facts
    WHERE month IS NOT NULL AND user_id IN (SELECT id FROM users)
),
followed AS (
    SELECT cohort_month, cohort_users,
           unnest(generate_series(cohort_month, (SELECT max(month) FROM dated), INTERVAL 1 MONTH))
               AS month
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY 1)
),
figures AS (
    SELECT cohort_month, month, cohort_users, count(DISTINCT user_id) AS active_users,
           count(user_id) AS order_count, coalesce(sum(total), 0)::BIGINT AS sales
    FROM followed LEFT JOIN dated USING (cohort_month, month)
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       cohort_users, active_users, active_users / cohort_users AS retention, order_count, sales,
       (sum(sales) OVER (PARTITION BY cohort_month ORDER BY month))::BIGINT AS cumulative_sales
FROM figures
