WITH failures AS (
    SELECT card_id, paid_at,
           paid_at > lag(paid_at) OVER (PARTITION BY card_id ORDER BY paid_at) + INTERVAL 10 MINUTE
               AS after_pause
    FROM payments
    WHERE status = 'failed' AND card_id IS NOT NULL AND paid_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY card_id ORDER BY paid_at) AS burst
    FROM failures
)
SELECT card_id, min(paid_at) AS first_failed_at, max(paid_at) AS last_failed_at,
       count(*) AS failures
FROM numbered
GROUP BY card_id, burst
HAVING count(*) >= 3
