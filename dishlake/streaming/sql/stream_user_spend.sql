WITH facts AS (
    -- include order_facts
)
SELECT user_id, sum(line_count)::BIGINT AS line_count, sum(total)::BIGINT AS total_spent
FROM facts
WHERE facts.line_count > 0 AND user_id IN (SELECT id FROM users)
GROUP BY user_id
