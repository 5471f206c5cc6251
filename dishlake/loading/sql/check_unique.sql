WITH claims AS (
    SELECT DISTINCT record_id, if(json_valid(payload), payload, '{}') ->> 'email' AS email
    FROM load_records
    WHERE target_table = 'users'
),
holders AS (
    SELECT email, count(*) AS occurrences
    FROM (SELECT email FROM claims UNION ALL SELECT email FROM users)
    GROUP BY email
)
SELECT target_table AS table_name, 'record_id' AS column_name, record_id, count(*) AS occurrences
FROM load_records
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'users', 'email', record_id, occurrences
FROM claims JOIN holders USING (email)
WHERE occurrences > 1
