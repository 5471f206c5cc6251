WITH RECURSIVE saved AS (
    SELECT user_id, 'address' AS kind, address AS value FROM user_addresses
    UNION
    SELECT user_id, 'card', replace(card_number, ' ', '') FROM user_cards
),
known AS (FROM saved WHERE value <> '' AND user_id IN (SELECT id FROM users)),
links AS (
    SELECT DISTINCT one.user_id AS here, other.user_id AS there
    FROM known AS one JOIN known AS other USING (kind, value)
),
reached (user_id, origin) AS (
    SELECT id, id FROM users
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
